"""Writers and readers: every sink is read back and compared with what was written."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from kestrel.sources import posts as PS
from kestrel.sources import price_files as PF
from kestrel.sources import sinks

QUOTES = ("symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
          "volume DOUBLE, adj_close DOUBLE")


def _canon(rows):
    def key(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return v
    return sorted((tuple(key(v) for v in r) for r in rows), key=repr)


def test_sequence_file_round_trip(spark, tmp_path):
    rows = [("A, \"B\"", dt.date(2014, 1, 2), 0.1, None, float("nan"), 1e-300, 0.0, 1234567.891011),
            ("A, \"B\"", dt.date(2014, 1, 2), 0.1, None, float("nan"), 1e-300, 0.0, 1234567.891011),
            ("", dt.date(2012, 12, 31), float("inf"), -0.0, 3.0, 4.0, 5.0, None)]
    df = spark.createDataFrame(rows, QUOTES)
    sinks.write_sequence_file(df, str(tmp_path / "seq"), key_col="symbol")
    back = sinks.read_sequence_file(spark, str(tmp_path / "seq"), QUOTES)
    assert _canon(back.collect()) == _canon(df.collect())


def test_posts_csv_round_trip(spark, tmp_path):
    # Made-up posts for the test: commas, quotes, tabs, line breaks, emoji, empty text.
    rows = [("T1", dt.datetime(2015, 3, 1, 10, 0, 0), 'he said "win", then left'),
            ("T1", None, "tab\there  and  spaces "),
            ("T 2", dt.datetime(2015, 3, 2, 0, 0, 1), ""),
            ("T 2", dt.datetime(2015, 3, 2, 0, 0, 1), "\"starts with a quote"),
            ("T 2", dt.datetime(2015, 3, 2, 0, 0, 1), "line\nbreak and emoji \U0001f3c0, ok")]
    df = spark.createDataFrame(rows, "tag STRING, created_at TIMESTAMP, text STRING")
    PS.write_posts_csv(df, str(tmp_path / "posts"))
    back = PS.read_posts_csv(spark, str(tmp_path / "posts"))
    assert _canon(back.collect()) == _canon(df.collect())


def test_replace_table_is_idempotent(spark, tmp_path):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    for _ in range(3):
        table = sinks.replace_table(df, "kestrel_test_replace", str(tmp_path / "t"))
    assert table.count() == 5


def test_delimited_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("A", 0.1 + 0.2), ("B", 1e-7), ("C", None)], "symbol STRING, v DOUBLE")
    sinks.write_delimited(df, str(tmp_path / "tsv"))
    text = "".join(open(p).read() for p in sorted((tmp_path / "tsv").glob("part-*")))
    assert "A\t0.30000000000000004" in text
    back = sinks.read_delimited(spark, str(tmp_path / "tsv"), "symbol STRING, v DOUBLE")
    assert _canon(back.collect()) == _canon(df.collect())


def test_read_tagged_lines(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a b.csv").write_text("Date,Adj Close\n2014-01-02,1\n")
    (folder / "X.A.csv").write_text("Date\r\n2014-01-03\r\n")
    lines = PF.read_tagged_lines(spark, str(folder))
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [("X.A.csv", 1, "Date\r"), ("X.A.csv", 2, "2014-01-03\r"),
                   ("a b.csv", 1, "Date,Adj Close"), ("a b.csv", 2, "2014-01-02,1")]


def test_folder_readers(spark, tmp_path):
    from kestrel.sources.posts import read_post_files
    prices = tmp_path / "prices"
    prices.mkdir()
    # Made-up price and post files for the test.
    (prices / "AAA.csv").write_text("Date,Open,High,Low,Close,Volume,Adj Close\n"
                                    "2014-01-03,1,2,1,2,000,2.5\n2014-01-02,1,2,1,2,100,2.0\nbad line\n")
    loaded, rejects = PF.read_price_files(spark, str(prices))
    assert sorted((r.symbol, r.date.isoformat(), r.adj_close) for r in loaded.collect()) == \
        [("AAA", "2014-01-02", 2.0), ("AAA", "2014-01-03", 2.5)]
    assert sorted(r.line_no for r in rejects.collect()) == [1, 4]
    posts = tmp_path / "posts"
    posts.mkdir()
    (posts / "Team.csv").write_text("Thu Mar 12 20:30:21 +0000 2015,we win, again\n")
    got = read_post_files(spark, str(posts), batch_id=7).collect()
    assert [(r.batch_id, r.tag, r.text) for r in got] == [(7, "Team", "we win, again")]


def test_staged_tables_rerun_keeps_one_copy(spark, data_root):
    from kestrel.plans import volatility
    base = f"{data_root}/sf0.01"
    first = sorted(tuple(r) for r in volatility.volatility_staged_tables(spark, base).collect())
    second = sorted(tuple(r) for r in volatility.volatility_staged_tables(spark, base).collect())
    assert first == second
    vol = spark.table("kestrel_vol_volatility")
    assert vol.count() == vol.select("symbol").distinct().count()
    assert vol.count() == volatility.volatility_min_two_months(spark, base).count()
    points = spark.table("kestrel_vol_points")
    assert points.count() == points.select("symbol", "year", "month", "day").distinct().count()
