"""Values and files at the edge of what a job accepts. All input is made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kestrel import functions as fn
from kestrel.operators import cells as C
from kestrel.plans import cells as cell_jobs
from kestrel.plans import volatility as vol
from kestrel.sources import posts as PS


def test_numbers_end_with_the_text_and_stay_finite(spark):
    df = spark.createDataFrame([("5",), ("5\n",), ("5\r",), ("9" * 400,), ("-7",)], "s STRING")
    got = df.select(fn.counter_value("s"), fn.decimal_or_null("s")).collect()
    assert [tuple(row) for row in got] == [(5, 5.0), (None, None), (None, None), (None, None), (-7, -7.0)]


def test_decimal_text_has_no_exponent(spark):
    values = [12000000.0, 0.0005, 1.5, 100.0, 0.0, 123456789012.25]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE").select("x", fn.decimal_text("x").alias("t"))
    rows = df.collect()
    assert [row.t for row in rows][:3] == ["12000000", "0.0005", "1.5"]
    assert all("E" not in row.t and float(row.t) == row.x for row in rows)


def test_counter_time_is_that_of_all_rows(spark):
    rows = [("r", "f", "q", None, 1, "2"), ("r", "f", "q", "", 2, "3"), ("r", "f", "q", "", 9, "x"), ("z", "f", "q", "", 5, "x")]
    got = C.sum_counters(spark.createDataFrame(rows, C.CELL_SCHEMA)).collect()
    assert [(r.row_key, r.total, r.ts) for r in got] == [("r", 5, 9)]


def test_large_tag_is_written_by_many_tasks(spark, tmp_path):
    when = F.lit(dt.datetime(2015, 3, 12, 20, 30))
    posts = spark.range(0, 4000, 1, 16).select(
        F.col("id").alias("line_no"), F.when(F.col("id") % 10 == 0, "").otherwise("big").alias("tag"),
        when.alias("created_at"), F.concat(F.lit('say "x",\n'), F.col("id").cast("string")).alias("text"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        PS.write_posts_csv(posts, str(tmp_path / "posts"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "posts" / "tag=big").glob("*.csv"))) > 8
    back = PS.read_posts_csv(spark, str(tmp_path / "posts"))
    wanted = posts.select("tag", "created_at", "text")
    assert back.count() == 4000 and back.exceptAll(wanted).isEmpty() and wanted.exceptAll(back).isEmpty()


def test_equal_returns_are_not_ranked(spark, tmp_path):
    days = [dt.date(2012, month, day) for month in (1, 2, 3) for day in (3, 20)]
    prices = [10.0, 11.0, 20.0, 22.0, 30.0, 33.0]
    rows = [("S", day, p, p, p, p, 1.0, p) for day, p in zip(days, prices)]
    spark.createDataFrame(rows, "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                                "volume DOUBLE, adj_close DOUBLE").write.parquet(str(tmp_path / "quotes.parquet"))
    got = vol.volatility_staged_tables(spark, str(tmp_path), prefix="equal_returns_", out_dir=str(tmp_path / "out"))
    assert got.count() == 0


def test_second_load_adds_versions(spark, data_root, tmp_path):
    base, out = f"{data_root}/sf0.001", str(tmp_path / "ingest")
    first = cell_jobs.ingest_key_values(spark, base, ts=1, out_dir=out).count()
    second = cell_jobs.ingest_key_values(spark, base, ts=2, out_dir=out).count()
    table = spark.read.parquet(f"{out}/table")
    assert first == second > 0 and {r.ts: r["count"] for r in table.groupBy("ts").count().collect()} == {1: first, 2: second}
