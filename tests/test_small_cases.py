"""Small hand-computed cases for each rule, on rows the tests build (all made up)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kestrel.operators import cells as C
from kestrel.operators import forecast as FC
from kestrel.operators import prices as P
from kestrel.operators import ranking as R
from kestrel.operators import series as SR
from kestrel.operators import volatility as V
from kestrel.sources import key_values as KV
from kestrel.sources import posts as PS
from kestrel.sources import price_files as PF

QUOTE_SCHEMA = ("symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                "volume DOUBLE, adj_close DOUBLE")


def _month_rows(symbol, pairs, extra=()):
    rows = []
    for m, (start, end) in enumerate(pairs, start=1):
        rows.append((symbol, dt.date(2013, m, 2), None, None, None, 1.0, 10.0, float(start)))
        rows.append((symbol, dt.date(2013, m, 20), None, None, None, 1.0, 10.0, float(end)))
    return rows + list(extra)


@pytest.fixture(scope="module")
def quotes(spark):
    rows = (_month_rows("AAA", [(8, 10), (8, 12), (8, 14)])
            + _month_rows("BBB", [(8, 4), (8, 8), (8, 12)])
            + _month_rows("CCC", [(8, 4), (8, 8), (8, 12)])
            + _month_rows("FLAT", [(8, 8), (8, 8)])
            + _month_rows("ONE", [(8, 10)])
            + _month_rows("ZERO", [(0, 5), (8, 10), (8, 14)]))
    # Odd rows: a repeated date with a lower close (ignored), a NaN and a NULL close.
    rows += [("AAA", dt.date(2013, 1, 2), None, None, None, 1.0, 10.0, 7.5),
             ("AAA", dt.date(2013, 1, 3), None, None, None, 1.0, 10.0, float("nan")),
             ("AAA", dt.date(2013, 1, 4), None, None, None, 1.0, 10.0, None)]
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def _vol(df):
    return {r.symbol: r.volatility for r in df.collect()}


def test_volatility_cases(quotes):
    vol = _vol(V.volatility(quotes))
    assert vol["AAA"] == pytest.approx(0.25)
    assert vol["BBB"] == pytest.approx(0.5)
    assert vol["CCC"] == pytest.approx(0.5)
    assert vol["FLAT"] == 0.0
    assert vol["ONE"] is None
    assert vol["ZERO"] is None


def test_null_returns_counted(quotes):
    vol = _vol(V.volatility(quotes, null_returns="count"))
    assert vol["ZERO"] == pytest.approx(0.25)
    assert not math.isclose(vol["ZERO"], 0.353553, rel_tol=1e-4)


def test_extremes_disjoint_and_overlapping(quotes):
    vol = V.volatility(quotes)
    ext = [(r.side, r.rank, r.symbol) for r in R.extremes(vol, 2, True).collect()]
    assert sorted(ext) == [("high", 1, "CCC"), ("low", 1, "AAA"), ("low", 2, "BBB")]
    ext = [(r.side, r.rank, r.symbol) for r in R.extremes(vol, 2, False).collect()]
    assert sorted(ext) == [("high", 1, "CCC"), ("high", 2, "BBB"), ("low", 1, "AAA"),
                           ("low", 2, "BBB")]


def test_report_and_row_keys(quotes):
    ext = R.extremes(V.volatility(quotes), 2)
    lines = {r.line_no: r.line for r in R.report_lines(ext).collect()}
    assert lines[1] == R.LOW_HEADING and lines[4] == R.SPACER and lines[5] == R.HIGH_HEADING
    assert lines[2].endswith(",AAA") and lines[3].endswith(",BBB") and lines[6].endswith(",CCC")
    keys = {r.row_key: r.symbol for r in R.result_row_keys(ext).collect()}
    assert keys == {11: "AAA", 12: "BBB", 13: "CCC"}


def test_month_endpoints_resolve_repeated_dates(quotes):
    ends = {(r.symbol, r.month): (r.start_price, r.end_price)
            for r in P.month_endpoints(quotes).collect()}
    assert ends[("AAA", 1)] == (8.0, 10.0)


def test_dedupe_keeps_highest_close(quotes):
    rows = P.dedupe_quotes(quotes).where("symbol = 'AAA' AND date = '2013-01-02'").collect()
    assert [r.adj_close for r in rows] == [8.0]


POST_TIME = "Thu Mar 12 20:30:21 +0000 2015"


@pytest.fixture(scope="module")
def post_lines(spark):
    # Made-up post lines for the test.
    texts = ["Win win WIN", "win! #win winner", "we win today, or lose", "never lose,,,", ""]
    rows = [(1, "Team.csv", i + 1, f"{POST_TIME},{t}", dt.datetime(2015, 3, 13))
            for i, t in enumerate(texts)]
    rows.append((1, "Team.csv", 99, "no comma here\r", dt.datetime(2015, 3, 13)))
    rows.append((1, "Team.csv", 100, "Xyz Foo 99 junk,text", dt.datetime(2015, 3, 13)))
    return spark.createDataFrame(
        rows, "batch_id BIGINT, file_name STRING, line_no INT, line STRING, fetched_at TIMESTAMP")


def _counts(df):
    return {(r.term): r.n for r in df.collect()}


def test_post_parsing_rules(post_lines):
    lenient = {r.line_no: r for r in PS.parse_posts(post_lines, "lenient").collect()}
    assert lenient[3].text == "we win today, or lose"
    assert lenient[4].text == "never lose"
    assert lenient[5].text == ""
    assert lenient[1].created_at == dt.datetime(2015, 3, 12, 20, 30, 21)
    assert lenient[100].created_at is None
    strict = {r.line_no for r in PS.parse_posts(post_lines, "strict").collect()}
    assert strict == {1, 2, 4, 100}
    rejects = {r.line_no: r.reason for r in PS.post_line_rejects(post_lines).collect()}
    assert rejects == {99: "no_comma", 100: "bad_timestamp"}


def test_price_line_rules(spark):
    # Made-up price file lines for the test.
    lines = ["Date,Open,High,Low,Close,Volume,Adj Close", "2014-12-31,1,2,0.5,1.5,000,1.4\r",
             "2014-12-30,1,2,0.5,1.5,100,1.3,,", "2014-12-29,1,2,0.5,1.5,100", "12/28/2014,1,2,3,4,5,6",
             "2014-02-30,1,2,3,4,5,6", "2014-12-26,null,-,3,4,5,6", "2014-12-25,1,2,3,4,5,6,7", "",
             "2014-12-24,1,2,3,4,5,NaN", "2014-12-31,1,2,0.5,1.5,000,1.45"]
    df = spark.createDataFrame([("X.A.csv", i + 1, t) for i, t in enumerate(lines)],
                               "file_name STRING, line_no INT, line STRING")
    loaded = {(r.date.isoformat(), r.adj_close, r.open, r.volume) for r in PF.load_prices(df).collect()}
    assert loaded == {("2014-12-31", 1.45, 1.0, 0.0), ("2014-12-30", 1.3, 1.0, 100.0),
                      ("2014-12-26", 6.0, None, 5.0)}
    rejects = {r.line_no for r in PF.price_line_rejects(df).collect()}
    assert rejects == {1, 4, 5, 6, 8, 9, 10}
    sym = PF.symbols_of_files(df).collect()[0]
    assert (sym.symbol, sym.symbol_first_dot) == ("X.A", "X")
    counted = {r.line_no: r.n_fields for r in PF.require_fields(df, 7).collect()}
    assert 3 in counted and 8 not in counted


def test_forecast_examples(spark):
    tt = spark.createDataFrame([("S", [10.0, 12.0, 11.0, 13.0], [0.0])], "symbol STRING, train ARRAY<DOUBLE>, test ARRAY<DOUBLE>")
    assert [r.forecast for r in FC.ses_fixed_forecast(tt, 0.5, 3).collect()] == [12.0] * 3
    tt = spark.createDataFrame([("S", [11.0, 22.0, 13.0, 24.0, 15.0, 26.0], [0.0])],
                               "symbol STRING, train ARRAY<DOUBLE>, test ARRAY<DOUBLE>")
    ts = sorted((r.step, r.forecast, r.season) for r in FC.trend_season_forecast(tt, 2, 2).collect())
    assert [(s, round(f, 9), se) for s, f, se in ts] == [(1, 17.0, 1), (2, 28.0, 2)]
    tt = spark.createDataFrame([("S", [1.0, 3.0, 4.0, 7.0], [0.0])], "symbol STRING, train ARRAY<DOUBLE>, test ARRAY<DOUBLE>")
    assert [r.forecast for r in FC.drift_forecast(tt, 2).orderBy("step").collect()] == [9.0, 11.0]
    fc = spark.createDataFrame([("S", 1, 12.0), ("S", 2, 12.0)], "symbol STRING, step INT, forecast DOUBLE")
    tt = spark.createDataFrame([("S", [1.0], [13.0, 9.0])], "symbol STRING, train ARRAY<DOUBLE>, test ARRAY<DOUBLE>")
    score = FC.holdout_scores(fc, tt, "m").collect()[0]
    assert (score.sae, score.mae) == (4.0, 2.0)


def test_screen_and_split(spark):
    rows = []
    for sym, n in (("A753", 753), ("B754", 754), ("C755", 755)):
        start = dt.date(2012, 1, 1)
        rows += [(sym, start + dt.timedelta(days=i), 1.0 + i) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol STRING, date DATE, adj_close DOUBLE")
    ok = {r.symbol for r in SR.screen(df).where("eligible").collect()}
    assert ok == {"B754"}
    split = SR.holdout_split(SR.series_arrays(df), 10)
    counts = {r.split: r.c for r in split.groupBy("split").agg(F.count("*").alias("c")).collect()}
    assert counts == {"train": 744, "test": 10}
    idx = SR.index_series(df.withColumn("open", F.lit(None)).where("symbol = 'B754'"))
    seasons = [r.season for r in idx.where("t > 744").orderBy("t").collect()]
    assert seasons == list(range(15, 25))


def test_key_value_lines_and_ordinals(spark):
    # Made-up key/value lines for the test.
    lines = ["a\ty", "a\tx", "b\tp\tq", "c\t", "\tz", "plain"]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(lines)],
                               "file_name STRING, line_no INT, line STRING")
    kv = KV.read_key_values(df).withColumnRenamed("key", "row_key")
    got = {(r.row_key, r.ordinal, r.value) for r in
           C.ordinals_within_key(kv, "row_key", ["value", "file_name", "line_no"]).collect()}
    assert got == {("a", 0, "x"), ("a", 1, "y"), ("b", 0, "p\tq"), ("c", 0, "")}
    rejects = {r.line_no: r.reason for r in KV.key_value_rejects(df).collect()}
    assert rejects == {5: "empty_key", 6: "no_tab"}


def test_ranges_counters_labels(spark):
    keys = spark.createDataFrame([("a",), ("g",), ("h",), ("z",)], "row_key STRING")
    splits = spark.createDataFrame([("p",), ("g",)], "split STRING")
    assert {r.row_key: r.range_id for r in C.range_ids(keys, "row_key", splits).collect()} == \
        {"a": 0, "g": 0, "h": 1, "z": 2}
    cells = spark.createDataFrame([("r", "f", "q", "", 1, "2"), ("r", "f", "q", "", 2, "3")],
                                  C.CELL_SCHEMA)
    assert C.sum_counters(cells).collect()[0].total == 5
    assert C.latest_cells(cells).collect()[0].value == "3"
    labelled = spark.createDataFrame([("r", "f", "q", v, 1, "1") for v in ("east", "west", "public", "")],
                                     C.CELL_SCHEMA)
    assert {r.visibility for r in C.visible(labelled, ["east"]).collect()} == {"east", ""}
