"""Operators on small made-up tables whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.functions import date_key, month_key
from kestrel.operators import prices as P
from kestrel.operators import ranking as R
from kestrel.operators import volatility as V
from kestrel.sources import price_files as PF
from kestrel.tables import SCHEMAS


def _rows(frame) -> list[tuple]:
    return sorted((tuple(row) for row in frame.collect()), key=str)


@pytest.fixture(scope="module")
def prices(spark):
    days = [("A", "2014-01-03", 8.0), ("A", "2014-01-03", 9.0), ("A", "2014-01-30", 10.0), ("A", "2014-01-10", 1.0),
            ("A", "2014-02-28", 5.0), ("A", "2014-01-01", None), ("B", "2013-01-31", 2.0)]
    return spark.createDataFrame([(symbol, dt.date.fromisoformat(day), 0.0, 0.0, 0.0, 7.0, 0.0, close) for symbol, day, close in days],
                                 SCHEMAS["quotes"])


def test_price_points_keep_the_highest_close_of_a_day(prices):
    assert _rows(P.price_points(prices)) == [
        ("A", 2014, 1, 10, 1.0), ("A", 2014, 1, 3, 9.0), ("A", 2014, 1, 30, 10.0), ("A", 2014, 2, 28, 5.0), ("B", 2013, 1, 31, 2.0)]


def test_months_of_a_symbol(prices):
    assert _rows(P.month_bounds(prices)) == [("A", 2014, 1, 3, 30), ("A", 2014, 2, 28, 28), ("B", 2013, 1, 31, 31)]
    assert _rows(P.distinct_symbol_months(prices)) == [("A", 2014, 1), ("A", 2014, 2), ("B", 2013, 1)]
    bags = {(r.symbol, r.month): [tuple(day) for day in r.days] for r in P.monthly_price_bags(prices).collect()}
    assert bags == {("A", 1): [(3, 9.0), (10, 1.0), (30, 10.0)], ("A", 2): [(28, 5.0)], ("B", 1): [(31, 2.0)]}


def test_deviations_of_returns(spark):
    returns = spark.createDataFrame(
        [("A", 2014, 1, 0.25), ("A", 2014, 2, 0.75), ("A", 2014, 3, None), ("B", 2014, 1, 3.0), ("C", 2014, 1, None)],
        "symbol STRING, year INT, month INT, xi DOUBLE")
    assert _rows(V.mean_return(returns)) == [("A", 0.5), ("B", 3.0), ("C", None)]
    assert _rows(V.squared_deviations(returns)) == [("A", 2014, 1, 0.25, 0.0625), ("A", 2014, 2, 0.75, 0.0625), ("B", 2014, 1, 3.0, 0.0)]
    assert _rows(V.deviation_totals(returns)) == [("A", 0.125, 3), ("B", 0.0, 1), ("C", None, 1)]


def test_least_and_most_volatile(spark):
    vol = spark.createDataFrame([("D", 0.5), ("C", 0.5), ("A", 0.1), ("Z", 0.0), ("N", None), ("Q", float("nan")), ("B", 2.0)],
                                "symbol STRING, volatility DOUBLE")
    assert _rows(R.lowest_k(vol, 3)) == [(1, "A", 0.1), (2, "C", 0.5), (3, "D", 0.5)]
    assert _rows(R.highest_k(vol, 3)) == [(1, "B", 2.0), (2, "D", 0.5), (3, "C", 0.5)]


def test_lines_that_are_no_headers(spark):
    lines = ["Date,Open", "2014-01-02,1\r", "2014-02-30,1", "01/02/2014,1", "", "2014-01-03"]
    frame = spark.createDataFrame([("a.csv", k, line) for k, line in enumerate(lines)], SCHEMAS["price_lines"])
    assert _rows(PF.drop_headers(frame)) == [("a.csv", 1, "2014-01-02,1"), ("a.csv", 5, "2014-01-03")]


def test_row_keys(spark):
    row = spark.range(1).select(month_key(F.lit("A#"), F.lit(987), F.lit(3)), date_key(F.lit("B"), F.lit("2014-01-02").cast("date"))).first()
    assert tuple(row) == ("A##0987#03", "B#2014-01-02")


def test_term_counts_add_to_earlier_loads(spark, tmp_path):
    from kestrel.plans.cells import term_count_cells
    stamp, now = "Thu Mar 12 20:30:21 +0000 2015,", dt.datetime(2015, 3, 13)
    tables = {
        "post_lines": [(1, "Owls.csv", 1, stamp + "Win win today, or lose", now), (1, "Elks.csv", 1, stamp + "win", now)],
        "tag_groups": [("Owls", "east")],
        "counter_cells": [("Owls_win", "Owls", "win", "east", 5, "40", 1), ("Owls_win", "Owls", "win", "west", 5, "7", 1),
                          ("Owls_win", "Owls", "win", "east", 6, "n/a", 2)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = term_count_cells(spark, str(tmp_path), auths=["east"], out_dir=f"{tmp_path}/out")
    assert _rows(got) == [("Owls_lose", "Owls", "lose", "east", 1), ("Owls_win", "Owls", "win", "east", 42)]
