"""Properties checked against brute force on generated rows (all made up)."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators import cells as C
from kestrel.operators import volatility as V

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["k1", "k2", "K3", "hot", "hot ", "z", "é"])


@SETTINGS
@given(st.lists(st.tuples(keys, st.text(max_size=3)), min_size=1, max_size=60))
def test_ordinals_match_brute_force(spark, rows):
    # A hot key gets extra copies so it spans several range partitions.
    rows = rows + [("hot", "v")] * 25
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)],
                               "row_key STRING, value STRING, line_no INT").repartition(5)
    got = sorted((r.row_key, r.ordinal, r.value) for r in
                 C.ordinals_within_key(df, "row_key", ["value", "line_no"]).collect())
    want = []
    by_key = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    for k, vs in by_key.items():
        # Code-point order, as Spark compares strings (UTF-8 byte order).
        for i, v in enumerate(sorted(vs, key=lambda s: s.encode("utf-8"))):
            want.append((k, i, v))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.text(min_size=0, max_size=4), min_size=1, max_size=40),
       st.lists(st.text(min_size=1, max_size=3), min_size=0, max_size=8))
def test_range_ids_match_bisect(spark, key_list, split_list):
    keys_df = spark.createDataFrame([(k,) for k in key_list], "row_key STRING")
    splits_df = spark.createDataFrame([(s,) for s in split_list], "split STRING")
    got = {r.row_key: r.range_id for r in C.range_ids(keys_df, "row_key", splits_df).collect()}
    enc = sorted({s.encode("utf-8") for s in split_list})
    want = {k: bisect.bisect_left(enc, k.encode("utf-8")) for k in key_list}
    assert got == want


def _random_quotes(seed: int, n_symbols: int = 6):
    rng = random.Random(seed)
    rows = []
    for s in range(n_symbols):
        day = dt.date(2013, 1, 1)
        for _ in range(rng.randint(15, 90)):
            day += dt.timedelta(days=rng.randint(1, 3))
            rows.append((f"S{s}", day, rng.uniform(5, 50)))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_volatility_ignores_order_partitioning_and_scale(spark, seed):
    rows = _random_quotes(seed)
    schema = "symbol STRING, date DATE, adj_close DOUBLE"
    base = {r.symbol: r.volatility for r in V.volatility(spark.createDataFrame(rows, schema)).collect()}
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    scaled = [(s, d, p * 3.5) for s, d, p in shuffled]
    other = V.volatility(spark.createDataFrame(scaled, schema).repartition(7))
    for r in other.collect():
        if base[r.symbol] is None:
            assert r.volatility is None
        else:
            assert r.volatility == pytest.approx(base[r.symbol], rel=1e-9)


def test_cells_round_trip(spark):
    rows = spark.createDataFrame([("r1", "A", "1", None), ("r2", None, "2", "x"), ("r3", "C", None, None)],
                                 "row_key STRING, a STRING, b STRING, c STRING")
    mapping = [("f", "a", "a"), ("f", "b", "b"), ("g", "c", "c")]
    cells = C.to_cells(rows, "row_key", mapping, ts=5)
    back = C.current_values(cells, mapping)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())


def test_loading_twice_doubles_counters(spark):
    cells = spark.createDataFrame([("r", "f", "q", "east", 1, "3"), ("r", "f", "q", "", 2, "-2"),
                                   ("r", "f", "q", "east", 3, "n/a")], C.CELL_SCHEMA)
    once = {r.visibility: r.total for r in C.sum_counters(cells).collect()}
    twice = {r.visibility: r.total for r in C.sum_counters(cells.unionByName(cells)).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}
