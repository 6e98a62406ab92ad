"""Corrections of stored prices, with figures worked out by hand. All prices are made up for the test."""

from __future__ import annotations

from pytest import approx

from kestrel.plans import cells
from kestrel.tables import SCHEMAS


def _writes(key: str, symbol: str, date: tuple, *prices: str) -> list[tuple]:
    fixed = [("stock", "name", symbol), *(("time", name, part) for name, part in zip(("yr", "mm", "dd"), date))]
    return ([(key, family, qualifier, "", 1, value) for family, qualifier, value in fixed]
            + [(key, "price", "price", "", ts, price) for ts, price in enumerate(prices, 1)])


def test_corrections_change_volatility_and_rank(spark, tmp_path):
    rows = []
    for symbol, january, february in (("A", ["110"], ["100", "140"]), ("B", ["120"], ["100"]), ("C", ["x", "100"], ["100"])):
        rows += _writes(f"{symbol}1", symbol, ("2020", "1", "2"), "100")
        rows += _writes(f"{symbol}2", symbol, ("2020", "01", "30"), *january)
        rows += _writes(f"{symbol}3", symbol, ("2020", "2", "3"), "100")
        rows += _writes(f"{symbol}4", symbol, ("2020", "2", "28"), *february)
    rows += _writes("bad", "D", ("2020", "2", "30"), "100")      # no such day
    spark.createDataFrame(rows, SCHEMAS["price_cells"]).write.parquet(f"{tmp_path}/price_cells.parquet")
    found = {r.symbol: tuple(r)[1:] for r in cells.restated_volatility(spark, str(tmp_path)).collect()}
    # Monthly returns: A 10 % and 0 %, corrected to 10 % and 40 %; B 20 % and 0 %; C none.
    half = 0.5 ** 0.5
    expected = {"A": (1, 0.1 * half, 0.3 * half, 1, 2), "B": (0, 0.2 * half, 0.2 * half, 2, 1), "C": (1, 0.0, 0.0, None, None)}
    assert set(found) == set(expected)
    for symbol, (days, before, after, rank_before, rank_after) in expected.items():
        assert found[symbol] == (days, approx(before), approx(after), rank_before, rank_after)
