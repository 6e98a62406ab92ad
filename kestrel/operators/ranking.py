"""Top-k lists of volatility and their printable and keyed forms.

Every list is a global top-k: Spark plans ``orderBy(...).limit(k)`` as a per-partition
top-k followed by a merge of at most ``k`` rows per partition (``TakeOrderedAndProject``),
so no task ever sorts the full symbol table. Windows used for numbering run only on those
already-limited rows (at most ``2k``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.volatility import rankable

# Heading, spacer and heading lines of the printed extremes report.
LOW_HEADING = "  Top10 with LOW Volatility  "
SPACER = "  "
HIGH_HEADING = " Top10 with HIGH Volatility "


def _low_order() -> list[Column]:
    return [F.col("volatility").asc(), F.col("symbol").asc()]


def _high_order() -> list[Column]:
    return [F.col("volatility").desc(), F.col("symbol").desc()]


def _numbered(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    # Only ever applied to a limited frame of at most 2k rows.
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def lowest_k(vol: DataFrame, k: int = 10) -> DataFrame:
    """``rank, symbol, volatility`` of the ``k`` least volatile ranked symbols."""
    top = rankable(vol).select("symbol", "volatility").orderBy(*_low_order()).limit(k)
    return _numbered(top, _low_order()).select("rank", "symbol", "volatility")


def highest_k(vol: DataFrame, k: int = 10) -> DataFrame:
    """``rank, symbol, volatility`` of the ``k`` most volatile ranked symbols."""
    top = rankable(vol).select("symbol", "volatility").orderBy(*_high_order()).limit(k)
    return _numbered(top, _high_order()).select("rank", "symbol", "volatility")


def extremes(vol: DataFrame, k: int = 10, disjoint: bool = True) -> DataFrame:
    """``side, rank, symbol, volatility``: the low list, then the high list.

    With ``disjoint=True`` the high list is drawn from the symbols not already in the low
    list (the high side is taken from the top ``2k`` by descending order, which must hold
    the answer because at most ``k`` of them can be excluded). With ``disjoint=False`` both
    lists come from all ranked symbols and a symbol may appear on both sides.
    """
    ranked = rankable(vol).select("symbol", "volatility")
    low = ranked.orderBy(*_low_order()).limit(k)
    if disjoint:
        candidates = ranked.orderBy(*_high_order()).limit(2 * k)
        # Both sides are limited to at most 2k rows, so broadcasting is safe.
        high = (candidates.join(F.broadcast(low.select("symbol")), "symbol", "left_anti")
                .orderBy(*_high_order()).limit(k))
    else:
        high = ranked.orderBy(*_high_order()).limit(k)
    low_n = _numbered(low, _low_order()).withColumn("side", F.lit("low"))
    high_n = _numbered(high, _high_order()).withColumn("side", F.lit("high"))
    cols = ["side", "rank", "symbol", "volatility"]
    return low_n.select(*cols).unionByName(high_n.select(*cols))


def _list_position(ext: DataFrame) -> Column:
    """1, 2, ... through the low list and on through the high list (tiny frame only)."""
    side_order = F.when(F.col("side") == "low", 0).otherwise(1)
    return F.row_number().over(Window.orderBy(side_order, F.col("rank")))


def report_lines(ext: DataFrame) -> DataFrame:
    """The printable report of :func:`extremes` output.

    Lines: the low heading, one ``volatility,symbol`` line per low symbol, a spacer, the
    high heading, then the high lines. ``line_no`` counts from 1; heading and spacer lines
    carry NULL symbol and volatility. Works on the at most ``2k`` extreme rows.
    """
    pos = _list_position(ext)
    body = ext.select("side", "symbol", "volatility", pos.alias("p")).select(
        F.when(F.col("side") == "low", F.col("p") + 1).otherwise(F.col("p") + 3)
        .cast("int").alias("line_no"),
        "symbol", "volatility",
        F.concat(F.col("volatility").cast("string"), F.lit(","), F.col("symbol")).alias("line"))
    n_low = ext.agg(F.count_if(F.col("side") == "low").cast("int").alias("n"))
    heads = n_low.select(F.inline(F.array(
        F.struct(F.lit(1).alias("line_no"), F.lit(LOW_HEADING).alias("line")),
        F.struct((F.col("n") + 2).alias("line_no"), F.lit(SPACER).alias("line")),
        F.struct((F.col("n") + 3).alias("line_no"), F.lit(HIGH_HEADING).alias("line")))))
    heads = heads.select("line_no", F.lit(None).cast("string").alias("symbol"),
                         F.lit(None).cast("double").alias("volatility"), "line")
    return body.unionByName(heads)


def result_row_keys(ext: DataFrame, start: int = 11) -> DataFrame:
    """``row_key, side, symbol, volatility``: one counter from ``start`` through the low list
    and then the high list (11..20 and 21..30 when both lists hold ten)."""
    return ext.select((_list_position(ext) + (start - 1)).cast("int").alias("row_key"),
                      "side", "symbol", "volatility")
