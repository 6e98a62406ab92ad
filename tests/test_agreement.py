"""The three forms of the volatility workload agree on the same prices."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.functions import date_key
from kestrel.operators import cells as C
from kestrel.operators import prices as P
from kestrel.operators import ranking as R
from kestrel.operators import volatility as V
from kestrel.plans import cells as cell_jobs
from kestrel.plans import volatility
from kestrel.tables import read_table
from tests.helpers import normalized


def test_staged_sql_equals_overlapping_lists(spark, data_root):
    base = f"{data_root}/sf0.01"
    staged = volatility.volatility_staged_tables(spark, base).collect()
    direct = R.extremes(V.volatility(read_table(spark, base, "quotes")), 10, disjoint=False).collect()
    assert normalized(staged, 9) == normalized(direct, 9)


def test_cell_table_form_equals_flagship(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    quotes = read_table(spark, base, "quotes")
    daily = P.daily_closes(quotes)
    rows = daily.select(date_key("symbol", "date").alias("row_key"), "symbol",
                        F.date_format("date", "yyyy").alias("yr"), F.date_format("date", "MM").alias("mm"),
                        F.date_format("date", "dd").alias("dd"), F.col("adj_close").cast("string").alias("price"))
    cells = C.to_cells(rows, "row_key", [("stock", "name", "symbol"), ("time", "yr", "yr"),
                                         ("time", "mm", "mm"), ("time", "dd", "dd"),
                                         ("price", "price", "price")], ts=1)
    cell_dir = tmp_path / "tables"
    cell_dir.mkdir()
    cells.write.parquet(str(cell_dir / "price_cells.parquet"))
    from_cells = {r.row_key: (r.symbol, r.volatility)
                  for r in cell_jobs.volatility_from_price_cells(spark, str(cell_dir)).collect()}
    flagship = R.result_row_keys(R.extremes(V.volatility(quotes), 10)).collect()
    assert {str(r.row_key): (r.symbol, round(r.volatility, 12)) for r in flagship} == \
        {k: (s, round(v, 12)) for k, (s, v) in from_cells.items()}
