"""Volatility jobs over the ``quotes`` table.

The flagship ranks symbols by the sample standard deviation of their within-month returns
and lists the ten least and ten most volatile. The other jobs expose each stage (points,
month bounds, endpoints, returns, means, deviations, totals) and the outputs around it
(replaceable tables, tab-separated text, cells, the printed report).

Each ``*_SQL`` constant states the same result for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import date_key, decimal_text
from kestrel.operators import prices as P
from kestrel.operators import ranking as R
from kestrel.operators import volatility as V
from kestrel.session import job_dir
from kestrel.sources import sinks
from kestrel.tables import SCHEMAS, read_table

K = 10


def _quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quotes")


# --- SQL statements of the same results (DuckDB dialect) -------------------------------

# Counted daily closes -> month ends -> returns -> per-symbol volatility.
VOLATILITY_STAGES_SQL = """
WITH daily AS (
  SELECT symbol, date, max(adj_close) AS adj_close FROM quotes
  WHERE adj_close IS NOT NULL AND NOT isnan(adj_close) GROUP BY symbol, date),
ends AS (
  SELECT symbol, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(min(date)) AS INTEGER) AS start_day, arg_min(adj_close, date) AS start_price,
         CAST(day(max(date)) AS INTEGER) AS end_day, arg_max(adj_close, date) AS end_price
  FROM daily GROUP BY 1, 2, 3),
returns AS (
  SELECT symbol, year, month,
         CASE WHEN start_price = 0 THEN NULL ELSE (end_price - start_price) / start_price END AS xi
  FROM ends),
vol AS (
  SELECT symbol, count(*) AS n_months,
         CASE WHEN count(xi) = count(*) THEN stddev_samp(xi) END AS volatility
  FROM returns GROUP BY symbol),
ranked AS (
  SELECT symbol, volatility FROM vol
  WHERE volatility IS NOT NULL AND NOT isnan(volatility) AND volatility <> 0)
"""

BEST_RETURN_FOR_RISK_SQL = VOLATILITY_STAGES_SQL + """
, risk AS (
  SELECT symbol, stddev_samp(xi ORDER BY xi) AS volatility, avg(xi ORDER BY xi) AS mean_xi FROM returns
  GROUP BY symbol HAVING count(*) > 1 AND count(xi) = count(*) AND min(xi) < max(xi))
SELECT * FROM risk WHERE NOT EXISTS (
  SELECT 1 FROM risk AS rival WHERE rival.volatility <= risk.volatility AND rival.mean_xi >= risk.mean_xi
    AND (rival.volatility < risk.volatility OR rival.mean_xi > risk.mean_xi))"""

SYMBOL_VOLATILITY_SQL = VOLATILITY_STAGES_SQL + "SELECT symbol, n_months, volatility FROM vol"

RANKABLE_VOLATILITY_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol, n_months, volatility FROM vol
WHERE volatility IS NOT NULL AND NOT isnan(volatility) AND volatility <> 0"""

VOLATILITY_MIN_TWO_MONTHS_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol, n_months, volatility FROM vol WHERE n_months >= 2"""

SYMBOL_VOLATILITY_NULL_COUNTED_SQL = VOLATILITY_STAGES_SQL + """
, stats AS (
  SELECT symbol, count(*) AS n, count(xi) AS nv, avg(xi) AS m FROM returns GROUP BY symbol),
dev AS (
  SELECT r.symbol, sum((r.xi - s.m) * (r.xi - s.m)) AS sum_sq
  FROM returns r JOIN stats s USING (symbol) GROUP BY r.symbol)
SELECT s.symbol, s.n AS n_months,
       CASE WHEN s.n > 1 AND s.nv > 0 THEN sqrt(d.sum_sq / (s.n - 1)) END AS volatility
FROM stats s JOIN dev d USING (symbol)"""

VOLATILITY_EXTREMES_SQL = VOLATILITY_STAGES_SQL + """
, low AS (
  SELECT symbol, volatility,
         CAST(row_number() OVER (ORDER BY volatility, symbol) AS INTEGER) AS rank
  FROM ranked QUALIFY rank <= 10),
high AS (
  SELECT symbol, volatility,
         CAST(row_number() OVER (ORDER BY volatility DESC, symbol DESC) AS INTEGER) AS rank
  FROM ranked WHERE symbol NOT IN (SELECT symbol FROM low) QUALIFY rank <= 10)
SELECT 'low' AS side, rank, symbol, volatility FROM low
UNION ALL
SELECT 'high' AS side, rank, symbol, volatility FROM high"""

VOLATILITY_EXTREMES_OVERLAPPING_SQL = VOLATILITY_STAGES_SQL + """
, low AS (
  SELECT symbol, volatility,
         CAST(row_number() OVER (ORDER BY volatility, symbol) AS INTEGER) AS rank
  FROM ranked QUALIFY rank <= 10),
high AS (
  SELECT symbol, volatility,
         CAST(row_number() OVER (ORDER BY volatility DESC, symbol DESC) AS INTEGER) AS rank
  FROM ranked QUALIFY rank <= 10)
SELECT 'low' AS side, rank, symbol, volatility FROM low
UNION ALL
SELECT 'high' AS side, rank, symbol, volatility FROM high"""

VOLATILITY_STAGED_TABLES_SQL = VOLATILITY_STAGES_SQL + """
, two AS (SELECT * FROM ranked WHERE symbol IN (SELECT symbol FROM vol WHERE n_months >= 2)),
low AS (
  SELECT symbol, volatility,
         CAST(row_number() OVER (ORDER BY volatility, symbol) AS INTEGER) AS rank
  FROM two QUALIFY rank <= 10),
high AS (
  SELECT symbol, volatility,
         CAST(row_number() OVER (ORDER BY volatility DESC, symbol DESC) AS INTEGER) AS rank
  FROM two QUALIFY rank <= 10)
SELECT 'low' AS side, rank, symbol, volatility FROM low
UNION ALL
SELECT 'high' AS side, rank, symbol, volatility FROM high"""

LOWEST_VOLATILITY_SQL = VOLATILITY_STAGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY volatility, symbol) AS INTEGER) AS rank, symbol, volatility
FROM ranked QUALIFY rank <= 10"""

HIGHEST_VOLATILITY_SQL = VOLATILITY_STAGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY volatility DESC, symbol DESC) AS INTEGER) AS rank,
       symbol, volatility
FROM ranked QUALIFY rank <= 10"""

RESULT_ROW_KEYS_SQL = "SELECT CAST(10 + row_number() OVER (ORDER BY CASE side WHEN 'low' " \
    "THEN 0 ELSE 1 END, rank) AS INTEGER) AS row_key, side, symbol, volatility FROM (" + \
    VOLATILITY_EXTREMES_SQL + ") e"

PRICE_POINTS_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, adj_close FROM daily"""

MONTH_BOUNDS_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol, year, month, start_day AS min_day, end_day AS max_day FROM ends"""

MONTH_ENDPOINTS_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol, year, month, start_price, end_price FROM ends"""

MONTH_START_END_PAIRS_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol, year, month, start_day, start_price, end_day, end_price FROM ends"""

MONTH_BOUNDARY_ROWS_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol, year, month, 'first' AS side, start_day AS day, start_price AS adj_close FROM ends
UNION ALL
SELECT symbol, year, month, 'last' AS side, end_day AS day, end_price AS adj_close FROM ends"""

MONTHLY_RETURNS_SQL = VOLATILITY_STAGES_SQL + "SELECT symbol, year, month, xi FROM returns"

MEAN_MONTHLY_RETURN_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol, avg(xi) AS mean_xi FROM returns GROUP BY symbol"""

SQUARED_DEVIATIONS_SQL = VOLATILITY_STAGES_SQL + """
, m AS (SELECT symbol, avg(xi) AS mean_xi FROM returns GROUP BY symbol)
SELECT r.symbol, r.year, r.month, r.xi, (r.xi - m.mean_xi) * (r.xi - m.mean_xi) AS sq
FROM returns r JOIN m USING (symbol) WHERE r.xi IS NOT NULL"""

DEVIATION_TOTALS_SQL = VOLATILITY_STAGES_SQL + """
, m AS (SELECT symbol, avg(xi) AS mean_xi FROM returns GROUP BY symbol)
SELECT r.symbol, sum((r.xi - m.mean_xi) * (r.xi - m.mean_xi)) AS sum_sq, count(*) AS n_months
FROM returns r JOIN m USING (symbol) GROUP BY r.symbol"""

DISTINCT_SYMBOL_MONTHS_SQL = VOLATILITY_STAGES_SQL + "SELECT symbol, year, month FROM ends"

MONTHLY_PRICE_BAGS_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       list({'day': CAST(day(date) AS INTEGER), 'adj_close': adj_close} ORDER BY day(date)) AS days
FROM daily GROUP BY 1, 2, 3"""

DEDUPE_QUOTES_SQL = """
SELECT symbol, date, open, high, low, close, volume, adj_close FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY adj_close DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
             open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  FROM quotes WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)) WHERE rn = 1"""

REPLACE_VOLATILITY_TABLE_SQL = SYMBOL_VOLATILITY_SQL

WRITE_TAB_SEPARATED_VOLATILITY_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol, volatility FROM vol WHERE volatility IS NOT NULL"""

MONTHLY_RETURN_CELLS_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol || '#' || lpad(CAST(year AS VARCHAR), 4, '0') || '#' || lpad(CAST(month AS VARCHAR), 2, '0')
         AS row_key,
       symbol || '#' || lpad(CAST(year AS VARCHAR), 4, '0') || '#' || lpad(CAST(month AS VARCHAR), 2, '0')
         AS name,
       xi
FROM returns WHERE xi IS NOT NULL"""

VOLATILITY_CELLS_SQL = VOLATILITY_STAGES_SQL + """
SELECT symbol AS row_key, symbol AS name, volatility FROM vol WHERE volatility IS NOT NULL"""

SEQUENCE_FILE_ROUND_TRIP_SQL = "SELECT symbol, date, open, high, low, close, volume, adj_close FROM quotes"


# --- jobs ----------------------------------------------------------------------------

def dedupe_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per counted (symbol, date), keeping the highest adjusted close."""
    return P.dedupe_quotes(_quotes(spark, base_dir))


def price_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbol, date parts and adjusted close of each counted price row."""
    return P.price_points(_quotes(spark, base_dir))


def month_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last trading day of each symbol-month."""
    return P.month_bounds(_quotes(spark, base_dir))


def month_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted close on each symbol-month's first and last trading day."""
    return P.month_endpoints(_quotes(spark, base_dir))


def month_start_end_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """A month's start and end prices, with their days, on one row."""
    return P.month_start_end(_quotes(spark, base_dir))


def month_boundary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first-day and last-day rows of each symbol-month, tagged by side."""
    return P.month_boundary_rows(_quotes(spark, base_dir))


def distinct_symbol_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol-month that holds counted price rows."""
    return P.distinct_symbol_months(_quotes(spark, base_dir))


def monthly_price_bags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol-month's daily closes nested into one list sorted by day."""
    return P.monthly_price_bags(_quotes(spark, base_dir))


def monthly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-month simple return of every symbol-month."""
    return V.monthly_returns(_quotes(spark, base_dir))


def mean_monthly_return(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean within-month return per symbol."""
    return V.mean_return(V.monthly_returns(_quotes(spark, base_dir)))


def squared_deviations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each monthly return's squared deviation from its symbol's mean."""
    return V.squared_deviations(V.monthly_returns(_quotes(spark, base_dir)))


def deviation_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol, the sum of squared deviations and the number of months."""
    return V.deviation_totals(V.monthly_returns(_quotes(spark, base_dir)))


def symbol_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-symbol volatility; a NULL return (zero start price) voids the symbol."""
    return V.volatility(_quotes(spark, base_dir))


def symbol_volatility_null_counted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volatility that skips NULL returns in the sums but counts them in ``n``."""
    return V.volatility(_quotes(spark, base_dir), null_returns="count")


def volatility_min_two_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volatility of symbols with at least two monthly returns."""
    return V.min_months(V.volatility(_quotes(spark, base_dir)), 2)


def rankable_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-symbol volatility that can be ranked (not NULL, NaN or 0)."""
    return V.rankable(V.volatility(_quotes(spark, base_dir)))


def lowest_volatility(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """The k least volatile symbols, ascending."""
    return R.lowest_k(V.volatility(_quotes(spark, base_dir)), k)


def highest_volatility(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """The k most volatile symbols, descending."""
    return R.highest_k(V.volatility(_quotes(spark, base_dir)), k)


def volatility_extremes(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """The flagship: the k least and k most volatile symbols as two disjoint lists."""
    return R.extremes(V.volatility(_quotes(spark, base_dir)), k, disjoint=True)


def volatility_extremes_overlapping(spark: SparkSession, base_dir: str, k: int = K,
                                    out_dir: str | None = None, show: bool = True) -> DataFrame:
    """Both lists drawn from all ranked symbols; a symbol may be on both sides.

    Prints both lists and writes their union as tab-separated text; returns the union as
    read back from that text.
    """
    out = out_dir or job_dir(spark, "volatility_extremes_overlapping")
    ext = R.extremes(V.volatility(_quotes(spark, base_dir)), k, disjoint=False)
    kept = sinks.stored(ext, f"{out}/extremes")
    if show:
        kept.where(F.col("side") == "low").orderBy("rank").show(k, truncate=False)
        kept.where(F.col("side") == "high").orderBy("rank").show(k, truncate=False)
    sinks.write_delimited(kept, f"{out}/union_tsv", sep="\t")
    return sinks.read_delimited(spark, f"{out}/union_tsv",
                                "side STRING, rank INT, symbol STRING, volatility DOUBLE")


def extremes_report_lines(spark: SparkSession, base_dir: str, k: int = K,
                          out_dir: str | None = None) -> DataFrame:
    """The extremes as a printable report, also written as one text file."""
    out = out_dir or job_dir(spark, "extremes_report_lines")
    lines = R.report_lines(R.extremes(V.volatility(_quotes(spark, base_dir)), k))
    kept = sinks.stored(lines, f"{out}/report_rows")
    sinks.write_text(kept, f"{out}/report_txt", single_file=True)
    return kept


def result_row_keys(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """The disjoint lists numbered by one counter from 11 (low first, then high)."""
    return R.result_row_keys(R.extremes(V.volatility(_quotes(spark, base_dir)), k))


def replace_volatility_table(spark: SparkSession, base_dir: str, table: str = "symbol_volatility",
                             out_dir: str | None = None, runs: int = 2) -> DataFrame:
    """Writes per-symbol volatility to a named table by drop, recreate and fill.

    The job runs ``runs`` times (twice by default) to show that a rerun leaves one copy.
    """
    out = out_dir or job_dir(spark, "replace_volatility_table")
    vol = V.volatility(_quotes(spark, base_dir))
    result = None
    for _ in range(runs):
        result = sinks.replace_table(vol, table, f"{out}/{table}")
    return result


def write_tab_separated_volatility(spark: SparkSession, base_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Per-symbol volatility as headerless ``symbol TAB volatility`` text, read back."""
    out = out_dir or job_dir(spark, "write_tab_separated_volatility")
    vol = V.volatility(_quotes(spark, base_dir)).where(F.col("volatility").isNotNull())
    sinks.write_delimited(vol.select("symbol", "volatility"), f"{out}/volatility_tsv")
    return sinks.read_delimited(spark, f"{out}/volatility_tsv", "symbol STRING, volatility DOUBLE")


def sequence_file_round_trip(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Stores quotes as a SequenceFile of delimited text and reads them back typed."""
    out = out_dir or job_dir(spark, "sequence_file_round_trip")
    sinks.write_sequence_file(_quotes(spark, base_dir), f"{out}/quotes_seq", key_col="symbol")
    return sinks.read_sequence_file(spark, f"{out}/quotes_seq", SCHEMAS["quotes"])


# --- cells of the wide-column price, return and volatility tables ---------------------

def price_rows_to_cells(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each counted price row as five cells keyed ``symbol#yyyy-MM-dd``, written to the raw table."""
    from kestrel.operators import cells as C
    out = out_dir or job_dir(spark, "price_rows_to_cells")
    daily = P.daily_closes(_quotes(spark, base_dir))
    rows = daily.select(
        date_key("symbol", "date").alias("row_key"), "symbol",
        F.date_format("date", "yyyy").alias("yr"), F.date_format("date", "MM").alias("mm"),
        F.date_format("date", "dd").alias("dd"), decimal_text("adj_close").alias("price"))
    cells = C.to_cells(rows, "row_key", [("stock", "name", "symbol"), ("time", "yr", "yr"),
                                         ("time", "mm", "mm"), ("time", "dd", "dd"),
                                         ("price", "price", "price")])
    C.write_cells(cells, f"{out}/raw")
    return C.read_cells(spark, f"{out}/raw").select("row_key", "family", "qualifier", "value")


def monthly_return_cells(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly returns stored as ``name:name`` and ``price:price`` cells keyed ``symbol#yyyy#MM``."""
    from kestrel.operators import cells as C
    out = out_dir or job_dir(spark, "monthly_return_cells")
    frame = V.return_cells_frame(V.monthly_returns(_quotes(spark, base_dir)))
    return C.store_name_price(frame, "xi", f"{out}/xi_table")


def volatility_cells(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-symbol volatility stored as ``name:name`` and ``price:price`` cells keyed by symbol."""
    from kestrel.operators import cells as C
    out = out_dir or job_dir(spark, "volatility_cells")
    vol = V.volatility(_quotes(spark, base_dir)).where(F.col("volatility").isNotNull())
    frame = vol.select(F.col("symbol").alias("row_key"), F.col("symbol").alias("name"), "volatility")
    return C.store_name_price(frame, "volatility", f"{out}/vol_table")


# --- the staged SQL form: every stage a named, replaceable table -----------------------

# Spark SQL statements, one per stage; ``{name}`` is the previous stage's table.
VOLATILITY_STAGE_STATEMENTS = [
    ("points", """
        SELECT symbol, year(date) AS year, month(date) AS month, dayofmonth(date) AS day,
               max(adj_close) AS adj_close
        FROM {quotes} WHERE adj_close IS NOT NULL AND NOT isnan(adj_close)
        GROUP BY symbol, date"""),
    ("bounds", """
        SELECT symbol, year, month, min(day) AS min_day, max(day) AS max_day
        FROM {points} GROUP BY symbol, year, month"""),
    ("start_end", """
        SELECT b.symbol, b.year, b.month, s.day AS start_day, s.adj_close AS start_price,
               e.day AS end_day, e.adj_close AS end_price
        FROM {bounds} b
        JOIN {points} s ON s.symbol = b.symbol AND s.year = b.year AND s.month = b.month
                       AND s.day = b.min_day
        JOIN {points} e ON e.symbol = b.symbol AND e.year = b.year AND e.month = b.month
                       AND e.day = b.max_day"""),
    ("returns", """
        SELECT symbol, year, month, try_divide(end_price - start_price, start_price) AS xi
        FROM {start_end}"""),
    ("means", "SELECT symbol, avg(xi) AS mean_xi FROM {returns} GROUP BY symbol"),
    ("sq_devs", """
        SELECT r.symbol, r.year, r.month, r.xi, pow(r.xi - m.mean_xi, 2) AS sq
        FROM {returns} r JOIN {means} m ON r.symbol = m.symbol"""),
    ("totals", """
        SELECT symbol, sum(sq) AS sum_sq, count(*) AS n_months, count(xi) AS n_valid,
               min(xi) AS min_xi, max(xi) AS max_xi
        FROM {sq_devs} GROUP BY symbol"""),
    ("volatility", """
        SELECT symbol, n_months,
               -- Equal returns have no spread, whatever rounding left in their deviations.
               CASE WHEN n_valid = n_months AND min_xi = max_xi THEN 0D
                    WHEN n_valid = n_months THEN sqrt(sum_sq / (n_months - 1)) END AS volatility
        FROM {totals} WHERE n_months >= 2"""),
]

# Both lists with a global ORDER BY (a per-partition SORT BY would return wrong rows).
VOLATILITY_STAGE_LISTS = """
SELECT 'low' AS side, CAST(row_number() OVER (ORDER BY volatility, symbol) AS INT) AS rank,
       symbol, volatility
FROM (SELECT symbol, volatility FROM {volatility}
      WHERE volatility IS NOT NULL AND NOT isnan(volatility) AND volatility <> 0
      ORDER BY volatility, symbol LIMIT {k}) low
UNION ALL
SELECT 'high' AS side, CAST(row_number() OVER (ORDER BY volatility DESC, symbol DESC) AS INT) AS rank,
       symbol, volatility
FROM (SELECT symbol, volatility FROM {volatility}
      WHERE volatility IS NOT NULL AND NOT isnan(volatility) AND volatility <> 0
      ORDER BY volatility DESC, symbol DESC LIMIT {k}) high"""


def volatility_staged_tables(spark: SparkSession, base_dir: str, k: int = K,
                             prefix: str = "kestrel_vol_", out_dir: str | None = None) -> DataFrame:
    """Volatility in SQL stages, each stage a named table that a rerun drops and recreates.

    Stages: price points, month bounds, month start and end rows (joined back on the day
    bounds), returns, means, squared deviations, totals, volatility. The final lists are
    queried from the volatility table with a global order; they may overlap.
    """
    out = out_dir or job_dir(spark, "volatility_staged_tables")
    tables = {"quotes": _quotes(spark, base_dir)}
    for stage, statement in VOLATILITY_STAGE_STATEMENTS:
        frame = spark.sql(statement, **tables)
        tables[stage] = sinks.replace_table(frame, f"{prefix}{stage}", f"{out}/{stage}")
    lists = VOLATILITY_STAGE_LISTS.replace("{k}", str(int(k)))
    return spark.sql(lists, volatility=tables["volatility"])


def best_return_for_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The symbols that no other beats on both mean monthly return and volatility."""
    return V.unbeaten(V.risk_and_return(V.monthly_returns(_quotes(spark, base_dir))))
