"""Jobs over raw per-symbol price files (the ``price_lines`` table).

Loading validates every line, quarantines the rejects with their file name and line
number, derives the symbol from the file name and de-duplicates ``(symbol, date)``. The
report job runs the whole volatility workload from the files to the printed report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import ranking as R
from kestrel.operators import volatility as V
from kestrel.operators.cells import to_cells, write_cells
from kestrel.session import job_dir
from kestrel.sources import price_files as PF
from kestrel.sources import sinks
from kestrel.tables import read_table

K = 10


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_lines")


# Every line with its fields, the typed values and whether it loads (DuckDB dialect).
PRICE_LINE_FIELDS_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM price_lines),
s AS (
  SELECT *, CASE WHEN regexp_replace(t, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(t, ',+$', ''), ',') END AS fs FROM l),
p AS (
  SELECT file_name, line_no, line, t, len(fs) AS n,
         regexp_replace(file_name, '\.[^.]*$', '') AS symbol,
         CASE WHEN regexp_matches(fs[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(fs[1], '%Y-%m-%d') AS DATE) END AS date,
         CASE WHEN regexp_matches(fs[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(fs[2] AS DOUBLE) END AS open,
         CASE WHEN regexp_matches(fs[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(fs[3] AS DOUBLE) END AS high,
         CASE WHEN regexp_matches(fs[4], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(fs[4] AS DOUBLE) END AS low,
         CASE WHEN regexp_matches(fs[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(fs[5] AS DOUBLE) END AS close,
         CASE WHEN regexp_matches(fs[6], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(fs[6] AS DOUBLE) END AS volume,
         CASE WHEN regexp_matches(fs[7], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(fs[7] AS DOUBLE) END AS adj_close
  FROM s),
v AS (SELECT *, coalesce(n = 7 AND date IS NOT NULL AND adj_close IS NOT NULL, false) AS loads FROM p),
loaded AS (
  SELECT symbol, date, open, high, low, close, volume, adj_close FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, date
      ORDER BY adj_close DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM v WHERE loads) WHERE rn = 1)
"""

LOAD_PRICE_FILES_SQL = PRICE_LINE_FIELDS_SQL + "SELECT * FROM loaded"

PRICE_LINE_REJECTS_SQL = PRICE_LINE_FIELDS_SQL + "SELECT file_name, line_no, line FROM v WHERE NOT loads"

DROP_PRICE_HEADERS_SQL = r"""
SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM price_lines
WHERE regexp_matches(split_part(regexp_replace(line, '\r$', ''), ',', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND try_strptime(split_part(regexp_replace(line, '\r$', ''), ',', 1), '%Y-%m-%d') IS NOT NULL"""

LINES_WITH_FIELD_COUNT_SQL = PRICE_LINE_FIELDS_SQL + """
SELECT file_name, line_no, CAST(n AS INTEGER) AS n_fields, t AS line FROM v WHERE n = 7"""

SYMBOL_FROM_FILE_NAME_SQL = r"""
SELECT DISTINCT file_name, regexp_replace(file_name, '\.[^.]*$', '') AS symbol,
       split_part(file_name, '.', 1) AS symbol_first_dot
FROM price_lines"""

VOLATILITY_REPORT_FROM_PRICE_FILES_SQL = PRICE_LINE_FIELDS_SQL + """
, ends AS (
  SELECT symbol, year(date) AS y, month(date) AS m,
         arg_min(adj_close, date) AS s, arg_max(adj_close, date) AS e
  FROM loaded GROUP BY 1, 2, 3),
r AS (SELECT symbol, CASE WHEN s = 0 THEN NULL ELSE (e - s) / s END AS xi FROM ends),
vol AS (
  SELECT symbol, CASE WHEN count(xi) = count(*) THEN stddev_samp(xi) END AS volatility
  FROM r GROUP BY symbol),
ranked AS (SELECT * FROM vol WHERE volatility IS NOT NULL AND NOT isnan(volatility) AND volatility <> 0),
low AS (
  SELECT symbol, volatility, row_number() OVER (ORDER BY volatility, symbol) AS p
  FROM ranked QUALIFY p <= 10),
high AS (
  SELECT symbol, volatility, row_number() OVER (ORDER BY volatility DESC, symbol DESC) AS p
  FROM ranked WHERE symbol NOT IN (SELECT symbol FROM low) QUALIFY p <= 10),
nl AS (SELECT count(*) AS n FROM low)
SELECT CAST(p + 1 AS INTEGER) AS line_no, symbol, volatility,
       CAST(volatility AS VARCHAR) || ',' || symbol AS line FROM low
UNION ALL SELECT CAST(1 AS INTEGER), NULL, NULL, '  Top10 with LOW Volatility  '
UNION ALL SELECT CAST(n + 2 AS INTEGER), NULL, NULL, '  ' FROM nl
UNION ALL SELECT CAST(n + 3 AS INTEGER), NULL, NULL, ' Top10 with HIGH Volatility ' FROM nl
UNION ALL SELECT CAST(nl.n + high.p + 3 AS INTEGER), symbol, volatility,
       CAST(volatility AS VARCHAR) || ',' || symbol FROM high, nl"""


def load_price_files(spark: SparkSession, base_dir: str, table: str = "loaded_prices",
                     out_dir: str | None = None) -> DataFrame:
    """Load raw price lines into one typed, de-duplicated price table.

    Writes the rejected lines to ``<out>/rejects`` and the typed prices to the named table
    ``table`` (dropped and recreated, so a rerun replaces it); returns that table.
    """
    out = out_dir or job_dir(spark, "load_price_files")
    lines = _lines(spark, base_dir)
    PF.price_line_rejects(lines).write.parquet(f"{out}/rejects")
    return sinks.replace_table(PF.load_prices(lines), table, f"{out}/prices")


def price_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines that fail validation, as stored."""
    return PF.price_line_rejects(_lines(spark, base_dir))


def drop_price_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose first field is a real date (headers and other lines drop out)."""
    return PF.drop_headers(_lines(spark, base_dir))


def lines_with_field_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with exactly seven fields, trailing empty fields not counted."""
    return PF.require_fields(_lines(spark, base_dir), 7)


def symbol_from_file_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbol of each price file: by final extension, and by first dot."""
    return PF.symbols_of_files(_lines(spark, base_dir))


def volatility_report_from_price_files(spark: SparkSession, base_dir: str, k: int = K,
                                       out_dir: str | None = None) -> DataFrame:
    """Raw price files to the low/high volatility report.

    Writes, under the job folder: ``rejects`` (lines that do not load), ``returns`` and
    ``returns_tsv``
    (``symbol TAB xi``), ``volatility_tsv`` (``symbol TAB volatility``), ``report_txt``
    (one text file) and ``report_rows``; returns the report rows.
    """
    out = out_dir or job_dir(spark, "volatility_report_from_price_files")
    lines = _lines(spark, base_dir)
    PF.price_line_rejects(lines).write.parquet(f"{out}/rejects")
    returns = sinks.stored(V.monthly_returns(PF.load_prices(lines)), f"{out}/returns")
    sinks.write_delimited(returns.select("symbol", "xi"), f"{out}/returns_tsv")
    vol = sinks.stored(V.symbol_volatility(returns), f"{out}/volatility")
    sinks.write_delimited(vol.select("symbol", "volatility"), f"{out}/volatility_tsv")
    report = sinks.stored(R.report_lines(R.extremes(vol, k)), f"{out}/report_rows")
    sinks.write_text(report, f"{out}/report_txt", single_file=True)
    return report.select("line_no", "symbol", "volatility", "line")


# Volatility extremes when the symbol is the text before the first dot of the file name.
VOLATILITY_FIRST_DOT_EXTREMES_SQL = PRICE_LINE_FIELDS_SQL.replace(
    r"regexp_replace(file_name, '\.[^.]*$', '') AS symbol", "split_part(file_name, '.', 1) AS symbol") + """
, ends AS (
  SELECT symbol, year(date) AS y, month(date) AS m,
         arg_min(adj_close, date) AS s, arg_max(adj_close, date) AS e
  FROM loaded GROUP BY 1, 2, 3),
r AS (SELECT symbol, CASE WHEN s = 0 THEN NULL ELSE (e - s) / s END AS xi FROM ends),
vol AS (
  SELECT symbol, CASE WHEN count(xi) = count(*) THEN stddev_samp(xi) END AS volatility
  FROM r GROUP BY symbol),
ranked AS (SELECT * FROM vol WHERE volatility IS NOT NULL AND NOT isnan(volatility) AND volatility <> 0),
low AS (
  SELECT symbol, volatility, CAST(row_number() OVER (ORDER BY volatility, symbol) AS INTEGER) AS rank
  FROM ranked QUALIFY rank <= 10),
high AS (
  SELECT symbol, volatility,
         CAST(row_number() OVER (ORDER BY volatility DESC, symbol DESC) AS INTEGER) AS rank
  FROM ranked WHERE symbol NOT IN (SELECT symbol FROM low) QUALIFY rank <= 10)
SELECT 'low' AS side, rank, symbol, volatility FROM low
UNION ALL
SELECT 'high' AS side, rank, symbol, volatility FROM high"""


def volatility_first_dot_extremes(spark: SparkSession, base_dir: str, k: int = K) -> DataFrame:
    """Volatility extremes from the price files with the symbol taken before the first dot.

    This is how a reader keyed on the first dot sees the files: ``X.A.csv`` and ``X.B.csv``
    become one series ``X`` (a repeated date keeps its highest close). Comparing it with
    the default naming shows which rankings the merge changes.
    """
    prices = PF.load_prices(_lines(spark, base_dir), symbol_mode="first_dot")
    return R.extremes(V.volatility(prices), k)


# What loads of each price file, and how many days it misses that other files have.
PRICE_FOLDER_REPORT_SQL = PRICE_LINE_FIELDS_SQL + """
, days AS (SELECT DISTINCT date FROM v WHERE loads),
files AS (
  SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE loads) AS n_loaded,
         count(*) FILTER (WHERE NOT loads) AS n_rejected, count(DISTINCT date) FILTER (WHERE loads) AS n_dates,
         min(date) FILTER (WHERE loads) AS first_date, max(date) FILTER (WHERE loads) AS last_date
  FROM v GROUP BY file_name)
SELECT *, (SELECT count(*) FROM days WHERE date > first_date AND date < last_date)
          - greatest(n_dates - 2, 0) AS missing_days
FROM files"""


def load_price_folder(spark: SparkSession, folder: str, table: str = "folder_prices",
                      out_dir: str | None = None) -> DataFrame:
    """Load a folder of per-symbol price text files and report on each file.

    Writes the typed prices to the named table ``table`` (replacing it) and the rejected lines,
    with their file names, under the job folder. Files without any line don't appear.
    """
    out = out_dir or job_dir(spark, "load_price_folder")
    lines = PF.read_file_lines(spark, folder)
    PF.price_line_rejects(lines).select("file_name", "line").write.parquet(f"{out}/rejects")
    sinks.replace_table(PF.load_prices(lines), table, f"{out}/prices")
    return PF.file_report(sinks.stored(PF.loaded_days(lines), f"{out}/days"))


# One row per line that loads, with its place in its file (DuckDB dialect). It needs ``line_no`` without gaps.
PRICE_FILE_ROWS_SQL = r"""
WITH ends AS (
  SELECT file_name, line_no, line, octet_length(encode(line)) + 1 AS bytes,
         len(string_split(regexp_replace(line, '\r$', ''), chr(13))) AS n FROM price_lines),
placed AS (
  SELECT *, coalesce(sum(bytes) OVER before, 0) AS start, coalesce(sum(n) OVER before, 0) AS above FROM ends
  WINDOW before AS (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
price_lines AS (
  SELECT file_name, CAST(above + 1 AS BIGINT) AS line_no, line, start FROM placed WHERE n = 1),
""" + PRICE_LINE_FIELDS_SQL.strip().removeprefix("WITH ") + """
SELECT file_name, line_no, CAST(start AS BIGINT) AS byte_offset, symbol || CAST(CAST(start AS BIGINT) AS VARCHAR) AS row_key,
       date, adj_close AS price
FROM v JOIN price_lines USING (file_name, line_no) WHERE loads"""


def load_price_cells(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of price text files into a wide-column price table.

    A line's row key is its symbol followed by its byte position in the file, so loading a file again
    writes the same rows. Writes the cells ``stock:name``, ``time:yr``, ``time:mm``, ``time:dd`` and
    ``price:price`` to ``cells`` under the job folder and returns one row per loaded line.
    """
    out = out_dir or job_dir(spark, "load_price_cells")
    parsed = PF.parse_price_lines(PF.read_numbered_lines(spark, folder), carry=["byte_offset"]).where("loads")
    rows = sinks.stored(parsed.select(
        "file_name", "line_no", "byte_offset", F.concat("symbol", F.col("byte_offset").cast("string")).alias("row_key"),
        "symbol", "date", F.col("adj_close").alias("price")), f"{out}/rows")
    parts = rows.select("row_key", "symbol", "price", *(F.date_format("date", form).alias(form) for form in ("yyyy", "MM", "dd")))
    write_cells(to_cells(parts, "row_key", [
        ("stock", "name", "symbol"), ("time", "yr", "yyyy"), ("time", "mm", "MM"), ("time", "dd", "dd"), ("price", "price", "price")]),
        f"{out}/cells")
    return rows.drop("symbol")
