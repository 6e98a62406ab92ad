"""Jobs over keyed cell tables: counters, the wide-column price table and bulk ingest.

* Counters: sum string-encoded counter mutations across loads, filter by the labels a
  reader holds, and the term-count job that appends labelled counter cells.
* Price cells: latest versions, reassembled rows, family scans, and the volatility
  workload read from cells and written back as return, volatility and result cells.
* Bulk ingest: key/value lines numbered per key, assigned to the table's key ranges by
  its split points, written as sorted per-range files and added to the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import counter_value, decimal_or_null, integer_or_null, strict_ymd_date
from kestrel.operators import cells as C
from kestrel.operators import ranking as R
from kestrel.operators import terms as T
from kestrel.operators import volatility as V
from kestrel.operators.prices import daily_closes
from kestrel.plans.posts import POSTS_SQL, SEARCH_STATUSES_SQL
from kestrel.session import cut_lineage, job_dir
from kestrel.sources import key_values as KV
from kestrel.sources import posts as PS
from kestrel.sources import search as S
from kestrel.sources import sinks
from kestrel.tables import SCHEMAS, read_table

K = 10
# Labels held by the reader of the term-count job.
READER_AUTHS = ("east",)
# Price-cell layout: (family, qualifier, column) of each cell of a price row.
PRICE_CELL_MAP = [("stock", "name", "symbol"), ("time", "yr", "yr"), ("time", "mm", "mm"),
                  ("time", "dd", "dd"), ("price", "price", "price")]
# Column family and timestamp (2015-01-01T00:00:00Z in epoch milliseconds) of bulk-loaded cells.
INGEST_FAMILY = "foo"
INGEST_TS = 1420070400000

COUNTER_SCHEMA = SCHEMAS["counter_cells"]


# --- SQL statements of the same results (DuckDB dialect) -------------------------------

SUM_COUNTERS_SQL = r"""
SELECT row_key, family, qualifier, coalesce(visibility, '') AS visibility,
       CAST(sum(CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN TRY_CAST(value AS BIGINT) END) AS BIGINT) AS total,
       max(ts) AS ts
FROM counter_cells
GROUP BY 1, 2, 3, 4
HAVING total IS NOT NULL"""

VISIBLE_COUNTER_CELLS_SQL = """
SELECT * FROM counter_cells WHERE visibility IS NULL OR visibility = '' OR visibility IN ('east')"""

READER_COUNTER_VIEW_SQL = """
WITH s AS (""" + SUM_COUNTERS_SQL + """),
g AS (
  SELECT DISTINCT reader, auth AS visibility FROM reader_auths WHERE auth IS NOT NULL
  UNION SELECT DISTINCT reader, '' AS visibility FROM reader_auths)
SELECT g.reader, s.row_key, s.family, s.qualifier, s.visibility, s.total
FROM s JOIN g ON s.visibility = g.visibility"""

LATEST_PRICE_CELLS_SQL = """
SELECT row_key, family, qualifier, visibility, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier, visibility
                               ORDER BY ts DESC, value DESC) AS rn
  FROM price_cells) WHERE rn = 1"""

PRICE_CELL_ROWS_SQL = r"""
WITH cur AS (""" + LATEST_PRICE_CELLS_SQL + """),
w AS (
  SELECT row_key,
         max(value) FILTER (WHERE family = 'stock' AND qualifier = 'name') AS symbol,
         max(value) FILTER (WHERE family = 'time' AND qualifier = 'yr') AS yr,
         max(value) FILTER (WHERE family = 'time' AND qualifier = 'mm') AS mm,
         max(value) FILTER (WHERE family = 'time' AND qualifier = 'dd') AS dd,
         max(value) FILTER (WHERE family = 'price' AND qualifier = 'price') AS price
  FROM cur GROUP BY row_key),
rows AS (
  SELECT row_key, symbol,
         CASE WHEN regexp_matches(yr, '^[+-]?[0-9]+$') THEN TRY_CAST(yr AS INTEGER) END AS year,
         CASE WHEN regexp_matches(mm, '^[+-]?[0-9]+$') THEN TRY_CAST(mm AS INTEGER) END AS month,
         CASE WHEN regexp_matches(dd, '^[+-]?[0-9]+$') THEN TRY_CAST(dd AS INTEGER) END AS day,
         CASE WHEN regexp_matches(price, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
              THEN TRY_CAST(price AS DOUBLE) END AS price
  FROM w)
"""

PRICE_CELLS_TO_ROWS_SQL = PRICE_CELL_ROWS_SQL + "SELECT * FROM rows"

SCAN_CELL_FAMILIES_SQL = """
SELECT row_key, family, qualifier, visibility, ts, value FROM price_cells
WHERE family IN ('price', 'time')"""

VOLATILITY_FROM_PRICE_CELLS_SQL = PRICE_CELL_ROWS_SQL + """
, d AS (
  SELECT symbol, try_strptime(lpad(CAST(year AS VARCHAR), 4, '0') || '-' || lpad(CAST(month AS VARCHAR), 2, '0')
                              || '-' || lpad(CAST(day AS VARCHAR), 2, '0'), '%Y-%m-%d')::DATE AS date, price
  FROM rows
  WHERE symbol IS NOT NULL AND year BETWEEN 0 AND 9999 AND month BETWEEN 0 AND 99 AND day BETWEEN 0 AND 99
    AND price IS NOT NULL),
daily AS (SELECT symbol, date, max(price) AS p FROM d WHERE date IS NOT NULL GROUP BY 1, 2),
ends AS (
  SELECT symbol, year(date) AS y, month(date) AS m, arg_min(p, date) AS s, arg_max(p, date) AS e
  FROM daily GROUP BY 1, 2, 3),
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
SELECT CAST(10 + p AS VARCHAR) AS row_key, symbol, volatility FROM low
UNION ALL
SELECT CAST(10 + nl.n + high.p AS VARCHAR), symbol, volatility FROM high, nl"""

RESTATED_VOLATILITY_SQL = r"""
WITH versions AS (
  SELECT 'before' AS view, row_key, family, qualifier, value,
         row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts, value DESC NULLS LAST) AS rn FROM price_cells
  UNION ALL
  SELECT 'after', row_key, family, qualifier, value,
         row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC NULLS LAST) FROM price_cells),
w AS (
  SELECT view, row_key,
         max(value) FILTER (WHERE family = 'stock' AND qualifier = 'name') AS symbol,
         max(value) FILTER (WHERE family = 'time' AND qualifier = 'yr') AS yr,
         max(value) FILTER (WHERE family = 'time' AND qualifier = 'mm') AS mm,
         max(value) FILTER (WHERE family = 'time' AND qualifier = 'dd') AS dd,
         max(value) FILTER (WHERE family = 'price' AND qualifier = 'price') AS price
  FROM versions WHERE rn = 1 GROUP BY 1, 2),
d AS (
  SELECT view, symbol, TRY_CAST(price AS DOUBLE) AS price,
         try_strptime(lpad(yr, 4, '0') || '-' || lpad(mm, 2, '0') || '-' || lpad(dd, 2, '0'), '%Y-%m-%d')::DATE AS date
  FROM w WHERE symbol IS NOT NULL AND regexp_full_match(yr || mm || dd, '[0-9]+')
    AND regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
daily AS (SELECT view, symbol, date, max(price) AS p FROM d WHERE date IS NOT NULL GROUP BY 1, 2, 3),
changed AS (
  SELECT symbol, count(*) FILTER (WHERE n = 1 OR low <> high) AS changed_days
  FROM (SELECT symbol, date, count(*) AS n, min(p) AS low, max(p) AS high FROM daily GROUP BY 1, 2) GROUP BY 1),
ends AS (
  SELECT view, symbol, arg_min(p, date) AS s, arg_max(p, date) AS e
  FROM daily GROUP BY view, symbol, year(date), month(date)),
vol AS (
  SELECT view, symbol, CASE WHEN count(xi) = count(*) THEN stddev_samp(xi) END AS volatility
  FROM (SELECT view, symbol, CASE WHEN s <> 0 THEN (e - s) / s END AS xi FROM ends) GROUP BY 1, 2),
ranked AS (
  SELECT view, symbol, CAST(row_number() OVER (PARTITION BY view ORDER BY volatility, symbol) AS INTEGER) AS place
  FROM vol WHERE volatility <> 0)
SELECT symbol, changed_days, b.volatility AS volatility_before, a.volatility AS volatility_after,
       rb.place AS rank_before, ra.place AS rank_after
FROM changed
LEFT JOIN (SELECT * FROM vol WHERE view = 'before') b USING (symbol)
LEFT JOIN (SELECT * FROM vol WHERE view = 'after') a USING (symbol)
LEFT JOIN (SELECT * FROM ranked WHERE view = 'before') rb USING (symbol)
LEFT JOIN (SELECT * FROM ranked WHERE view = 'after') ra USING (symbol)"""

TERM_COUNT_CELLS_SQL = POSTS_SQL + r"""
, cells AS (
  SELECT tag || '_' || term AS row_key, tag AS family, term AS qualifier, label AS visibility,
         CAST(n AS VARCHAR) AS value FROM labelled
  UNION ALL
  SELECT row_key, family, qualifier, visibility, value FROM counter_cells)
SELECT row_key, family, qualifier, coalesce(visibility, '') AS visibility,
       CAST(sum(TRY_CAST(value AS BIGINT)) AS BIGINT) AS total
FROM cells
WHERE regexp_matches(value, '^-?[0-9]+$') AND TRY_CAST(value AS BIGINT) IS NOT NULL
  AND (visibility IS NULL OR visibility IN ('', 'east'))
GROUP BY 1, 2, 3, 4"""

READER_TERM_COUNTS_SQL = POSTS_SQL + r"""
, cells AS (
  SELECT tag || '_' || term AS row_key, tag AS family, term AS qualifier, label AS visibility,
         CAST(n AS VARCHAR) AS value FROM labelled
  UNION ALL
  SELECT row_key, family, qualifier, visibility, value FROM counter_cells),
s AS (
  SELECT row_key, family, qualifier, coalesce(visibility, '') AS visibility,
         CAST(sum(TRY_CAST(value AS BIGINT)) AS BIGINT) AS total
  FROM cells WHERE regexp_matches(value, '^-?[0-9]+$') AND TRY_CAST(value AS BIGINT) IS NOT NULL
  GROUP BY 1, 2, 3, 4),
g AS (
  SELECT DISTINCT reader, auth AS visibility FROM reader_auths WHERE auth IS NOT NULL
  UNION SELECT DISTINCT reader, '' AS visibility FROM reader_auths)
SELECT g.reader, s.row_key, s.family, s.qualifier, s.visibility, s.total
FROM s JOIN g ON s.visibility = g.visibility"""

KEY_VALUES_SQL = r"""
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM ingest_lines),
kv AS (
  SELECT file_name, line_no, split_part(t, chr(9), 1) AS key, substr(t, strpos(t, chr(9)) + 1) AS value
  FROM l WHERE strpos(t, chr(9)) > 1)
"""

READ_KEY_VALUES_SQL = KEY_VALUES_SQL + "SELECT * FROM kv"

NUMBER_REPEATED_KEYS_SQL = KEY_VALUES_SQL + """
SELECT key AS row_key,
       CAST(row_number() OVER (PARTITION BY key ORDER BY value, file_name, line_no) - 1 AS INTEGER) AS ordinal,
       value
FROM kv"""

KEY_RANGE_ASSIGNMENT_SQL = KEY_VALUES_SQL + """
, k AS (SELECT DISTINCT key FROM kv),
s AS (SELECT DISTINCT split FROM split_points WHERE table_name = 'ingest')
SELECT k.key AS row_key, CAST((SELECT count(*) FROM s WHERE s.split < k.key) AS INTEGER) AS range_id FROM k"""

INGEST_KEY_VALUES_SQL = KEY_VALUES_SQL + """
, s AS (SELECT DISTINCT split FROM split_points WHERE table_name = 'ingest'),
n AS (
  SELECT key, value,
         row_number() OVER (PARTITION BY key ORDER BY value, file_name, line_no) - 1 AS ordinal
  FROM kv)
SELECT CAST((SELECT count(*) FROM s WHERE s.split < n.key) AS INTEGER) AS range_id,
       key AS row_key, 'foo' AS family, CAST(ordinal AS VARCHAR) AS qualifier, '' AS visibility,
       CAST(1420070400000 AS BIGINT) AS ts, value
FROM n"""

INGEST_VERSIONS_SQL = INGEST_KEY_VALUES_SQL.replace(
    "CAST(1420070400000 AS BIGINT) AS ts", "CAST(1420156800000 AS BIGINT) AS ts")

INGEST_LINE_REJECTS_SQL = r"""
SELECT file_name, line_no,
       CASE WHEN strpos(regexp_replace(line, '\r$', ''), chr(9)) = 0 THEN 'no_tab' ELSE 'empty_key' END AS reason,
       line
FROM ingest_lines WHERE strpos(regexp_replace(line, '\r$', ''), chr(9)) <= 1"""

COUNTER_TABLE_BY_RUN_SQL = POSTS_SQL + """
, added AS (
  SELECT t.batch_id, t.tag || '_' || t.token AS row_key, coalesce(g.label, 'public') AS visibility, count(*) AS added
  FROM lenient_tokens t LEFT JOIN tag_groups g ON g.tag = t.tag WHERE t.token IN ('win', 'lose') GROUP BY ALL)
SELECT *, CAST(sum(added) OVER (PARTITION BY row_key ORDER BY batch_id) AS BIGINT) AS total FROM added"""

SEARCH_TERM_COUNTS_SQL = SEARCH_STATUSES_SQL + r"""
, latest AS (
  SELECT tag, text FROM s WHERE status_id IS NULL
  UNION ALL
  SELECT tag, text FROM (
    SELECT *, row_number() OVER (PARTITION BY tag, status_id
                                 ORDER BY fetched_at DESC, response_id DESC, position DESC) AS place
    FROM s WHERE status_id IS NOT NULL) WHERE place = 1),
tokens AS (
  SELECT tag, lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
  FROM (SELECT tag, unnest(string_split(text, ' ')) AS piece FROM latest)),
counts AS (SELECT tag, term, count(*) AS n FROM tokens WHERE term IN ('win', 'lose') GROUP BY ALL)
SELECT c.tag, c.term, c.n, coalesce(g.label, 'public') AS label FROM counts c LEFT JOIN tag_groups g ON g.tag = c.tag"""

RESPLIT_INGEST_TABLE_SQL = KEY_VALUES_SQL + """
, k AS (SELECT key, count(*) AS n FROM kv GROUP BY key),
c AS (SELECT key, n, sum(n) OVER (ORDER BY key) AS upto, sum(n) OVER () AS total FROM k),
s AS (SELECT DISTINCT min(key) AS split FROM c JOIN range(1, 101) AS r(i) ON upto * 101 >= i * total GROUP BY i),
ranges AS (
  SELECT row_number() OVER (ORDER BY split) - 1 AS range_id, split FROM s
  UNION ALL SELECT count(*), NULL FROM s),
found AS (SELECT (SELECT count(*) FROM s WHERE s.split < k.key) AS range_id, n FROM k)
SELECT CAST(range_id AS INTEGER) AS range_id, any_value(split) AS upper_split, count(n) AS n_keys,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_lines
FROM ranges LEFT JOIN found USING (range_id) GROUP BY range_id"""

SUCCESSIVE_INGEST_LOADS_SQL = KEY_VALUES_SQL + """
, cells AS (
  SELECT file_name, key, value, row_number() OVER (PARTITION BY file_name, key ORDER BY value) - 1 AS place FROM kv)
SELECT key AS row_key, CAST(place AS VARCHAR) AS qualifier, arg_max(value, file_name) AS value,
       max(file_name) AS file_name, count(*) AS versions
FROM cells GROUP BY key, place"""

BULK_LOAD_COUNTER_CELLS_SQL = """
WITH s AS (SELECT DISTINCT split FROM split_points WHERE table_name = 'counters')
SELECT CAST((SELECT count(*) FROM s WHERE s.split < c.row_key) AS INTEGER) AS range_id,
       row_key, family, qualifier, visibility, ts, value, load_id
FROM counter_cells c"""


# --- counters -------------------------------------------------------------------------

def _counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "counter_cells")


def sum_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counter totals per cell key across all loads, with the latest timestamp."""
    return C.sum_counters(_counters(spark, base_dir))


def visible_counter_cells(spark: SparkSession, base_dir: str, auths=READER_AUTHS) -> DataFrame:
    """Counter cells visible to a reader holding ``auths`` (unlabelled cells included)."""
    return C.visible(_counters(spark, base_dir), auths)


def reader_counter_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reader's summed view of the counter cells its labels allow."""
    return C.reader_view(_counters(spark, base_dir), read_table(spark, base_dir, "reader_auths"))


def _counter_cells(labelled: DataFrame, load_id: Column) -> DataFrame:
    """Labelled counts ``tag, term, n, label`` as cells of the counter table."""
    return labelled.select(
        F.concat_ws("_", "tag", "term").alias("row_key"), F.col("tag").alias("family"),
        F.col("term").alias("qualifier"), F.col("label").alias("visibility"),
        F.unix_millis(F.current_timestamp()).alias("ts"), F.col("n").cast("string").alias("value"), load_id.alias("load_id"))


def _term_count_table(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Append this run's labelled term-count cells and return the whole counter table."""
    posts = PS.parse_posts(read_table(spark, base_dir, "post_lines"), "lenient")
    labelled = T.label_counts(T.term_counts(posts, T.TERMS), read_table(spark, base_dir, "tag_groups"))
    _counter_cells(labelled, F.unix_millis(F.current_timestamp())).write.mode("append").parquet(f"{out}/loads")
    return _counters(spark, base_dir).unionByName(
        spark.read.schema(COUNTER_SCHEMA).parquet(f"{out}/loads"))


def reader_term_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The term-count job as every reader sees it: after appending this run's labelled
    cells, the summed counters of each cell visible under each reader's labels."""
    out = out_dir or job_dir(spark, "reader_term_counts")
    table = _term_count_table(spark, base_dir, out)
    return C.reader_view(table, read_table(spark, base_dir, "reader_auths"))


def term_count_cells(spark: SparkSession, base_dir: str, auths=READER_AUTHS,
                     out_dir: str | None = None) -> DataFrame:
    """The term-count job: count terms per tag, append them as labelled counter cells
    (row ``tag_term``, family tag, qualifier term, label of the tag's group or
    ``public``), and read the counter table summed across loads as one reader.

    The counter table is the stored ``counter_cells`` loads plus this run's load, which
    is appended under the job folder.
    """
    out = out_dir or job_dir(spark, "term_count_cells")
    table = _term_count_table(spark, base_dir, out)
    return C.visible(C.sum_counters(table), auths).select(
        "row_key", "family", "qualifier", "visibility", "total")


def bulk_load_counter_cells(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counter cells written as sorted per-range files by the counter table's splits."""
    out = out_dir or job_dir(spark, "bulk_load_counter_cells")
    splits = read_table(spark, base_dir, "split_points").where(F.col("table_name") == "counters")
    order = ["row_key", "family", "qualifier", "visibility", "ts"]
    ranged = C.place_in_order(_counters(spark, base_dir), "row_key", order, splits).drop("ordinal")
    C.write_range_files(ranged, f"{out}/counters", order, in_order=True)
    back = spark.read.schema(COUNTER_SCHEMA + ", range_id INT").parquet(f"{out}/counters")
    return back.select("range_id", "row_key", "family", "qualifier", "visibility", "ts", "value", "load_id")


# --- price cells ----------------------------------------------------------------------

def _price_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "price_cells")


def _typed_price_rows(cells: DataFrame, all_rows: bool) -> DataFrame:
    rows = C.current_values(cells, PRICE_CELL_MAP, all_families=all_rows)
    return rows.select("row_key", "symbol", integer_or_null("yr").alias("year"),
                       integer_or_null("mm").alias("month"), integer_or_null("dd").alias("day"),
                       decimal_or_null("price").alias("price"))


def _dated_prices(rows: DataFrame) -> DataFrame:
    """``row_key, symbol, date, adj_close`` of typed price rows that have a symbol, a price and a real date."""
    date = strict_ymd_date(F.format_string("%04d-%02d-%02d", "year", "month", "day"))
    return (rows.where(F.col("symbol").isNotNull() & F.col("price").isNotNull())
            .select("row_key", "symbol", date.alias("date"), F.col("price").alias("adj_close"))
            .where(F.col("date").isNotNull()))


def latest_price_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every price cell."""
    return C.latest_cells(_price_cells(spark, base_dir))


def price_cells_to_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current price cells reassembled into one typed row per row key."""
    return _typed_price_rows(_price_cells(spark, base_dir), all_rows=True)


def scan_cell_families(spark: SparkSession, base_dir: str, families=("price", "time")) -> DataFrame:
    """All stored versions of the chosen column families."""
    return C.scan_families(_price_cells(spark, base_dir), families)


def volatility_from_price_cells(spark: SparkSession, base_dir: str, k: int = K,
                                out_dir: str | None = None) -> DataFrame:
    """Volatility extremes from the price cell table, written back as cells.

    Writes the return table (``symbol#yyyy#MM``), the volatility table (by symbol) and the
    result table (``11``, ``12``, ... through the low then the high list), each with
    ``name:name`` and ``price:price`` cells; returns the result table read back.
    """
    out = out_dir or job_dir(spark, "volatility_from_price_cells")
    rows = _typed_price_rows(_price_cells(spark, base_dir), all_rows=False)
    prices = _dated_prices(rows)
    returns = cut_lineage(V.monthly_returns(prices))  # both tables below are made of it
    C.store_name_price(V.return_cells_frame(returns), "xi", f"{out}/xi_table")
    vol = V.symbol_volatility(returns)
    vol_frame = vol.where(F.col("volatility").isNotNull()).select(
        F.col("symbol").alias("row_key"), F.col("symbol").alias("name"), "volatility")
    stored_vol = C.store_name_price(vol_frame, "volatility", f"{out}/vol_table")
    keyed = R.result_row_keys(R.extremes(stored_vol.select(
        F.col("name").alias("symbol"), "volatility"), k))
    result = keyed.select(F.col("row_key").cast("string").alias("row_key"),
                          F.col("symbol").alias("name"), "volatility")
    back = C.store_name_price(result, "volatility", f"{out}/result_table")
    return back.select("row_key", F.col("name").alias("symbol"), "volatility")


# --- bulk ingest of key/value lines ---------------------------------------------------

def _ingest_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ingest_lines")


def _numbered(spark: SparkSession, base_dir: str, splits: DataFrame | None = None) -> DataFrame:
    kv = KV.read_key_values(_ingest_lines(spark, base_dir))
    return C.place_in_order(kv.withColumnRenamed("key", "row_key"), "row_key", ["value", "file_name", "line_no"], splits)


def read_key_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key/value lines split at the first tab; lines without a key dropped."""
    return KV.read_key_values(_ingest_lines(spark, base_dir))


def number_repeated_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value of a key numbered 0, 1, ... in value order."""
    return _numbered(spark, base_dir).select("row_key", F.col("ordinal").cast("int").alias("ordinal"), "value")


def key_range_assignment(spark: SparkSession, base_dir: str, table: str = "ingest") -> DataFrame:
    """Each distinct key's range by the table's split points (equal to a split goes low)."""
    kv = KV.read_key_values(_ingest_lines(spark, base_dir)).select(F.col("key").alias("row_key"))
    splits = read_table(spark, base_dir, "split_points").where(F.col("table_name") == table)
    return C.range_ids(kv, "row_key", splits)


def ingest_key_values(spark: SparkSession, base_dir: str, ts: int = INGEST_TS,
                      out_dir: str | None = None) -> DataFrame:
    """Bulk load: numbered cells in sorted per-range files, added to the table.

    Rejected lines are written beside the load. Returns this load's cells read back from
    the table folder.
    """
    out = out_dir or job_dir(spark, "ingest_key_values")
    KV.key_value_rejects(_ingest_lines(spark, base_dir)).write.mode("append").parquet(f"{out}/rejects")
    C.write_range_files(_ingest_cells(spark, base_dir, ts), f"{out}/table",
                        ["row_key", "family", "qualifier"], in_order=True)
    back = spark.read.schema(C.CELL_SCHEMA + ", range_id INT").parquet(f"{out}/table")
    return back.where(F.col("ts") == ts).select("range_id", *C.CELL_COLUMNS)


def _ingest_cells(spark: SparkSession, base_dir: str, ts: int) -> DataFrame:
    splits = read_table(spark, base_dir, "split_points").where(F.col("table_name") == "ingest")
    numbered = _numbered(spark, base_dir, splits)
    return numbered.select("range_id", "row_key", F.lit(INGEST_FAMILY).alias("family"),
                            F.col("ordinal").cast("string").alias("qualifier"),
                            F.lit("").alias("visibility"), F.lit(ts).cast("bigint").alias("ts"), "value")


def ingest_versions(spark: SparkSession, base_dir: str, first_ts: int = INGEST_TS,
                    second_ts: int = INGEST_TS + 86_400_000, out_dir: str | None = None) -> DataFrame:
    """Two bulk loads of the same lines into one table, then its current cells.

    Each load appends its own sorted range files (nothing is rewritten); reading the table
    keeps the latest version of every cell, so the result is the second load's cells and
    the table holds both versions. Returns ``range_id`` and the current cell columns.
    """
    out = out_dir or job_dir(spark, "ingest_versions")
    for ts in (first_ts, second_ts):
        C.write_range_files(_ingest_cells(spark, base_dir, ts), f"{out}/table",
                            ["row_key", "family", "qualifier"], in_order=True)
    table = spark.read.schema(C.CELL_SCHEMA + ", range_id INT").parquet(f"{out}/table")
    return C.latest_cells(table, carry=["range_id"]).select("range_id", *C.CELL_COLUMNS)


def ingest_line_rejects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Key/value lines the load drops (no tab, or an empty key), written beside the load."""
    out = out_dir or job_dir(spark, "ingest_line_rejects")
    rejects = KV.key_value_rejects(_ingest_lines(spark, base_dir))
    rejects.write.parquet(f"{out}/rejects")
    return spark.read.schema("file_name STRING, line_no INT, reason STRING, line STRING").parquet(
        f"{out}/rejects")


def resplit_ingest_table(spark: SparkSession, base_dir: str, ranges: int = 101,
                         out_dir: str | None = None) -> DataFrame:
    """Choose split points that spread the key/value table evenly, and rewrite it by them.

    Writes ``splits`` and the table's sorted range files under the job folder. Returns each
    range with the split that ends it, its distinct keys and its lines.
    """
    out = out_dir or job_dir(spark, "resplit_ingest_table")
    rows = KV.read_key_values(_ingest_lines(spark, base_dir)).select(F.col("key").alias("row_key"), "value")
    splits = sinks.stored(C.even_splits(rows, "row_key", ranges), f"{out}/splits")
    ends = [row.split for row in splits.orderBy("split").collect()]  # fewer than ``ranges``
    range_id = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < F.col("row_key"))) if ends else F.lit(0)
    C.write_range_files(rows.withColumn("range_id", range_id), f"{out}/table", ["row_key", "value"])
    table = spark.read.schema("row_key STRING, value STRING, range_id INT").parquet(f"{out}/table")
    found = table.groupBy("range_id", "row_key").count().groupBy("range_id").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("count").alias("n_lines"))
    wanted = spark.createDataFrame(list(enumerate([*ends, None])), "range_id INT, upper_split STRING")
    return wanted.join(found, "range_id", "left").select(
        "range_id", "upper_split", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_keys", "n_lines")))


def successive_ingest_loads(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each file of key/value lines as one load into a live table, then its current cells.

    Every load adds its own sorted files in ``table/load=<file name>``; nothing is rewritten. A
    cell's current value is that of the last load, in order of file names, that wrote it.
    """
    out = out_dir or job_dir(spark, "successive_ingest_loads")
    lines = KV.read_key_values(_ingest_lines(spark, base_dir)).withColumn("load_key", F.struct("file_name", "key"))
    cells = C.ordinals_within_key(lines, "load_key", ["value", "line_no"]).select(
        F.col("key").alias("row_key"), F.col("ordinal").cast("string").alias("qualifier"), "value", "file_name")
    order = ["file_name", "row_key", "qualifier"]
    (cells.repartitionByRange(*order).withColumn("load", F.col("file_name")).sortWithinPartitions("load", *order)
     .write.mode("append").partitionBy("load").parquet(f"{out}/table"))
    table = spark.read.schema(cells.schema.add("load", "string")).parquet(f"{out}/table")
    return table.groupBy("row_key", "qualifier").agg(
        F.max(F.struct("file_name", "value")).alias("current"), F.count(F.lit(1)).alias("versions")).select(
        "row_key", "qualifier", "current.value", "current.file_name", "versions")


def compact_counter_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the counter table's repeated writes into one cell each, in sorted files per key range.

    Writes whose value can't be added go to ``set_aside`` under the job folder; the merged cells
    replace the named table ``kestrel_counters``. Returns what each range held before and holds now.
    """
    out = out_dir or job_dir(spark, "compact_counter_table")
    splits = read_table(spark, base_dir, "split_points").where(F.col("table_name") == "counters").select("split").where(
        "split is not null").distinct()
    order = ["row_key", "family", "qualifier", "visibility"]
    # Copies are merged before anything is sorted, so a hot cell is one row by then.
    merged = _counters(spark, base_dir).groupBy(*order).agg(
        F.sum(counter_value("value")).alias("value"), F.max(F.when(counter_value("value").isNotNull(), F.col("ts"))).alias("ts"),
        F.count(F.lit(1)).alias("n_writes"), F.count_if(counter_value("value").isNull()).alias("n_set_aside"))
    _counters(spark, base_dir).where(counter_value("value").isNull()).write.parquet(f"{out}/set_aside")
    placed = sinks.stored(C.place_in_order(merged, "row_key", order, splits).drop("ordinal"), f"{out}/merged")
    cells = placed.where("value is not null")
    cells = cells.select("range_id", *order, "ts", F.col("value").cast("string").alias("value"))
    if cells.isEmpty():     # no range would leave a file to tell the columns from
        cells.write.parquet(f"{out}/cells")
    else:
        C.write_range_files(cells, f"{out}/cells", order)
    spark.sql("DROP TABLE IF EXISTS kestrel_counters")
    spark.catalog.createTable("kestrel_counters", path=f"{out}/cells", source="parquet")
    found = placed.groupBy("range_id").agg(
        F.sum("n_writes").alias("n_writes"), F.sum("n_set_aside").alias("n_set_aside"),
        F.count("value").alias("n_cells"), F.sum("value").alias("total"))
    ranges = splits.agg(F.sequence(F.lit(0), F.count(F.lit(1)).cast("int")).alias("ids")).select(F.explode("ids").alias("range_id"))
    return ranges.join(found, "range_id", "left").select(
        "range_id", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_writes", "n_set_aside", "n_cells", "total")))


COMPACT_COUNTER_TABLE_SQL = """
WITH splits AS (SELECT DISTINCT split FROM split_points WHERE table_name = 'counters' AND split IS NOT NULL),
ranges AS (SELECT CAST(unnest(range(0, (SELECT count(*) + 1 FROM splits))) AS INTEGER) AS range_id),
writes AS (
  SELECT *, (SELECT count(*) FROM splits WHERE split < row_key) AS range_id,
         CASE WHEN regexp_matches(value, '^-?[0-9]+$') THEN CAST(value AS BIGINT) END AS v
  FROM counter_cells),
cells AS (
  SELECT range_id, count(*) AS n_writes, count(*) - count(v) AS n_set_aside, sum(v) AS v
  FROM writes GROUP BY range_id, row_key, family, qualifier, visibility)
SELECT range_id, CAST(coalesce(sum(n_writes), 0) AS BIGINT) AS n_writes,
       CAST(coalesce(sum(n_set_aside), 0) AS BIGINT) AS n_set_aside, count(v) AS n_cells,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS total
FROM ranges LEFT JOIN cells USING (range_id) GROUP BY range_id"""


# --- counter tables that last between runs --------------------------------------------

def counter_table_by_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The term-count job for each batch of posts, added to one lasting counter table.

    Batches that the table under ``out_dir`` holds already are not counted again; all new ones
    are counted in one pass. Returns what each run added to each cell and the cell's total after it.
    """
    table = f"{out_dir or job_dir(spark, 'counter_table_by_run')}/counters"
    spark.createDataFrame([], COUNTER_SCHEMA).write.mode("append").parquet(table)
    done = spark.read.schema(COUNTER_SCHEMA).parquet(table).select(F.col("load_id").alias("batch_id")).distinct()
    posts = PS.parse_posts(read_table(spark, base_dir, "post_lines"), "lenient").join(done, "batch_id", "left_anti")
    counts = T.term_matches(posts, T.TERMS, keys=("batch_id", "tag")).groupBy("batch_id", "tag", "term").agg(F.sum("n").alias("n"))
    groups = read_table(spark, base_dir, "tag_groups").select("tag", F.coalesce("label", F.lit("public")).alias("label"))
    labelled = counts.join(groups, "tag", "left").fillna("public", "label")
    _counter_cells(labelled, F.col("batch_id")).write.mode("append").parquet(table)
    # A cell has one row per run.
    runs = Window.partitionBy("row_key", "visibility").orderBy("load_id")
    added = F.col("value").cast("bigint")
    return spark.read.schema(COUNTER_SCHEMA).parquet(table).select(
        F.col("load_id").alias("batch_id"), "row_key", "visibility", added.alias("added"), F.sum(added).over(runs).alias("total"))


def search_term_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled term counts of stored search responses, each post counted once per hashtag.

    Writes the counts as labelled counter cells under the job folder and returns them.
    """
    out = out_dir or job_dir(spark, "search_term_counts")
    posts = T.latest_statuses(S.flatten_statuses(read_table(spark, base_dir, "search_responses"), keep=["fetched_at"]))
    counts = T.term_matches(posts, T.TERMS, keys=("tag", "copies")).groupBy("tag", "term").agg(
        F.sum(F.col("n") * F.col("copies")).alias("n"))
    labelled = T.label_counts(counts, read_table(spark, base_dir, "tag_groups"))
    cells = sinks.stored(_counter_cells(labelled, F.unix_millis(F.current_timestamp())), f"{out}/counters")
    return cells.select(F.col("family").alias("tag"), F.col("qualifier").alias("term"),
                        F.col("value").cast("bigint").alias("n"), F.col("visibility").alias("label"))


def restated_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """How later corrections in the price cell table changed each symbol's volatility and its rank.

    Every cell is read twice: as first written (``before``) and as last written (``after``); among
    writes of one time the greatest value counts. Both views go through each step together. A
    rank is the place by volatility, then symbol; a NULL or zero volatility has none.
    ``changed_days`` counts dates whose price differs or that only one view has.
    """
    cells = _price_cells(spark, base_dir)
    views = F.inline(F.array(
        F.struct(F.struct(F.lit("before").alias("view"), F.col("row_key")).alias("row_key"), (-F.col("ts")).alias("ts")),
        F.struct(F.struct(F.lit("after").alias("view"), F.col("row_key")).alias("row_key"), F.col("ts"))))
    rows = _typed_price_rows(cells.select("family", "qualifier", "value", views), all_rows=False)
    # The view is made part of the symbol, so the two views' prices never meet.
    prices = cut_lineage(_dated_prices(rows).select(
        F.struct(F.col("row_key.view").alias("view"), "symbol").alias("symbol"), "date", "adj_close"))

    days = daily_closes(prices).groupBy(F.col("symbol.symbol").alias("symbol"), "date").agg(
        F.count(F.lit(1)).alias("views"), F.min("adj_close").alias("low"), F.max("adj_close").alias("high"))
    changed = days.groupBy("symbol").agg(F.count_if(F.expr("views = 1 or low != high")).alias("changed_days"))

    found = cut_lineage(V.volatility(prices).select("symbol.view", "symbol.symbol", "volatility"))
    ranks = C.ordinals_within_key(V.rankable(found), "view", ["volatility", "symbol"]).select(
        "view", "symbol", (F.col("ordinal") + 1).cast("int").alias("rank"))
    sides = found.join(ranks, ["view", "symbol"], "left").groupBy("symbol").agg(*(
        F.max(F.when(F.col("view") == view, F.col(figure))).alias(f"{figure}_{view}")
        for figure in ("volatility", "rank") for view in ("before", "after")))
    return changed.join(sides, "symbol")
