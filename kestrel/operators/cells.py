"""Keyed cell tables: row key -> family:qualifier (+ visibility label, timestamp) -> value.

A cell table is a DataFrame ``row_key, family, qualifier, visibility, ts, value`` (value as
text), stored as Parquet. Wide rows are reassembled with conditional aggregation on the row
key, latest versions are picked with a ``max`` over ``(ts, value)``, counters are summed,
and label filters are plain predicates.

Scale notes: aggregations keep a map-side partial step, so a cell written many times, or a
hot row, collapses before the shuffle. Ordinals and key ranges use a range-partitioned
sort with per-partition offsets (:func:`place_in_order`), so a key
holding a large share of the rows is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import counter_value
from kestrel.session import cut_lineage

CELL_KEY = ["row_key", "family", "qualifier", "visibility"]
CELL_COLUMNS = CELL_KEY + ["ts", "value"]
CELL_SCHEMA = ("row_key STRING, family STRING, qualifier STRING, visibility STRING, "
               "ts BIGINT, value STRING")


def to_cells(rows: DataFrame, row_key: str, mapping, visibility: str = "", ts=None) -> DataFrame:
    """One cell per mapped column: ``mapping`` is a list of ``(family, qualifier, column)``.

    NULL column values produce no cell (a missing cell, as in a wide-column store).
    ``ts`` defaults to the query's start time in epoch milliseconds.
    """
    ts_col = F.lit(ts).cast("bigint") if ts is not None else F.unix_millis(F.current_timestamp())
    structs = [F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                        F.col(c).cast("string").alias("value")) for fam, qual, c in mapping]
    exploded = rows.select(F.col(row_key).alias("row_key"), F.inline(F.array(*structs)))
    return (exploded.where(F.col("value").isNotNull())
            .select("row_key", "family", "qualifier", F.lit(visibility).alias("visibility"),
                    ts_col.alias("ts"), "value"))


def write_cells(cells: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store cells as Parquet, sorted by cell key within each file."""
    (cells.select(*CELL_COLUMNS).sortWithinPartitions(*CELL_KEY, "ts")
     .write.mode(mode).parquet(path))


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(path)


def latest_cells(cells: DataFrame, carry=()) -> DataFrame:
    """The current version of each cell: greatest ``ts``, ties to the greatest value.

    ``carry`` names columns that are fixed per cell (such as its key range) to keep.
    """
    keys = CELL_KEY + list(carry)
    cur = F.max(F.struct("ts", "value")).alias("cur")
    return (cells.groupBy(*keys).agg(cur)
            .select(*keys, F.col("cur.ts").alias("ts"), F.col("cur.value").alias("value")))


def current_values(cells: DataFrame, wanted, all_families: bool = False) -> DataFrame:
    """Reassemble rows: one row per row key, one column per ``(family, qualifier, name)``.

    Picks each wanted cell's current version (greatest ``ts``, then greatest value) in one
    aggregation keyed by row key, so versions, copies and the pivot share a single
    shuffle. Only the wanted families are scanned unless ``all_families`` is set, in which
    case a row key whose cells are all in other families still gives a row (of NULLs).
    """
    picks = [F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual),
                          F.struct("ts", "value"))).alias(name) for fam, qual, name in wanted]
    fams = sorted({fam for fam, _, _ in wanted})
    scanned = cells if all_families else cells.where(F.col("family").isin(fams))
    return (scanned.groupBy("row_key").agg(*picks)
            .select("row_key", *[F.col(f"{name}.value").alias(name) for _, _, name in wanted]))


def scan_families(cells: DataFrame, families) -> DataFrame:
    """All stored versions of the chosen column families (pushed down to the scan)."""
    return cells.where(F.col("family").isin(list(families)))


def store_name_price(frame: DataFrame, value_col: str, path: str, ts=None) -> DataFrame:
    """Store ``row_key, name, <value_col>`` as ``name:name`` and ``price:price`` cells at
    ``path``, then read the table back into ``row_key, name, <value_col>``."""
    cells = to_cells(frame, "row_key", [("name", "name", "name"), ("price", "price", value_col)], ts=ts)
    write_cells(cells, path)
    back = current_values(read_cells(frame.sparkSession, path),
                          [("name", "name", "name"), ("price", "price", value_col)])
    return back.select("row_key", "name", F.col(value_col).cast("double").alias(value_col))


def sum_counters(cells: DataFrame) -> DataFrame:
    """Add up counter values per cell key across all loads.

    A value counts when it is an optional ``-`` and decimal digits; others are skipped.
    Every row counts, repeats included. NULL visibility is treated as unlabelled (empty).
    Returns ``row_key, family, qualifier, visibility, total, ts``: the greatest ts of all the
    cell's rows, also of those that don't count. A cell without any counting value gives no row.
    """
    vals = cells.select("row_key", "family", "qualifier",
                        F.coalesce(F.col("visibility"), F.lit("")).alias("visibility"),
                        "ts", counter_value("value").alias("v"))
    return vals.groupBy(*CELL_KEY).agg(F.sum("v").alias("total"), F.max("ts").alias("ts")).where("total is not null")


def visible(cells: DataFrame, auths) -> DataFrame:
    """Cells a reader holding ``auths`` may see: unlabelled ones and exact label matches."""
    vis = F.col("visibility")
    cond = vis.isNull() | (vis == "")
    if auths:
        cond = cond | vis.isin(list(auths))
    return cells.where(cond)


def reader_grants(reader_auths: DataFrame) -> DataFrame:
    """``reader, label`` pairs: each reader's non-NULL labels plus the empty label that
    every reader (even one holding none) may read."""
    labelled = reader_auths.where(F.col("auth").isNotNull()).select(
        "reader", F.col("auth").alias("visibility"))
    unlabelled = reader_auths.select("reader").distinct().withColumn("visibility", F.lit(""))
    return labelled.unionByName(unlabelled).distinct()


def reader_view(cells: DataFrame, reader_auths: DataFrame) -> DataFrame:
    """Per reader, the summed counters of every cell visible to that reader.

    Counters are summed first (one row per cell key), then matched to readers by an
    equi-join on the label. The grants side is the small one; Spark broadcasts it when
    its measured size is under the broadcast threshold, and otherwise the adaptive
    skew-join split handles the one label (unlabelled) that most cells may share.
    """
    sums = sum_counters(cells)
    grants = reader_grants(reader_auths)
    return sums.join(grants, "visibility", "inner").select(
        "reader", "row_key", "family", "qualifier", "visibility", "total")


def range_slices(df: DataFrame, key: str, order_cols, num_slices: int | None = None) -> DataFrame:
    """Rows range-partitioned on ``(key, *order_cols, salt)``, tagged with their slice.

    Each slice (``_pid``) is one contiguous run of the global order, so a key holding a
    large share of the rows, copies included (the per-row ``_salt`` breaks their ties),
    spans many slices. The assignment is stored once (:func:`kestrel.session.cut_lineage`)
    so every later step, and any retry after a lost executor, sees the same slices.

    Without ``num_slices`` adaptive execution sizes the slices (small inputs may become a
    single slice); with it the count is fixed.
    """
    order_cols = list(order_cols) + ["_salt"]
    salted = df.withColumn("_salt", F.monotonically_increasing_id())
    ranged = (salted.repartitionByRange(num_slices, key, *order_cols) if num_slices
              else salted.repartitionByRange(key, *order_cols))
    return cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()))


def place_in_order(df: DataFrame, key: str, order_cols, splits: DataFrame | None = None,
                   split_col: str = "split", num_slices: int | None = None) -> DataFrame:
    """Add ``ordinal`` and ``range_id`` to every row, in one pass over the sorted rows.

    ``ordinal`` numbers each key's rows 0, 1, ... in ``order_cols`` order, copies in any order.
    ``range_id`` is the number of distinct ``splits`` strictly below the key (0 without splits).

    Rows and split points are sorted together and cut into contiguous slices
    (:func:`range_slices`), so a key holding a large share of the rows spans many. Each slice
    then goes whole to one task, which counts the rows of each key and the splits it passes.
    What came before a slice, one row per slice, is broadcast. So rows move twice, no task holds
    all rows of one key, and rows stay in key order within each task.
    """
    marks = df.withColumn("_split", F.lit(0))
    if splits is not None:
        # A key equal to a split goes to the lower range, so the split follows it.
        marks = marks.unionByName(splits.select(F.col(split_col).alias(key)).where(F.col(key).isNotNull()).distinct()
                                  .withColumn("_split", F.lit(1)), allowMissingColumns=True)
    order_cols = ["_split", *(c for c in order_cols if c != key)]
    ranged = range_slices(marks, key, order_cols, num_slices)
    n_slices = max(1, ranged.rdd.getNumPartitions())

    in_order = Window.partitionBy("_pid").orderBy(key, *order_cols, "_salt")
    local = ranged.repartitionByRange(n_slices, "_pid").withColumns({
        "_local": F.row_number().over(in_order) - F.rank().over(Window.partitionBy("_pid").orderBy(key)),
        "_passed": F.sum("_split").over(in_order.rowsBetween(Window.unboundedPreceding, 0))})

    edges = ranged.groupBy("_pid").agg(F.min(key).alias("_first"), F.max(key).alias("_last"), F.sum("_split").alias("_splits"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # Only a slice's first key can continue from earlier slices, where it is the last one.
    counts = (ranged.where("_split = 0").join(F.broadcast(edges), "_pid").where(F.col(key).isin(F.col("_first"), F.col("_last")))
              .groupBy("_pid", key).agg(F.count(F.lit(1)).alias("_n")))
    earlier = counts.select("_pid", F.col(key).alias("_first"), F.sum("_n").over(before.partitionBy(key)).alias("_rows_before"))
    offsets = edges.select("_pid", "_first", F.sum("_splits").over(before).alias("_splits_before")).join(earlier, ["_pid", "_first"], "left")
    continued = F.when(F.col(key) == F.col("_first"), F.col("_rows_before"))
    return local.join(F.broadcast(offsets), "_pid").where("_split = 0").select(
        *df.columns, (F.col("_local") + F.coalesce(continued, F.lit(0))).alias("ordinal"),
        (F.col("_passed") + F.coalesce("_splits_before", F.lit(0))).cast("int").alias("range_id"))


def ordinals_within_key(df: DataFrame, key: str, order_cols) -> DataFrame:
    """Number each key's rows 0, 1, ... in ``order_cols`` order, see :func:`place_in_order`."""
    return place_in_order(df, key, order_cols).drop("range_id")


def range_ids(keys: DataFrame, key: str, splits: DataFrame, split_col: str = "split") -> DataFrame:
    """For each distinct key, the number of split points strictly below it (0..len(splits))."""
    return place_in_order(keys.select(key).distinct(), key, [], splits, split_col).drop("ordinal")


def write_range_files(cells: DataFrame, path: str, sort_cols, mode: str = "append", in_order: bool = False) -> None:
    """Write cells as files that each cover one key range, sorted inside.

    Rows are range-partitioned on the sort key (so a large range is split over several
    tasks rather than one), sorted within each task, and written under ``range_id=<n>``
    folders. Rows of :func:`place_in_order` are partitioned so already; ``in_order`` leaves them where they
    are. Appending adds files to the table without rewriting what is there.
    """
    sort_cols = list(sort_cols)
    if not in_order:
        # The salt only spreads exact copies of a cell over several writers; it is not written.
        cells = cells.withColumn("_salt", F.monotonically_increasing_id()).repartitionByRange(
            "range_id", *sort_cols, "_salt").drop("_salt")
    cells.sortWithinPartitions("range_id", *sort_cols).write.mode(mode).partitionBy("range_id").parquet(path)


def even_splits(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """``split``: the keys that cut ``df`` into up to ``ranges`` key ranges of about equal row counts.

    Split ``i`` is the smallest key with at least ``i / ranges`` of all rows at or below it; a very
    common key serves as one split however many it stands for. Rows are counted per key first,
    then summed up within slices of the key order.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    ranged = cut_lineage(counts.repartitionByRange(key).withColumn("_pid", F.spark_partition_id()))
    slices = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: windows and a broadcast bounded by the number of slices.
    offsets = ranged.groupBy("_pid").agg(F.sum("_n").alias("_n")).select(
        "_pid", F.coalesce(F.sum("_n").over(slices), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_all"))
    upto = F.sum("_n").over(Window.partitionBy("_pid").orderBy(key))
    summed = ranged.withColumn("_upto", upto).join(F.broadcast(offsets), "_pid").withColumn(
        "_upto", F.col("_upto") + F.col("_before"))
    return summed.where(f"least({ranges} * _upto div _all, {ranges - 1}) > least({ranges} * (_upto - _n) div _all, {ranges - 1})"
                        ).select(F.col(key).alias("split"))
