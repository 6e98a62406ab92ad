"""Per-symbol daily price CSV files, one row per text line (``file_name, line_no, line``).

Each file has a ``Date,Open,High,Low,Close,Volume,Adj Close`` header and data lines
``yyyy-MM-dd,o,h,l,c,volume,adj``; the symbol is only in the file name. A line *loads* when,
ignoring trailing empty fields, it has exactly seven comma fields, the first is a real
``yyyy-MM-dd`` date and the seventh a finite decimal. Every other line is a reject, kept
with its file name and line number rather than silently dropped.

Raw text files are read with :func:`read_tagged_lines`; tables that already hold the lines
go straight to :func:`parse_price_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions import (before_first, decimal_or_null, field_count, fields, file_stem,
                               first_dot_stem, strict_ymd_date, strip_cr)
from kestrel.operators.prices import dedupe_quotes

N_PRICE_FIELDS = 7


def _file_name() -> Column:
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of text files of any size into ``file_name, line_no, line``.

    A line ends with a carriage return, a line feed or both. Large files are read by many
    tasks, none of which knows how many lines came before, so ``line_no`` is NULL.
    """
    return spark.read.text(path).select(
        _file_name().alias("file_name"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str, any_end: bool = True) -> DataFrame:
    """Scan a folder of text files of any size into ``file_name, line_no, byte_offset, line``.

    A line ends with a carriage return, a line feed or both; without ``any_end`` only a line feed ends
    it, and a carriage return stays. ``line_no`` counts from 1, and ``byte_offset`` is the number of bytes
    before the line. A byte order mark counts as bytes, not as text.

    A large file is read by many tasks, a block each. Lines and bytes are counted within each block,
    and the sums of earlier blocks, one row per block, are added. So the result doesn't depend on how
    files are divided, and no task holds more than a block.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        _file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_size").alias("_size"), F.monotonically_increasing_id().alias("_at"), F.col("value"))
    parts = F.split(F.regexp_replace("value", r"\r\z", ""), r"\r", -1) if any_end else F.array("value")
    raw = raw.withColumn("_lines", parts).withColumn("_bytes", F.octet_length("value") + F.lit(1).cast("bigint"))
    in_block = Window.partitionBy("file_name", "_block")
    before = in_block.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    placed = raw.withColumns({"_n": F.sum(F.size("_lines")).over(before), "_offset": F.sum("_bytes").over(before)})

    blocks = raw.groupBy("file_name", "_block").agg(
        F.sum(F.size("_lines")).alias("_n"), F.sum("_bytes").alias("_offset"), F.first("_size").alias("_size"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # The reader drops a byte order mark: then the file is longer than its lines.
    mark = F.when(F.col("_size") - F.sum("_offset").over(Window.partitionBy("file_name")) >= 2, 3).otherwise(0)
    blocks = blocks.select("file_name", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_lines_before"),
                           F.coalesce(F.sum("_offset").over(earlier), F.lit(0)).alias("_bytes_before"), mark.alias("_mark"))
    placed = placed.join(blocks, ["file_name", "_block"])
    record = F.coalesce("_offset", F.lit(0)) + F.col("_bytes_before")
    record += F.when(record > 0, F.col("_mark")).otherwise(0)
    lines = placed.select("file_name", (F.coalesce("_n", F.lit(0)) + F.col("_lines_before")).alias("_n"),
                          record.alias("_record"), "_lines", F.posexplode("_lines").alias("_k", "line"))
    within = F.aggregate(F.slice("_lines", 1, F.col("_k")), F.lit(0).cast("bigint"), lambda sum_, part: sum_ + F.octet_length(part) + 1)
    return lines.select("file_name", (F.col("_n") + F.col("_k") + 1).alias("line_no"),
                        (F.col("_record") + F.when(F.col("_k") > 0, within).otherwise(0)).alias("byte_offset"), "line")


def read_tagged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of text files of any size into ``file_name, line_no, line``; only line feeds end lines."""
    return read_numbered_lines(spark, path, any_end=False).select("file_name", "line_no", "line")


SYMBOL_MODES = ("extension", "first_dot")


def _symbol(mode: str):
    if mode not in SYMBOL_MODES:
        raise ValueError(f"symbol mode must be one of {SYMBOL_MODES}")
    return file_stem("file_name") if mode == "extension" else first_dot_stem("file_name")


def parse_price_lines(lines: DataFrame, symbol_mode: str = "extension", carry=()) -> DataFrame:
    """Typed view of every line: ``file_name, line_no, line, symbol, date, open, high, low,
    close, volume, adj_close, loads``. Fields 2-6 are NULL when not decimals (``000`` is 0).

    ``symbol_mode='extension'`` drops the final extension (``X.A.csv`` -> ``X.A``);
    ``'first_dot'`` keeps the text before the first dot, merging ``X.A.csv`` and ``X.B.csv``.
    ``carry`` names further columns to keep.
    """
    split = lines.select(*carry, "file_name", "line_no", "line", fields(strip_cr("line"), ",").alias("_f"))
    fs = F.col("_f")
    num = [decimal_or_null(F.get(fs, i)) for i in range(1, 7)]
    date = strict_ymd_date(F.get(fs, 0))
    typed = split.select(
        *carry, "file_name", "line_no", "line", _symbol(symbol_mode).alias("symbol"),
        date.alias("date"), num[0].alias("open"), num[1].alias("high"), num[2].alias("low"),
        num[3].alias("close"), num[4].alias("volume"), num[5].alias("adj_close"),
        F.size(fs).alias("_n"))
    loads = (F.col("_n") == N_PRICE_FIELDS) & F.col("date").isNotNull() & F.col("adj_close").isNotNull()
    return typed.withColumn("loads", F.coalesce(loads, F.lit(False))).drop("_n")


def load_prices(lines: DataFrame, symbol_mode: str = "extension") -> DataFrame:
    """The typed, de-duplicated price table from raw lines (one row per symbol and date)."""
    parsed = parse_price_lines(lines, symbol_mode).where("loads")
    return dedupe_quotes(parsed.select("symbol", "date", "open", "high", "low", "close",
                                       "volume", "adj_close"))


def price_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not load (headers and empty lines included), as stored."""
    return parse_price_lines(lines).where(~F.col("loads")).select("file_name", "line_no", "line")


def drop_headers(lines: DataFrame) -> DataFrame:
    """Lines whose first field is a real ``yyyy-MM-dd`` date; CR removed."""
    text = strip_cr("line")
    return (lines.select("file_name", "line_no", text.alias("line"))
            .where(strict_ymd_date(before_first(F.col("line"), ",")).isNotNull()))


def require_fields(lines: DataFrame, n: int = N_PRICE_FIELDS, sep: str = ",") -> DataFrame:
    """Lines with exactly ``n`` fields, trailing empty fields not counted; CR removed."""
    text = strip_cr("line")
    return (lines.select("file_name", "line_no", text.alias("line"))
            .withColumn("n_fields", field_count(F.col("line"), sep).cast("int"))
            .where(F.col("n_fields") == n)
            .select("file_name", "line_no", "n_fields", "line"))


def symbols_of_files(lines: DataFrame) -> DataFrame:
    """``file_name, symbol, symbol_first_dot`` for each distinct file name."""
    names = lines.select("file_name").distinct()
    return names.select("file_name", file_stem("file_name").alias("symbol"),
                        first_dot_stem("file_name").alias("symbol_first_dot"))


def read_price_files(spark: SparkSession, path: str, symbol_mode: str = "extension"):
    """Read a folder of per-symbol price CSV files into ``(prices, rejects)``.

    ``prices`` is the typed, de-duplicated table; ``rejects`` the lines that did not load,
    with file name and line number.
    """
    lines = read_tagged_lines(spark, path)
    return load_prices(lines, symbol_mode), price_line_rejects(lines)


def loaded_days(lines: DataFrame) -> DataFrame:
    """``file_name, date, n``: lines per file and loaded date; those that don't load have no date."""
    date = F.when(F.col("loads"), F.col("date"))
    return parse_price_lines(lines).groupBy("file_name", date.alias("date")).agg(F.count(F.lit(1)).alias("n"))


def file_report(days: DataFrame) -> DataFrame:
    """What loaded of each file, and which days other files have within its time, from :func:`loaded_days`."""
    loaded = F.col("date").isNotNull()
    files = days.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"), F.sum(F.when(loaded, F.col("n")).otherwise(0)).alias("n_loaded"),
        F.sum(F.when(loaded, 0).otherwise(F.col("n"))).alias("n_rejected"), F.count("date").alias("n_dates"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    # The trading days of all files in order: as many rows as the calendar has days, at most.
    calendar = days.where(loaded).select("date").distinct().withColumn("place", F.row_number().over(Window.orderBy("date")))
    for side in ("first", "last"):
        files = files.join(calendar.select(F.col("date").alias(f"{side}_date"), F.col("place").alias(side)), f"{side}_date", "left")
    missing = F.coalesce(F.col("last") - F.col("first") + 1 - F.col("n_dates"), F.lit(0))
    return files.select("file_name", "n_lines", "n_loaded", "n_rejected", "n_dates", "first_date", "last_date",
                        missing.cast("bigint").alias("missing_days"))
