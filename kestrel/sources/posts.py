"""Hashtag post files: headerless ``created_at,text`` lines, one file per tag.

Input rows are ``batch_id, file_name, line_no, line`` (one per text line of a collected
file ``<tag>.csv``). Two parsing modes:

* ``lenient`` (default): a line needs one comma; the text is everything after the first
  comma, minus trailing padding commas. Quotes stay literal. Posts whose text holds commas
  survive.
* ``strict``: split on every comma, drop trailing empty fields, keep only lines with
  exactly two fields. Any comma inside the text loses the post; kept to measure what a
  two-field reader of these unquoted files loses.

``created_at`` reads ``EEE MMM dd HH:mm:ss Z yyyy`` (English names, offset applied, weekday
not checked) and is NULL when it does not read; :func:`post_line_rejects` lists such lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import after_first, before_first, fields, file_stem, post_timestamp, strip_cr

POST_COLUMNS = ["batch_id", "file_name", "line_no", "tag", "created_at", "text"]
MODES = ("lenient", "strict")


def parse_posts(lines: DataFrame, mode: str = "lenient") -> DataFrame:
    """Typed posts ``batch_id, file_name, line_no, tag, created_at, text`` from raw lines."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    # Clean the line once; later expressions read the cleaned column.
    cleaned = lines.select("batch_id", "file_name", "line_no", strip_cr("line").alias("_l"))
    text_line = F.col("_l")
    stamp = post_timestamp(before_first(text_line, ","))
    tag = file_stem("file_name")
    if mode == "lenient":
        text = F.regexp_replace(after_first(text_line, ","), r",+\z", "")
        keep = F.instr(text_line, ",") > 0
    else:
        fs = fields(text_line, ",")
        text = F.get(fs, 1)
        keep = F.size(fs) == 2
    return cleaned.where(keep).select("batch_id", "file_name", "line_no", tag.alias("tag"),
                                      stamp.alias("created_at"), text.alias("text"))


def read_post_files(spark: SparkSession, path: str, batch_id: int, mode: str = "lenient") -> DataFrame:
    """Read one collection batch, a folder of ``<tag>.csv`` post files, into typed posts."""
    from kestrel.sources.price_files import read_tagged_lines
    lines = read_tagged_lines(spark, path).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return parse_posts(lines, mode)


def post_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a dated post: ``no_comma`` (wins) or ``bad_timestamp``."""
    text_line = strip_cr("line")
    stamp = post_timestamp(before_first(text_line, ","))
    reason = (F.when(F.instr(text_line, ",") == 0, F.lit("no_comma"))
              .when(stamp.isNull(), F.lit("bad_timestamp")))
    return (lines.select("batch_id", "file_name", "line_no", reason.alias("reason"), "line")
            .where(F.col("reason").isNotNull()))


# Headerless UTF-8 CSV: doubled quotes, no whitespace trimming, quoted empty strings.
CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "lineSep": "\n"}


def write_posts_csv(posts: DataFrame, path: str, tag_col: str = "tag",
                    timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                    mode: str = "errorifexists") -> None:
    """Write ``created_at,text`` as quoted CSV, one folder per tag (``tag=<name>``).

    Text holding commas, quotes or line breaks is quoted with doubled quotes, so every
    post survives a read back, unlike unquoted ``created_at,text`` files.

    Rows are first put in order of tag and of a hash of the whole input row, and that order is
    cut into equal ranges. So a tag gets as many files as its share of the posts asks for: a
    small one shares a task with others, and a very large one is written by many. Pass the
    posts with their source position columns (batch, file, line or response, position) so
    that repeated posts hash apart too; only ``tag, created_at, text`` are written.
    """
    cols = [tag_col, "created_at", "text"]
    frame = posts.repartitionByRange(F.col(tag_col), F.xxhash64(*posts.columns))
    (frame.select(*cols).write.mode(mode)
     .options(**CSV_OPTIONS).option("timestampFormat", timestamp_format)
     .partitionBy(tag_col).csv(path))


def read_posts_csv(spark: SparkSession, path: str, created_at_type: str = "TIMESTAMP",
                   timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") -> DataFrame:
    """Read folders written by :func:`write_posts_csv` back as ``tag, created_at, text``.

    The writer puts a NULL time as an empty field and an empty text as ``""``; both read
    as empty strings here, so the time is mapped back to NULL and the text kept as ``''``.
    """
    schema = "created_at STRING, text STRING, tag STRING"
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
           .option("nullValue", NO_NULL_MARKER).option("mode", "FAILFAST").csv(path))
    stamp = F.when(F.col("created_at") != "", F.col("created_at"))
    if created_at_type.upper() == "TIMESTAMP":
        stamp = F.to_timestamp(stamp, timestamp_format)
    # A folder name can't be empty, so Spark writes an empty tag as one of no value.
    return raw.select(F.coalesce("tag", F.lit("")).alias("tag"), stamp.alias("created_at"), "text")


# A null marker no field can equal, so empty fields read as empty strings.
NO_NULL_MARKER = "\u0000\u0001"
