"""Writers: replaceable named tables, delimited text, sequence files and text reports.

Every writer goes through Spark's distributed writers: each task writes its own files,
nothing is gathered on the driver. Paths are arguments; callers choose a folder the whole
cluster can see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Drop ``name``, recreate it and fill it with ``df``; returns the table.

    The new contents are written first, as a new version folder under ``path``; then the
    table is dropped and recreated on that folder. A rerun therefore leaves exactly one
    copy of the rows in the table, readers never see it empty, and no earlier files are
    deleted (old versions stay on storage until their owner removes them).
    """
    spark = df.sparkSession
    location = f"{path.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    df.write.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False,
                    mode: str = "errorifexists") -> None:
    """Write rows as delimited text (tab-separated, no header, by default).

    Doubles are written with their full round-trip digits; nothing is quoted unless the
    text holds the separator or a quote.
    """
    (df.write.mode(mode).option("sep", sep).option("header", header)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_delimited(spark: SparkSession, path: str, schema, sep: str = "\t",
                   header: bool = False) -> DataFrame:
    """Read text written by :func:`write_delimited` with an explicit schema."""
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("escape", '"').option("mode", "FAILFAST").csv(path))


def write_text(lines: DataFrame, path: str, single_file: bool = False,
               mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as text lines.

    ``single_file`` is for small reports only (a bounded number of lines): the rows are
    brought into one partition so the report is one file, in ``line_no`` order when the
    frame has one.
    """
    if single_file:
        ordered = lines.coalesce(1)
        if "line_no" in lines.columns:
            ordered = lines.repartition(1).sortWithinPartitions("line_no")
        ordered.select("line").write.mode(mode).text(path)
    else:
        lines.select("line").write.mode(mode).text(path)


# Delimited text inside sequence files: doubled quotes, and the usual ``\\N`` for NULL so
# that an empty string and a NULL stay distinct.
SEQUENCE_CSV_OPTIONS = {"escape": '"', "nullValue": "\\N"}


def write_sequence_file(df: DataFrame, path: str, key_col: str | None = None) -> None:
    """Store rows as a Hadoop SequenceFile of ``Text`` pairs: key, and the row as CSV text.

    For interchange with Hadoop tools only; Parquet is the format for everything else.
    The row is rendered JVM-side with ``to_csv`` (NULL as ``\\N``, empty text as ``""``,
    NaN as ``NaN``, doubles with round-trip digits); Python only hands the finished pairs to
    the writer.
    """
    key = F.col(key_col).cast("string") if key_col else F.lit("")
    pairs = df.select(F.coalesce(key, F.lit("")).alias("k"),
                      F.to_csv(F.struct(*[F.col(c) for c in df.columns]),
                               SEQUENCE_CSV_OPTIONS).alias("v"))
    # Writable classes are named explicitly, so an empty frame writes an empty file set
    # instead of failing on class inference.
    pairs.rdd.map(lambda r: (r[0], r[1])).saveAsNewAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.Text", valueClass="org.apache.hadoop.io.Text")


def read_sequence_file(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a SequenceFile written by :func:`write_sequence_file` back into typed rows."""
    sc = spark.sparkContext
    pairs = sc.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    raw = spark.createDataFrame(pairs, "k STRING, v STRING")
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    parsed = raw.select(F.from_csv("v", ddl, {**SEQUENCE_CSV_OPTIONS, "mode": "FAILFAST"}).alias("r"))
    return parsed.select("r.*")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the stored table.

    Used to compute a result once when several outputs are written from it, and to cut
    lineage through a shared folder (safe when executors are lost, unlike local caching).
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
