"""Columns computed from whole texts, many texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.llm.words import release_memory, slices


BATCH = "8m"      # of texts handed to Python at once


def limit_batches(rows: DataFrame) -> None:
    """Have the session pass rows to Python in small batches, which bounds what tasks hold; results stay the same.

    By default a batch may take 64 MB, of which several copies exist at a time.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)


def with_text_columns(docs: DataFrame, compute: Callable[[pa.Array], list], added: str) -> DataFrame:
    """Return ``docs`` with the columns ``added`` (a DDL schema) that ``compute`` makes of ``text``.

    ``compute`` gets a slice of texts, null ones as empty, and returns one Arrow array per added
    column. A column of ``docs`` that has the name of an added one is replaced.
    """
    limit_batches(docs)
    new = StructType.fromDDL(added)
    docs = docs.drop(*new.names)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                rows = batch.slice(done, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, *compute(texts)], [*batch.schema.names, *new.names])
                done += len(texts)
            release_memory()

    return docs.mapInArrow(extend, StructType([*docs.schema.fields, *new.fields]))


def is_held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the ``part`` of ``parts`` that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def sample_ids(examples: DataFrame, label: str, most: int, parts: int = 20) -> DataFrame:
    """``doc_id, label, place``: a sample of at most ``most`` documents of each label, the same in every run.

    A label's documents are dealt into ``parts`` by hash, and each part gives its documents of
    smallest hash, numbered by ``place``. So a very common label isn't ranked by one task.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    order = Window.partitionBy(label, "_part").orderBy(F.hash("doc_id"), "doc_id")
    ids = examples.select("doc_id", label).distinct().withColumn("_part", part)
    return ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most // parts).drop("_part")
