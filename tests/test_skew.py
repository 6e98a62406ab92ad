"""A key holding a third of all rows, made of exact copies, is split over many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from kestrel.operators import cells as C


def test_hot_key_of_copies_spans_many_slices(spark):
    # Made-up rows for the test: one key is a third of the table and all its rows are equal.
    normal = spark.range(4000).select(F.format_string("k%05d", "id").alias("row_key"),
                                      F.col("id").cast("string").alias("value"))
    hot = spark.range(2000).select(F.lit("hot").alias("row_key"), F.lit("same").alias("value"))
    df = normal.unionByName(hot)
    slices = C.range_slices(df, "row_key", ["value"], num_slices=8)
    per_slice = slices.where(F.col("row_key") == "hot").groupBy("_pid").count().collect()
    assert len(per_slice) >= 3
    assert max(r["count"] for r in per_slice) < 2000
    numbered = C.ordinals_within_key(df, "row_key", ["value"])
    hot_ordinals = sorted(r.ordinal for r in numbered.where(F.col("row_key") == "hot").collect())
    assert hot_ordinals == list(range(2000))
