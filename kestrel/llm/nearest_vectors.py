"""Exact nearest neighbours by inner product, as a join of blocks of vectors.

Vectors are packed into blocks, and every block of queries meets every block of candidates in a
tile. A tile multiplies 8-bit roundings of its vectors. The rounding errors bound how far such a
product is from the true one, so most pairs are ruled out safely; only the rest is computed in
double precision. Each tile keeps a query's best candidates, and the tiles' lists are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.storage import stored

BLOCK = 4096    # vectors per block


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: each query's ``k`` candidates of largest inner product.

    Both tables have ``vec_id`` and ``embedding`` (an array of numbers). Nearest first, ties to the
    smaller ``vec_id``; a query isn't its own candidate. With fewer candidates all are returned.
    Vectors that are null, zero or of another length than most, or that hold a null, NaN or
    infinite value, take no part. Where a ``vec_id`` repeats, its smallest vector counts.
    """
    queries, candidates = stored(_sound(queries), "nearest-vectors"), stored(_sound(candidates), "nearest-vectors")
    sizes = candidates.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, count = sizes or (0, 0)
    blocks = max(1, -(-count // BLOCK))
    left = _blocks(queries.where(F.size("vector") == size), "query")
    right = _blocks(candidates.where(F.size("vector") == size), "candidate", blocks)
    tiles = left.withColumn("candidate_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(
        right, "candidate_block")
    best = tiles.select("query_ids", "query_vectors", "candidate_ids", "candidate_vectors").mapInArrow(
        _tile_search(size, k), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _sound(vectors: DataFrame) -> DataFrame:
    """One row per ``vec_id`` that has a finite vector other than zero, in doubles."""
    finite = F.forall("vector", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False)))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .where("vec_id is not null and vector is not null").where(finite & F.exists("vector", lambda value: value != 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _blocks(vectors: DataFrame, side: str, blocks: int | None = None) -> DataFrame:
    """Deal vectors into rows of about ``BLOCK`` each."""
    blocks = blocks or max(1, -(-vectors.count() // BLOCK))
    rows = vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(f"{side}_block")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    return rows.select(f"{side}_block", F.col("rows.vec_id").alias(f"{side}_ids"),
                       F.flatten("rows.vector").alias(f"{side}_vectors"))


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, the scale of each, and how far each is from the true vector."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    small = np.rint(vectors / scale).astype(np.int8)
    return small, scale[:, 0], np.linalg.norm(vectors - small * scale, axis=1)


def _tile_search(size: int, k: int):
    """A function for ``mapInArrow``: the best ``k`` candidates of a tile for each of its queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, queries, ids, vectors = (column[row].values.to_numpy() for column in batch.columns)
                queries, vectors = queries.reshape(-1, size), vectors.reshape(-1, size)
                small, scale, error = _rounded(vectors)
                small, norm = small.astype(np.float32), np.linalg.norm(vectors, axis=1)
                for first in range(0, len(queries), 256):
                    yield _best(query_ids[first:first + 256], queries[first:first + 256], ids, vectors,
                                small, scale, error, norm, k)

    return search


def _best(query_ids, queries, ids, vectors, small, scale, error, norm, k) -> pa.RecordBatch:
    rounded, query_scale, query_error = _rounded(queries)
    # Sums of products of 8-bit numbers are exact in single precision for up to 1,000 dimensions.
    products = (rounded.astype(np.float32) @ small.T) * query_scale[:, None] * scale
    # |q.v - q'.v'| <= |q - q'| |v| + |q'| |v - v'|, a little widened for the arithmetic itself.
    width = 1.0001 * (query_error[:, None] * norm + (np.linalg.norm(queries, axis=1) + query_error)[:, None] * error) + 1e-5 * np.abs(products)
    own = query_ids[:, None] == ids
    low = np.where(own, -np.inf, products - width)
    least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    rows, columns = np.nonzero((products + width >= least[:, None]) & ~own)
    scores = (queries[rows] * vectors[columns]).sum(axis=1)
    order = np.lexsort((ids[columns], -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    keep = place < k
    return pa.RecordBatch.from_arrays(
        [pa.array(query_ids[rows[keep]]), pa.array(ids[columns[keep]]), pa.array(scores[keep])],
        ["query_id", "vec_id", "score"])


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for each of its rows whose ``vec_id`` is divisible by 20."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
