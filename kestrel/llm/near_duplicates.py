"""Near-duplicate documents: a Jaccard join on word shingles that loses no link.

How a link is found:

1. Every text becomes a set of shingle hashes. Documents with equal sets form one class, and
   only one member of a class goes on.
2. Two sets that overlap enough share at least one of their first few shingles in any order
   that is the same for all. The order used here puts widespread shingles last, so the shared
   one is rare and brings few sets together. The smaller set of a pair must have it even earlier,
   so form letters that agree in most words, but not enough to link, don't meet at their common ones.
3. Sets that share such a shingle and lie in the same or the next size band form a tile.
   Inside a tile, 512-bit parity signatures are compared: every differing bit stands for at
   least one shingle that only one of the two sets has, which bounds the overlap from above.
4. Pairs left over are compared by longer signatures, of at least one bit per shingle, which
   also tell long texts apart. Only what these can't rule out is settled by intersecting the
   sorted hash arrays, which are 64 times as large.

A large group of near copies would make nearly all pairs of a tile survive. So each tile first
links its sets to the tile's smallest member only; after that, only pairs whose ends are still
in different components are looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.storage import stored
from kestrel.llm.texts import limit_batches
from kestrel.llm.words import find_words, release_memory, shingle_sets, slices

SIGNATURE_WORDS = 8          # 64-bit words of a parity signature
SPREAD_BUCKETS = 1 << 17     # counters that tell widespread shingles from rare ones


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row of ``docs (doc_id, text)``.

    Two documents link when ``100 * |intersection| >= percent * |union|`` of their sets of
    distinct ``shingle_words``-word shingles (A-Z in lower case). ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document's own included.

    A null or empty text, or one without words, has 0 shingles and links with nothing. Fewer
    words than a shingle has count as one shingle. Rows that share a ``doc_id`` are kept and
    count as one document when links are followed. A row without ``doc_id`` gets no component.
    Other columns are ignored.
    """
    limit_batches(docs)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spread = _shingle_spread(docs, shingle_words)
    sets = stored(docs.mapInArrow(
        _signer(spread, shingle_words, percent),
        "doc_id long, n_shingles long, digest long, digest2 long, bits array<long>, "
        "long_bits binary, rare array<long>"),
        "near-duplicates")
    nodes = stored(sets.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "digest2").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"),
        F.first("bits").alias("bits"), F.first("long_bits").alias("long_bits"), F.first("rare").alias("rare")), "near-duplicates")

    entries = nodes.select("node", "n", F.posexplode("rare").alias("place", "shingle")).select(
        "node", "n", "shingle", (F.col("n") - F.col("place")).alias("rest"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("sets"), F.bool_or(_early(percent)).alias("early")).where(
        "sets > 1 and early").select("shingle")
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent) if percent < 100 else F.col("n"))
    entries = stored(entries.join(shared, "shingle").withColumn("band", band.cast("long")), "near-duplicates")

    signatures = nodes.select("node", "n", "bits", "long_bits")
    first = entries.groupBy("shingle", "band").agg(F.min("node").alias("a"))
    spokes = (entries.join(first, ["shingle", "band"]).where("node != a")
              .select("a", F.col("node").alias("b")).distinct())
    links = stored(_settled(docs, _bounded(spokes, signatures, percent), signatures, shingle_words, percent), "near-duplicates")
    found = connected_components(links)

    rest = _tile_pairs(entries, found, signatures, percent)
    more = _settled(docs, rest, signatures, shingle_words, percent)
    found = connected_components(links.unionByName(more))

    same_set = nodes.select("digest", "digest2", "node").join(found, "node", "left").select(
        "digest", "digest2", F.coalesce("component", "node").alias("component"))
    return sets.select("doc_id", "n_shingles", "digest", "digest2").join(
        same_set, ["digest", "digest2"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate component: the one with the smallest ``doc_id``.

    Columns stay as they are. Of rows that repeat the kept ``doc_id`` all stay, and so do rows
    without a ``doc_id`` and documents without words.
    """
    members = near_duplicate_components(docs, shingle_words, percent)
    gone = members.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by nine tenths of equal three-word shingles."""
    return near_duplicate_components(spark.read.parquet(f"{base_dir}/documents.parquet"), 3, 90)


def _shingle_spread(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """How many shingles of the corpus fall in each of ``SPREAD_BUCKETS`` hash buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SPREAD_BUCKETS, np.int64)
        for batch in batches:
            for texts in slices(batch.column("text")):
                found = np.concatenate(list(shingle_sets(find_words(texts, lower=True), shingle_words)))
                totals += np.bincount((found % np.uint64(SPREAD_BUCKETS)).astype(np.int64), minlength=SPREAD_BUCKETS)
        release_memory()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    spread = np.zeros(SPREAD_BUCKETS, np.int64)
    spread[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return spread


def _signer(spread: np.ndarray, shingle_words: int, percent: int):
    """A function for ``mapInArrow``: each text's set size, digest, signature and rare shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("doc_id"), 0
            for texts in slices(batch.column("text")):
                sizes, digests, bits, long_bits, rare = [], [], [], [], []
                for found in shingle_sets(find_words(texts, lower=True), shingle_words):
                    n = len(found)
                    must_share = -(-percent * n // 100)
                    commonness = spread[(found % np.uint64(len(spread))).astype(np.int64)]
                    order = np.argsort(commonness, kind="stable")[:n - must_share + 1 if n else 0]
                    odd = np.bincount((found >> np.uint64(55)).astype(np.int64), minlength=512) & 1
                    sizes.append(n)
                    digests.append((found.sum(dtype=np.uint64), np.bitwise_xor.reduce(found * found)))
                    bits.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                    length = max(512, 1 << n.bit_length())
                    odd = np.bincount((found % np.uint64(length)).astype(np.int64), minlength=length) & 1
                    long_bits.append(np.packbits(odd.astype(np.uint8)).tobytes())
                    rare.append(found[order].view(np.int64))
                digests = np.array(digests, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(done, len(texts)), pa.array(sizes, pa.int64()),
                    pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                    _lists(bits), pa.array(long_bits, pa.binary()), _lists(rare)],
                    ["doc_id", "n_shingles", "digest", "digest2", "bits", "long_bits", "rare"])
                done += len(texts)
            release_memory()

    return sign


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(row) for row in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))


def _early(percent: int) -> Column:
    """Whether a shingle can be the first one that a set shares with a linked set of at least its own size.

    ``rest`` counts the set's shingles from this one on. Linked sets of ``a`` and ``b`` shingles share
    at least ``percent / (100 + percent) * (a + b)``, all of them in the rest of both.
    """
    return (100 + percent) * F.col("rest") >= 2 * percent * F.col("n")


def _may_link(percent: int) -> Column:
    """Whether sizes and signatures of sides ``a`` and ``b`` leave room for enough overlap."""
    differing = sum(F.bit_count(F.col("a_bits")[k].bitwiseXOR(F.col("b_bits")[k])) for k in range(SIGNATURE_WORDS))
    total = F.col("a_n") + F.col("b_n")
    # With d shingles on one side only, intersection = (total - d) / 2 and union = (total + d) / 2.
    return 100 * (total - differing) >= percent * (total + differing)


def _side(signatures: DataFrame, side: str) -> DataFrame:
    return signatures.select(F.col("node").alias(side), F.col("n").alias(f"{side}_n"), F.col("bits").alias(f"{side}_bits"))


def _bounded(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs that sizes and signatures can't rule out."""
    return (pairs.join(_side(signatures, "a"), "a").join(_side(signatures, "b"), "b")
            .where(_may_link(percent)).select("a", "b"))


def _tile_pairs(entries: DataFrame, found: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs from tiles whose ends are in different components and may link."""
    entries = entries.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = entries.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("shingle")
    entries = stored(entries.join(split, "shingle").join(signatures.select("node", "bits"), "node"), "near-duplicates")
    sides = ("node", "n", "rest", "bits", "component")
    small = entries.where(_early(percent)).select("shingle", "band", *(F.col(c).alias(f"a_{c}") for c in sides))
    large = entries.select("shingle", F.explode(F.array("band", F.col("band") - 1)).alias("band"),
                           *(F.col(c).alias(f"b_{c}") for c in sides))
    ordered = F.struct("a_n", "a_node") < F.struct(F.col("b_n").alias("a_n"), F.col("b_node").alias("a_node"))
    enough = (100 + percent) * F.least("a_rest", "b_rest") >= percent * (F.col("a_n") + F.col("b_n"))
    return (small.join(large, ["shingle", "band"])
            .where(ordered & enough & (F.col("a_component") != F.col("b_component")) & _may_link(percent))
            .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct())


def _settled(docs: DataFrame, pairs: DataFrame, signatures: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs of documents whose shingle sets overlap enough, by exact intersection."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            sizes = zip(batch.column("a_n").to_pylist(), batch.column("b_n").to_pylist())
            for (a_n, b_n), *sides in zip(sizes, batch.column("a_long"), batch.column("b_long")):
                # Views of the batch: copies of all long signatures would double its memory.
                left, right = sorted((np.frombuffer(side.as_buffer(), np.uint8) for side in sides), key=len)
                # The parities of a longer signature add up to those of a shorter one.
                right = np.bitwise_xor.reduce(right.reshape(-1, len(left)), axis=0)
                differing = int(np.bitwise_count(left ^ right).sum())
                keep.append(100 * (a_n + b_n - differing) >= percent * (a_n + b_n + differing))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(signatures.select(
            F.col("node").alias(side), F.col("n").alias(f"{side}_n"), F.col("long_bits").alias(f"{side}_long")), side)
    pairs = stored(pairs.mapInArrow(compare, "a long, b long"), "near-duplicates")
    ends = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                sets = [found.tobytes() for found in shingle_sets(find_words(texts, lower=True), shingle_words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(texts)), pa.array(sets, pa.binary())], ["doc_id", "shingles"])
                done += len(texts)
            release_memory()

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("a_set"), batch.column("b_set")):
                left, right = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = docs.join(ends, "doc_id", "left_semi").mapInArrow(hash_texts, "doc_id long, shingles binary")
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set")), "b")
            .mapInArrow(intersect, "a long, b long"))
