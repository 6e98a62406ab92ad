"""Conversations as a prefix tree: where they part, and what storing shared turns once would save.

How the tree is found:

1. A digest stands for each conversation's first turns. Conversations are cut into blocks of
   ``BLOCK_TURNS`` turns, and those whose digests at a block's end are equal become one row. So a
   large group of equal conversations is one row per block after the first aggregation.
2. Where all that follows a block boundary is one and the same block, its turns are nodes as they
   are. Only where siblings diverge are turns compared one by one.
3. Each node's sums over its subtree come from conversations: the smallest member of a node carries
   the node's own figures, and every node adds up what its members carry from its depth on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored

BLOCK_TURNS = 4
IDS_PER_CHUNK = 4096     # consecutive conv_ids that are joined to text before they meet in one task

ROOT = "named_struct('one', 0L, 'two', 0L)"     # the digest of no turns


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct start of conversations: the root, and every sequence of first turns.

    ``turns`` has ``conv_id, turn, role, text``; turns follow in order of ``turn`` (null first), ties
    by role and text. Null roles and texts count as empty. ``conversations (conv_id)`` may name
    further conversations, which have no turns. Other columns and rows without ``conv_id`` are
    ignored. Repeated turns all count. Without any conversation the root alone is returned, with
    a null ``conv_id``.

    Returns ``conv_id`` (the smallest that starts so), ``depth`` (turns), ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (sequences in the subtree that nothing continues),
    ``saved_tokens`` (characters of repeated turns in the subtree) and ``ends_sha256``, a digest of the
    comma-joined ids of conversations that end there.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.where("conv_id is not null")
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    everyone = everyone.distinct()

    steps = stored(_steps(turns), "conversation-prefixes")
    blocks = _blocks(steps)
    nodes = stored(_nodes(blocks).unionByName(everyone.agg(
        F.expr(ROOT).alias("path"), F.lit(None).cast("struct<one: long, two: long>").alias("parent"), F.lit(0).alias("depth"),
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.lit(0).alias("chars"))), "conversation-prefixes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("path")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "path", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "conversation-prefixes")
    parents = nodes.where("n_children > 0").select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _ends(steps, everyone)
    return (nodes.join(_subtrees(nodes, steps), "path").join(parents, "parent", "left").join(ends, "path", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _steps(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, path, parent, chars, last``: what each turn makes of its conversation so far.

    ``path`` is a 128-bit digest of all turns up to this one, each hashed with its place.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("depth", F.row_number().over(order))
    hashed = placed.select(
        "conv_id", "depth", F.char_length("text").alias("chars"),
        F.xxhash64("depth", "role", "text").alias("one"), F.xxhash64("text", "role", F.lit("|"), "depth").alias("two"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    hashed = hashed.withColumns({"path": F.struct(F.bit_xor("one").over(so_far).alias("one"), F.bit_xor("two").over(so_far).alias("two"))})
    order = Window.partitionBy("conv_id").orderBy("depth")
    return hashed.select("conv_id", "depth", "path", F.coalesce(F.lag("path").over(order), F.expr(ROOT)).alias("parent"), "chars",
                         F.lead("depth").over(order).isNull().alias("last"))


def _blocks(steps: DataFrame) -> DataFrame:
    """One row per distinct block: what came before it, its turns, and how many conversations have it."""
    block = F.floor((F.col("depth") - 1) / BLOCK_TURNS)
    own = steps.groupBy("conv_id", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "path", "parent", "chars"))).alias("turns"))
    # A block's last digest stands for all of it and for everything before.
    return own.groupBy(F.element_at("turns", -1)["path"].alias("end")).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("turns").alias("turns"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """Every distinct sequence of one turn or more: ``path, parent, depth, n_convs, conv_id, chars``."""
    before = F.col("turns")[0]["parent"]
    siblings = blocks.groupBy(before.alias("before")).agg((F.count("*") > 1).alias("diverge"))
    turns = blocks.withColumn("before", before).join(siblings, "before").select("diverge", "n_convs", "conv_id", F.inline("turns"))
    columns = ["path", "parent", "depth", "n_convs", "conv_id", "chars"]
    compared = turns.where("diverge").groupBy("path").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.any_value("chars").alias("chars"))
    return turns.where("not diverge").select(columns).unionByName(compared.select(columns))


def _subtrees(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """``path, n_leaves, saved_tokens``: sums over each node and all below it."""
    figures = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"),
                           ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    # Only conversations that are the smallest member of some node carry anything.
    carriers = nodes.where("depth > 0").select("conv_id").distinct()
    carried = steps.join(carriers, "conv_id", "left_semi").select("conv_id", "depth", "path").join(figures, ["conv_id", "depth"], "left")
    rest = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = carried.select("conv_id", "depth", "path", *(F.coalesce(F.sum(c).over(rest), F.lit(0)).alias(c) for c in ("leaf", "saved")))
    # What a conversation carries in all reaches the root.
    whole = sums.where("depth = 1").withColumn("path", F.expr(ROOT))
    below = sums.unionByName(whole).groupBy("path").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    alone = nodes.where("depth = 0 and n_children = 0").select("path", F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"))
    return below.unionByName(alone)


def _ends(steps: DataFrame, everyone: DataFrame) -> DataFrame:
    """``path, ends_sha256``: the digest of the ids of conversations that end at a node, in order.

    Such a digest can only be computed from start to end. Ids are joined in chunks first, so that
    even a node where very many conversations end reaches its task as a short stream.
    """
    last = steps.where("last").select("conv_id", "path")
    last = everyone.join(last, "conv_id", "left").select("conv_id", F.coalesce("path", F.expr(ROOT)).alias("path"))
    chunks = last.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            ended = []
            for one, two, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if node == (one, two):
                    state.update(b",")
                else:
                    if node:
                        ended.append((*node, state.hexdigest()))
                    node, state = (one, two), hashlib.sha256()
                state.update(ids.encode())
            yield _rows(ended)
        yield _rows([(*node, state.hexdigest())] if node else [])

    ordered = chunks.select("path.one", "path.two", "chunk", "ids").repartition("one", "two").sortWithinPartitions("one", "two", "chunk")
    hashed = ordered.select("one", "two", "ids").mapInArrow(digest, "one long, two long, ends_sha256 string")
    return hashed.select(F.struct("one", "two").alias("path"), "ends_sha256")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["one", "two", "ends_sha256"])
