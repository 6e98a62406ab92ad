"""Pack tokenised documents into training sequences of one length with little padding.

A document longer than a sequence is cut into whole sequences and a rest. Which rests share a
sequence is planned on their histogram of lengths, which has one bin per length however many
documents there are:

1. List combinations of two or three lengths that fill a sequence exactly.
2. Find by non-negative least squares how often to use each, so that together they use up the
   histogram; round down.
3. Pack what is left greedily, longest first, each time as many equal sequences as possible.

The plan says which documents of a length, by their place among those, go to which sequence.
Documents are numbered within slices of a length, so a very common length isn't one task's work.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.llm.texts import with_text_columns
from kestrel.llm.words import Ragged, WordMemo, Words, find_words, flat_bytes, hashed_words, ragged

WINDOW = 4096
FREQUENT = 48       # lengths that the three-part combinations are built from
SLICES = 64         # parts in which documents of one length are numbered
WORDS_AT_ONCE = 4096    # words given to the tokenizer in one call


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 2, window: int = WINDOW,
                 with_ids: bool = False) -> DataFrame:
    """Tokenise every text and cut it into pieces of up to ``window`` tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` and, if asked for, ``ids``. Each
    document ends with ``end_id``; a null or empty text consists of that alone. ``ids_crc32`` is
    the CRC-32 of the piece's ids as little-endian unsigned 32-bit numbers. Text that spells a
    special token becomes that token, as the tokenizer has it. The tokenizer must drop white space and
    the case of letters, and treat words, punctuation and digits each by itself.
    """
    memos = []

    def tokenise(texts: pa.Array) -> list[pa.Array]:
        if not memos:
            tokenizer = _tokenizer(tokenizer_file)
            special = "|".join(re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values())
            memos[:] = [WordMemo(_word_encoder(tokenizer)), special]
        special = bool(memos[1]) and pc.any(pc.match_substring_regex(texts, memos[1])).as_py()
        words = find_words(texts) if special else _find_parts(texts)
        rows, numbers = memos[0](words)
        ids, ends = rows.take(numbers)
        ends = np.concatenate([[0], ends])[words.firsts].tolist()
        pieces = []
        for first, last in zip(ends[:-1], ends[1:]):
            own = np.append(ids[first:last], end_id).astype("<u4")
            cuts = range(0, len(own), window)
            pieces.append([{"start": at, "length": len(own[at:at + window]), "doc_tokens": len(own),
                            "ids_crc32": zlib.crc32(own[at:at + window].tobytes()),
                            **({"ids": own[at:at + window]} if with_ids else {})} for at in cuts])
        kind = [("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids_crc32", pa.int64())]
        return [pa.array(pieces, pa.list_(pa.struct(kind + [("ids", pa.list_(pa.int32()))] * with_ids)))]

    piece = "start: long, length: long, doc_tokens: long, ids_crc32: long" + ", ids: array<int>" * with_ids
    names = ["start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    return with_text_columns(docs.select("doc_id", "text"), tokenise, f"pieces array<struct<{piece}>>").select(
        "doc_id", F.explode("pieces").alias("piece")).select("doc_id", *(f"piece.{name}" for name in names))


# Bytes that part a word where they meet one another: letters, some punctuation, digits. Of others
# (0) only the tokenizer knows what they belong to.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KINDS[list(b'.,;:!?()"-/')] = 2
_KINDS[0x30:0x3A] = 3


def _find_parts(texts: pa.Array) -> Words:
    """Words in lower case, parted further where letters, punctuation and single digits meet.

    There are far fewer different parts than words, so more of them are remembered.
    """
    words = find_words(texts, lower=True)
    kinds = _KINDS[words.data]
    parts = (kinds[1:] > 0) & (kinds[:-1] > 0) & ((kinds[1:] != kinds[:-1]) | (kinds[1:] == 3))
    # Between words there is white space, which is of no kind.
    text_starts = flat_bytes(texts)[1]
    cuts = np.flatnonzero(parts) + 1
    cuts = cuts[~np.isin(cuts, text_starts)]
    return hashed_words(words.data, text_starts, np.sort(np.append(words.starts, cuts)), np.sort(np.append(words.ends, cuts)))


def _tokenizer(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are busy with other tasks
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def _word_encoder(tokenizer):
    def encode(words: pa.Array) -> Ragged:
        values, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        # The tokenizer's own results are many times as large as the ids, so few are held at once.
        for first in range(0, len(words), WORDS_AT_ONCE):
            some = words.slice(first, WORDS_AT_ONCE).to_pylist()
            rows = [row.ids for row in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            lengths.append(np.array([len(row) for row in rows], np.int64))
            values.append(np.fromiter((k for row in rows for k in row), np.int32, lengths[-1].sum()))
        return ragged(np.concatenate(values), np.concatenate(lengths))

    return encode


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Split lengths into sequences: combinations of lengths, each with its number of repeats.

    ``histogram[n]`` says how many pieces have length ``n``; its last index is the length of a
    sequence. Every piece is used exactly once.
    """
    left, window = histogram.astype(np.int64).copy(), len(histogram) - 1
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    combinations = [(n, window - n) for n in range((window + 1) // 2, window) if left[n] and left[window - n]]
    frequent = sorted(np.argsort(-left, kind="stable")[:FREQUENT].tolist())
    combinations += [(window - a - b, b, a) for a in frequent for b in frequent
                     if 0 < a <= b <= window - a - b and left[a] and left[b] and left[window - a - b]]
    for combination, repeats in zip(combinations, _repeats(combinations, left)):
        used, times = np.unique(combination, return_counts=True)
        repeats = int(min(repeats, (left[used] // times).min()))
        if repeats:
            left[used] -= repeats * times
            plan.append((combination, repeats))
    while left.any():
        room, taken, rest = window, [], left.copy()
        while (fitting := np.flatnonzero(rest[:room + 1])).size:
            length = int(fitting[-1])
            times = int(min(rest[length], room // length))
            taken += [length] * times
            rest[length] -= times
            room -= times * length
        used, times = np.unique(taken, return_counts=True)
        repeats = int((left[used] // times).min())
        left[used] -= repeats * times
        plan.append((tuple(taken), repeats))
    return plan


def _repeats(combinations: list[tuple[int, ...]], histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each combination, by non-negative least squares with multiplicative steps."""
    if not combinations:
        return np.zeros(0)
    which = np.repeat(np.arange(len(combinations)), [len(combination) for combination in combinations])
    lengths = np.concatenate(combinations)
    wanted = np.bincount(which, histogram[lengths])
    repeats = np.full(len(combinations), histogram.sum() / len(lengths))
    for _ in range(rounds):
        used = np.bincount(lengths, repeats[which], len(histogram))
        repeats *= wanted / np.bincount(which, used[lengths])
    return np.floor(repeats + 1e-6)


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces (doc_id, start, length, ids_crc32, ...)``.

    Pieces of a sequence follow one another from offset 0 without gaps, ``window`` tokens at
    most. Without pieces the result is empty.
    """
    pieces = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(SLICES)))
    counts = pieces.groupBy("length", "_slice").count().toPandas().sort_values(["length", "_slice"])
    histogram = np.bincount(counts["length"], counts["count"], window + 1).astype(np.int64)
    spark = pieces.sparkSession
    before = (counts.groupby("length")["count"].cumsum() - counts["count"]).astype("int64")
    offsets = spark.createDataFrame(
        list(zip(counts["length"].tolist(), counts["_slice"].tolist(), before.tolist())),
        "length long, _slice long, _before long")
    places, used, sequence = [], np.zeros(window + 1, np.int64), 0
    for combination, repeats in plan_sequences(histogram):
        offset = 0
        for length in combination:
            places.append((length, int(used[length]), int(used[length]) + repeats, sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    plan = spark.createDataFrame(places, "length long, _from long, _to long, _sequence long, offset long")
    within = F.expr("row_number() over (partition by length, _slice order by doc_id, start, ids_crc32)")
    # Both tables have a bounded size: lengths times slices, and places in the plan.
    numbered = pieces.withColumn("_within", within).join(F.broadcast(offsets), ["length", "_slice"]).withColumn(
        "_place", F.col("_before") + F.col("_within") - 1)
    placed = numbered.join(F.broadcast(plan), "length").where("_place >= _from and _place < _to")
    return placed.select(*(name for name in pieces.columns if name != "_slice"),
                         (F.col("_sequence") + F.col("_place") - F.col("_from")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences; by default with ``word_bpe_49k.json`` in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack_texts(docs, tokenizer_file)


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise ``docs (doc_id, text)`` and pack all of it."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(token_pieces(docs, tokenizer_file), "packing"))
