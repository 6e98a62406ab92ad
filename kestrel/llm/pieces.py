"""Encode texts with a SentencePiece byte-pair model, and decode them, by vectorised merges.

The result equals that of the ``sentencepiece`` library, which is only used to read the model's
vocabulary. Texts are cut before each run of spaces and around line breaks, which no piece of
such a model spans. All distinct words of a batch are merged side by side in flat arrays: in
each round every word finds its best-ranked pair and merges it, leftmost first, until no word
has a pair left.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.texts import with_text_columns
from kestrel.llm.words import Ragged, WordMemo, flat_bytes, hashed_words, ragged

NO_PAIR = np.iinfo(np.int32).max
SPACE = "▁"


class PieceModel(NamedTuple):
    """A vocabulary: which pairs of pieces merge into which one, in what order."""

    characters: np.ndarray   # piece of each code point, -1 if none
    pairs: np.ndarray        # sorted: left piece * size + right piece
    merged: np.ndarray       # piece that each pair gives
    rank: np.ndarray         # place of each piece in the order of merges
    alone: np.ndarray        # pieces that must be merged one at a time
    bytes: np.ndarray        # piece of each single byte
    text: Ragged             # UTF-8 bytes of each piece


@cache
def load_pieces(model_file: str) -> PieceModel:
    """Read the vocabulary of a byte-pair model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    names = [model.id_to_piece(k) for k in range(size)]
    scores = np.array([model.get_score(k) for k in range(size)])
    rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
    texts, singles = [b""] * size, np.full(256, -1)
    ids = {}
    for k, name in enumerate(names):
        if model.is_byte(k):
            singles[int(name[3:5], 16)] = k
            texts[k] = bytes([int(name[3:5], 16)])
        elif not (model.is_control(k) or model.is_unknown(k)):
            ids[name] = k
            texts[k] = name.replace(SPACE, " ").encode()
    characters = np.full(0x110000, -1)
    pairs, alone = {}, np.zeros(size, bool)
    for name, k in ids.items():
        if len(name) == 1:
            characters[ord(name)] = k
        for cut in range(1, len(name)):
            left, right = ids.get(name[:cut]), ids.get(name[cut:])
            if left is not None and right is not None:
                pairs[left * size + right] = k
                # A piece that can grow into one of equal or better rank changes what comes next.
                alone[left] |= rank[k] <= rank[left]
                alone[right] |= rank[k] <= rank[right]
    characters[ord(" ")] = characters[ord(SPACE)]
    keys = np.array(sorted(pairs))
    return PieceModel(characters, keys, np.array([pairs[key] for key in keys.tolist()]), rank, alone, singles,
                      ragged(np.frombuffer(b"".join(texts), np.uint8), np.array([len(text) for text in texts])))


def merge_words(words: pa.Array, model: PieceModel) -> Ragged:
    """The pieces of each word. Characters that the vocabulary lacks become their UTF-8 bytes."""
    size = len(model.rank)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    symbols = model.characters[codes]
    symbols = np.where(symbols < 0, -1 - codes, symbols)
    word = np.repeat(np.arange(len(words)), lengths)
    done_symbols, done_words = [], []

    def ranks(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = np.where((left >= 0) & (right >= 0), left * size + right, -1)
        at = np.minimum(np.searchsorted(model.pairs, keys), len(model.pairs) - 1)
        found = model.pairs[at] == keys
        return np.where(found, model.rank[model.merged[at]], NO_PAIR), model.merged[at]

    rank, result = np.full(len(symbols), NO_PAIR), np.zeros(len(symbols), np.int64)
    inside = np.flatnonzero(word[:-1] == word[1:])
    rank[inside], result[inside] = ranks(symbols[inside], symbols[inside + 1])
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        counts = np.diff(np.append(starts, len(word)))
        best = np.minimum.reduceat(rank, starts)
        going = np.repeat(best < NO_PAIR, counts)
        if not going.all():
            done_symbols.append(symbols[~going])
            done_words.append(word[~going])
            best = np.repeat(best, counts)[going]
            symbols, word, rank, result = symbols[going], word[going], rank[going], result[going]
            if not len(symbols):
                break
        else:
            best = np.repeat(best, counts)
        at = np.flatnonzero(rank == best)
        # In a chain of overlapping pairs every other one merges; delicate pieces merge once per word.
        first = np.concatenate([[True], at[1:] != at[:-1] + 1])
        chain = np.arange(len(at)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        leftmost = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
        at = at[np.where(model.alone[result[at]], leftmost, chain % 2 == 0)]
        symbols[at] = result[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        place = np.cumsum(keep) - 1
        symbols, word, rank, result = symbols[keep], word[keep], rank[keep], result[keep]
        changed = place[at]
        changed = np.unique(np.concatenate([changed, changed[changed > 0] - 1]))
        rank[changed] = NO_PAIR
        changed = changed[changed + 1 < len(word)]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed], result[changed] = ranks(symbols[changed], symbols[changed + 1])
    if not done_words:
        return ragged(np.zeros(0, np.int32), lengths)
    word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
    order = np.argsort(word, kind="stable")
    word, symbols = word[order], symbols[order]
    unknown = np.flatnonzero(symbols < 0)
    if len(unknown):
        raw = [chr(-1 - symbol).encode() for symbol in symbols[unknown].tolist()]
        copies = np.ones(len(symbols), np.int64)
        copies[unknown] = [len(data) for data in raw]
        byte_places = np.repeat(symbols < 0, copies)
        symbols, word = np.repeat(symbols, copies), np.repeat(word, copies)
        symbols[byte_places] = model.bytes[np.frombuffer(b"".join(raw), np.uint8)]
    return ragged(symbols.astype(np.int32), np.bincount(word, minlength=len(words)))


class PieceEncoder:
    """Encodes many texts; remembers the pieces of words between calls."""

    def __init__(self, model_file: str):
        self.model = load_pieces(model_file)
        self.memo = WordMemo(lambda words: merge_words(words, self.model))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts (and the last one ends)."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        texts = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, none), none, space), texts, none)
        data, text_starts = flat_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        # A written-out space sign, which ends in byte 0x81, joins the spaces after it.
        space, line = data == 0x20, data == 0x0A
        opens = np.zeros(len(data) + 1, bool)
        opens[1:-1] = (space[1:] & ~space[:-1] & (data[:-1] != 0x81)) | line[1:] | line[:-1]
        opens[text_starts] = True
        bounds = np.flatnonzero(opens)
        words = hashed_words(data, text_starts, bounds[:-1], bounds[1:])
        rows, numbers = self.memo(words)
        ids, ends = rows.take(numbers)
        return ids, np.concatenate([[0], ends])[words.firsts]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The texts of rows of ids, as ``encode`` returns them. Bytes that are no UTF-8 give U+FFFD."""
        data, ends = self.model.text.take(ids)
        ends = np.concatenate([[0], ends])[starts]
        data = data.tobytes()
        texts = (data[a:b].decode(errors="replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()))
        return [text[1:] if text.startswith(" ") else text for text in texts]


def with_piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` to ``docs (text)``.

    The digests are of the decimal ids joined by commas, and of the decoded text. A null text
    counts as empty: no ids, an empty decoded text.
    """
    encoders = []

    def digest(texts: pa.Array) -> list[pa.Array]:
        if not encoders:
            encoders.append(PieceEncoder(model_file))
        ids, starts = encoders[0].encode(texts)
        names = np.array([str(k) for k in range(len(encoders[0].model.rank))], object)[ids].tolist()
        bounds = starts.tolist()
        return [pa.array(np.diff(starts)),
                pa.array([hashlib.sha256(",".join(names[a:b]).encode()).hexdigest() for a, b in zip(bounds, bounds[1:])]),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in encoders[0].decode(ids, starts)])]

    return with_text_columns(docs, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_pieces(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Length and digests of every document's pieces; the model is ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return with_piece_digests(docs, model_file).drop("text")
