"""Toxicity scores from the nearest labelled examples.

Texts and examples are TF-IDF vectors over all words of the examples. Words that set toxic examples
apart weigh more. A text's score is the vote of its nearest examples by exact cosine, weighted by
similarity and by how many labelled texts an example stands for. The toxic examples that voted are
returned as evidence.

The examples lie in an inverted index whose postings are cut into blocks. For each word the
largest weight in a block is known, which bounds every similarity in the block from above. A
search goes through the most promising blocks first and then through those that can still hold a
nearer example, so its result is that of comparing with all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.llm.texts import is_held_out, sample_ids, with_text_columns
from kestrel.llm.words import ALPHANUMERIC, Words, find_words, release_memory

NEIGHBOURS = 15
BLOCK = 256           # examples per block of postings
FIRST_BLOCKS = 2      # blocks searched before any is ruled out
CONTRAST = 1.0        # how much a word's weight grows with its contrast between toxic and clean examples; best by cross-validation
DOUBT = 0.5           # weight of the base rate against the votes


class ToxicExamples:
    """An index of labelled examples."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, toxic: np.ndarray, base_rate: float):
        self.ids, self.toxic, self.base_rate = ids, toxic.astype(float), base_rate
        # Labels may be sampled at different rates; each example stands for its share of all labelled texts.
        share = np.bincount(toxic, minlength=2) / max(len(texts), 1)
        self.votes = (np.array([1 - base_rate, base_rate]) / np.maximum(share, 1e-9))[toxic]
        words = find_words(texts, ALPHANUMERIC, lower=True)
        rows, terms, counts = _counts(words, len(texts))
        self.terms, numbers = np.unique(terms, return_inverse=True)
        n_toxic, n_clean = self.toxic.sum(), len(texts) - self.toxic.sum()
        in_toxic = np.bincount(numbers, self.toxic[rows], len(self.terms))
        in_clean = np.bincount(numbers, minlength=len(self.terms)) - in_toxic
        ratio = np.log((in_toxic + 0.5) / (n_toxic + 1)) - np.log((in_clean + 0.5) / (n_clean + 1))
        error = np.sqrt(1 / (in_toxic + 0.5) + 1 / (in_clean + 0.5))
        present = np.bincount(numbers, self.votes[rows], len(self.terms))
        self.rarity = (np.log((1 + len(texts)) / (1 + present)) + 1) * (1 + CONTRAST * np.maximum(ratio - error, 0) ** 2)
        rows, terms, weights = self._vectors(rows, terms, counts, len(texts))
        self.n_blocks = -(-len(texts) // BLOCK)
        order = np.lexsort((rows, terms))
        # Short numbers, because every task gets a copy of the index.
        self.rows, terms, self.weights = rows[order].astype(np.int32), terms[order], weights[order].astype(np.float32)
        block = terms * self.n_blocks + self.rows // BLOCK
        self.starts = np.searchsorted(block, np.arange(len(self.terms) * self.n_blocks + 1)).astype(np.int32)
        self.largest = np.zeros(len(self.terms) * self.n_blocks, np.float32)
        np.maximum.at(self.largest, block, self.weights)
        self.largest = self.largest.reshape(len(self.terms), self.n_blocks)

    def _vectors(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, n: int):
        """Entries of unit vectors over the known words: text, word, weight."""
        if not len(self.terms):
            return rows[:0], rows[:0], np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        rows, at = rows[known], at[known]
        weights = (1 + np.log(counts[known])) * self.rarity[at]
        return rows, at, weights / np.sqrt(np.bincount(rows, weights**2, n))[rows]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Chance of each text to be toxic, and the ids of the examples that speak for it."""
        words = find_words(texts, ALPHANUMERIC, lower=True)
        rows, terms, weights = self._vectors(*_counts(words, len(texts), self.terms), len(texts))
        scores, evidence = np.full(len(texts), self.base_rate), [[] for _ in range(len(texts))]
        cuts = np.flatnonzero(np.diff(rows, prepend=-1)).tolist() + [len(rows)]
        for first, last in zip(cuts, cuts[1:]):
            nearest, similar = self.nearest(terms[first:last], weights[first:last])
            toxic, votes = self.toxic[nearest], similar * self.votes[nearest]
            text = rows[first]
            scores[text] = (votes @ toxic + DOUBT * self.base_rate) / (votes.sum() + DOUBT)
            evidence[text] = self.ids[nearest[toxic > 0]].tolist()
        return scores, evidence

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their cosines, ties to the earlier example."""
        bounds = weights @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        found, similar = self._similar(terms, weights, order[:FIRST_BLOCKS])
        least = np.partition(similar, -k)[-k] if len(similar) >= k else 0.0
        others = order[FIRST_BLOCKS:]
        more, more_similar = self._similar(terms, weights, others[bounds[others] >= least - 1e-9])
        found, similar = np.append(found, more), np.append(similar, more_similar)
        best = np.lexsort((found, -similar))[:k]
        return found[best], similar[best]

    def _similar(self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples of ``blocks`` that share a word, and their cosines."""
        lists = (terms[:, None] * self.n_blocks + blocks).ravel()
        lengths = self.starts[lists + 1] - self.starts[lists]
        places = np.repeat(self.starts[lists] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        each = np.repeat(np.repeat(weights, len(blocks)), lengths)
        sums = np.bincount(self.rows[places], each * self.weights[places], len(self.ids))
        hits = np.flatnonzero(sums)
        return hits, sums[hits]


def _counts(words: Words, n: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each word occurs in each text, by text; with ``known`` only those words."""
    texts = np.repeat(np.arange(n), np.diff(words.firsts))
    hashes = words.hashes
    if known is not None:
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        texts, hashes = texts[hit], hashes[hit]
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])])[:len(texts)])
    return texts[first], hashes[first], np.diff(np.append(first, len(texts)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> ToxicExamples:
    """Index texts of ``docs (doc_id, text)`` as examples of ``labels (doc_id, toxic)``, at most ``per_label`` of each label.

    Ids are sampled first, the same in every run, so only the texts of examples move. The base rate is
    that of all labels. Labels other than 0 and 1 are left out, and so are examples without text.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    base_rate = labels.agg(F.avg("toxic")).first()[0]
    # The sample has a bounded size.
    rows = docs.where("text is not null").select("doc_id", "text").join(
        F.broadcast(stored(sample_ids(labels, "toxic", per_label), "toxicity")), "doc_id").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("long").alias("toxic"), "text").toArrow()
    rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "toxic", "text")])
    examples = ToxicExamples(rows["doc_id"].to_numpy(), rows["text"].combine_chunks(), rows["toxic"].to_numpy(), base_rate or 0.0)
    del rows
    release_memory()
    return examples


def with_toxicity(docs: DataFrame, examples: ToxicExamples) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_examples``, the ids of toxic examples nearest to ``text``.

    A text without any word of the examples, a null or empty one too, gets the base rate.
    """

    def score(texts: pa.Array) -> list[pa.Array]:
        scores, evidence = examples.score(texts)
        return [pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))]

    return with_text_columns(docs, score, "toxicity double, toxic_examples array<long>")


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity by examples from three quarters of the labelled documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic")
    examples = learn_toxicity(docs, labels.where(~is_held_out(4, 2)))
    return with_toxicity(docs, examples).select(
        "doc_id", is_held_out(4, 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_examples")
