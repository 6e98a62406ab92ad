"""Language identification with character language models.

One interpolated Kneser-Ney model per language is learned from a bounded sample of labelled
documents. A model's probabilities lie in sorted arrays of n-gram hashes. A text gets the
language whose model needs the fewest bits per character; if even that one needs clearly more
than it did on texts of its language that it had not learned from, the text is rejected.

Contexts reach back to the space before a word, not beyond. A word's cost therefore depends on
the word alone and is computed once for all its occurrences in a batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import is_held_out, sample_ids, with_text_columns
from kestrel.llm.words import distinct_words, find_words, sum_per_text

ORDER = 5
DISCOUNT = 0.75
ALPHABET = 2000   # symbols that share the last bit of probability
SPARED_BITS = 300  # what names, numbers and codes may cost before they count against a text
UNKNOWN = "und"
_MULTIPLIER = 0x9E3779B97F4A7C15
_letters: list[np.ndarray] = []


class CharacterModel(NamedTuple):
    """Per n-gram length: sorted n-gram hashes with log2 probabilities, and sorted contexts with log2 weights."""

    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]


class LanguageModels(NamedTuple):
    """``limits``: bits per character above which a text isn't taken for that language."""

    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray


class Symbols(NamedTuple):
    """N-gram hashes by length (1 first), the longest usable length and the word, per character."""

    grams: list[np.ndarray]
    longest: np.ndarray
    last: np.ndarray
    word: np.ndarray


def _symbols(words: pa.Array) -> Symbols:
    """Letters of words in lower case; whatever is no letter becomes one space, also between words."""
    if not _letters:
        _letters.append(np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000))
    words = pc.utf8_lower(words)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    codes = np.frombuffer((" ".join(words.to_pylist()) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters[0][codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    symbols = np.where(letter, codes, 1)[keep].astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)[keep]
    n, places = len(symbols), np.arange(len(symbols))
    # The last space before each character; the first word follows an imagined one.
    spaces = np.maximum.accumulate(np.where(symbols == 1, places, -1))
    before = np.concatenate([[-1], spaces[:-1]])
    longest = np.minimum(places - before + 1, ORDER)
    grams, factor = [symbols], _MULTIPLIER
    for length in range(2, ORDER + 1):
        earlier = np.ones(n, np.uint64)
        earlier[length - 1:] = symbols[:max(n - length + 1, 0)]
        grams.append(grams[-1] + earlier * np.uint64(factor))
        factor = factor * _MULTIPLIER % 2**64
    return Symbols(grams, longest, symbols, word)


def _fit(symbols: Symbols, repeats: np.ndarray) -> CharacterModel:
    """Learn from characters that occur ``repeats`` times each."""
    model = CharacterModel([], [], [], [])
    for length in range(1, ORDER + 1):
        here = symbols.longest >= length
        keys, at = np.unique(symbols.grams[length - 1][here], return_index=True)
        numbers = np.searchsorted(keys, symbols.grams[length - 1][here])
        # Grams that can't be extended count as often as they occur, others by their distinct extensions.
        ends = symbols.longest[here] == length
        counts = np.bincount(numbers[ends], repeats[here][ends], len(keys))
        longer = here & (symbols.longest > length)
        if longer.any():
            _, which = np.unique(symbols.grams[length][longer], return_index=True)
            counts += np.bincount(np.searchsorted(keys, symbols.grams[length - 1][longer][which]), minlength=len(keys))
        last = symbols.last[here][at]
        contexts, of = np.unique(keys - last, return_inverse=True)
        totals = np.bincount(of, counts)
        weights = DISCOUNT * np.bincount(of) / totals
        lower = 1 / ALPHABET
        if length > 1:
            shorter = symbols.grams[length - 2][here][at]
            lower = 2.0 ** model.costs[-1][np.searchsorted(model.grams[-1], shorter)]
        model.grams.append(keys)
        model.costs.append(np.log2(np.maximum(counts - DISCOUNT, 0) / totals[of] + weights[of] * lower))
        model.contexts.append(contexts)
        model.weights.append(np.log2(weights))
    return model


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _bits(model: CharacterModel, symbols: Symbols) -> np.ndarray:
    """Bits that the model needs for each character."""
    log = np.zeros(len(symbols.last))
    open_ = np.ones(len(symbols.last), bool)
    for length in range(ORDER, 0, -1):
        rows = np.flatnonzero(open_ & (symbols.longest >= length))
        wanted = symbols.grams[length - 1][rows]
        at, found = _look_up(model.grams[length - 1], wanted)
        log[rows[found]] += model.costs[length - 1][at[found]]
        open_[rows[found]] = False
        rows, wanted = rows[~found], wanted[~found]
        at, found = _look_up(model.contexts[length - 1], wanted - symbols.last[rows])
        log[rows[found]] += model.weights[length - 1][at[found]]
    log[open_] -= np.log2(ALPHABET)
    return -log


def learn_languages(examples: DataFrame, per_language: int = 400) -> LanguageModels:
    """Learn from ``examples (doc_id, text, lang)``, at most ``per_language`` documents of each language.

    The sample is the same in every run. Rows
    without text or language are left out. Every fifth document of the sample isn't learned from
    but sets the language's limit for rejection.
    """
    examples = examples.where("lang is not null and text is not null and doc_id is not null")
    rows = examples.join(F.broadcast(sample_ids(examples, "lang", per_language)), ["doc_id", "lang"]).select(
        "lang", "place", "text").toPandas()
    languages, models, limits = [], [], []
    for language, texts in rows.sort_values(["lang", "place", "text"]).groupby("lang"):
        check = texts["place"] % 5 == 0
        words = find_words(pa.array(texts["text"][~check], pa.string()))
        strings, numbers = distinct_words(words)
        symbols = _symbols(strings)
        if not (symbols.last > 1).any():
            continue
        model = _fit(symbols, np.bincount(numbers)[symbols.word].astype(float))
        costs = _text_costs([model], pa.array(texts["text"][check], pa.string()))
        rates = costs[0][:, 0][costs[1] > 0] / costs[1][costs[1] > 0]
        languages.append(language)
        models.append(model)
        limits.append(1.5 * np.quantile(rates, 0.99) if len(rates) else np.inf)
    return LanguageModels(languages, models, np.array(limits))


def _text_costs(models: list[CharacterModel], texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bits per text and model, and characters per text (0 if it has no letter)."""
    words = find_words(texts)
    if not len(words.hashes):
        return np.zeros((len(texts), len(models))), np.zeros(len(texts), np.int64)
    strings, numbers = distinct_words(words)
    symbols = _symbols(strings)
    lengths = np.bincount(symbols.word, minlength=len(strings))
    # The same few n-grams come up again and again, so each is looked up once.
    whole = np.stack(symbols.grams)[symbols.longest - 1, np.arange(len(symbols.last))]
    _, at, gram = np.unique(whole, return_index=True, return_inverse=True)
    once = Symbols([grams[at] for grams in symbols.grams], symbols.longest[at], symbols.last[at], symbols.word[at])
    bits = np.stack([np.bincount(symbols.word, _bits(model, once)[gram], len(strings)) for model in models], axis=1)
    return sum_per_text(bits[numbers], words.firsts), sum_per_text(lengths[numbers], words.firsts)


def with_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted`` added.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter, or nothing was
    learned; such texts are not accepted. The score is the language's posterior probability with
    all languages taken as equally common. Equally good languages: the alphabetically first.
    """

    def predict(texts: pa.Array) -> list[pa.Array]:
        best, score, accepted = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
        if models.languages:
            bits, lengths = _text_costs(models.models, texts)
            least = bits.argmin(axis=1)
            lowest = bits[np.arange(len(texts)), least]
            some = lengths > 0
            best[some] = np.array(models.languages, object)[least[some]]
            score = some / np.exp2(np.maximum(lowest[:, None] - bits, -1000)).sum(axis=1)
            accepted = some & (lowest <= models.limits[least] * lengths + SPARED_BITS)
        return [pa.array(best, pa.string()), pa.array(score), pa.array(accepted)]

    return with_text_columns(docs, predict, "lang_pred string, lang_score double, lang_accepted boolean")


def drop_unknown_language(docs: DataFrame) -> DataFrame:
    """Keep the documents whose language is recognised; columns stay as they are."""
    models = learn_languages(docs.select("doc_id", "text", "lang"))
    # One struct of the other columns, so that none of them clashes and the text is passed on once.
    rows = docs.select(F.struct(*(f"`{name}`" for name in docs.columns if name != "text")).alias("_row"), "text")
    return with_language(rows, models).where("lang_accepted").select(*(
        F.col("text") if name == "text" else F.col("_row")[name].alias(name) for name in docs.columns))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language by models that have not seen a quarter of the documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    models = learn_languages(docs.where(~is_held_out(4, 2)))
    return with_language(docs.select("doc_id", "text"), models).select(
        "doc_id", is_held_out(4, 2).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))
