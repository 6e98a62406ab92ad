"""Document quality by weak supervision: simple rules vote, and a model of the rules decides.

Each rule looks at one signal of a text and votes good (1), bad (-1) or abstains (0).
Expectation-maximisation over all documents estimates how often each rule is right and how
common good documents are, without any labels. A document's verdict is its posterior chance of
being good. So no single rule can throw a document out, and a rule that mostly disagrees with
the others counts for little.

All work on texts is done by SQL functions. The model is fitted on the counts of vote patterns,
of which there are at most three to the power of the number of rules, however many documents.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import stored

SPACE = r"\x20\x09-\x0D"

# Signal (or two to divide), bounds of good values, bounds of values that are not bad. Between them a rule abstains.
RULES = {
    "length": ("n_words", (80, math.inf), (50, math.inf)),
    "word_length": (("word_chars", "n_words"), (3, 9), (2, 14)),
    "symbols": (("n_symbols", "word_chars"), (0, 0.005), (0, 0.03)),
    "repeated_lines": (("n_dup_lines", "n_lines"), (0, 0.1), (0, 0.3)),
    "repeated_phrases": (("n_repeat_words", "n_words"), (0, 0.15), (0, 0.4)),
    "capitals": (("n_capitals", "word_chars"), (0, 0.1), (0, 0.4)),
    "marks": (("n_marks", "word_chars"), (0, 0.06), (0, 0.1)),
}


class RuleModel(NamedTuple):
    """How common good documents are, and how each rule votes on good and on bad ones.

    ``votes[rule][vote]`` holds the chances of that vote on a good and on a bad document.
    """

    good: float
    votes: dict[str, dict[int, tuple[float, float]]]


def with_signals(docs: DataFrame) -> DataFrame:
    """Add what the rules look at: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and more.

    A null text counts as one without words. ``n_repeat_words`` are words inside a three-word
    window that occurs twice or more in the text, its first occurrence included. ``docs`` keeps
    its columns; one that has the name of a signal is replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def count(others: str) -> Column:
        return F.length(F.regexp_replace(text, f"[{others}]+", ""))

    docs = docs.withColumns({
        "_words": F.array_remove(F.split(text, f"[{SPACE}]+"), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")),
        "n_symbols": count("^#*$%&|<>").cast("long"),
        "n_capitals": count("^A-Z"),
        "n_marks": count(rf"\p{{L}}\p{{M}}{SPACE}"),
    })
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
    })
    docs = docs.withColumn("_keys", F.transform(
        F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 2, F.lit(0))),
        lambda first, at: F.xxhash64(first, F.get("_hashes", at + 1), F.get("_hashes", at + 2))))
    # Equal windows become neighbours once sorted; then the places of repeated ones are put in order.
    repeats = F.size(F.array_distinct("_keys")) < F.size("_keys")
    docs = docs.withColumn("_windows", F.when(repeats, F.sort_array(F.transform(
        "_keys", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))).otherwise(F.array()))

    def same(window: Column, at: Column) -> Column:
        return F.coalesce(window["window"] == F.get("_windows", at)["window"], F.lit(False))

    repeated = F.sort_array(F.transform(
        F.filter("_windows", lambda window, at: same(window, at + 1) | same(window, at - 1)), lambda window: window["at"]))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda state, at: F.struct((state["words"] + at + 3 - F.greatest(at, state["end"])).alias("words"), (at + 3).alias("end")),
        lambda state: state["words"])
    return docs.withColumn("n_repeat_words", covered.cast("long")).drop("_words", "_lines", "_hashes", "_keys", "_windows")


def vote(rule: str) -> Column:
    """A rule's vote on a row with signals. A signal that can't be computed gives no vote."""
    signal, good, fair = RULES[rule]
    value = F.try_divide(*signal) if isinstance(signal, tuple) else F.col(signal)
    return (F.when(value.between(*good), 1).when(value.isNotNull() & ~value.between(*fair), -1).otherwise(0))


def fit_rules(signals: DataFrame, rounds: int = 100) -> RuleModel:
    """Estimate how the rules vote on good and on bad documents from how they agree over all rows.

    Rows that fail the base checks are settled already and left out. Starts from the belief that
    documents with a bad vote are mostly bad. A bad vote never becomes evidence for a good
    document, nor a good vote for a bad one. Without rows all votes count for nothing and every
    document is likely good.
    """
    names = list(RULES)
    patterns = [(row[:-2], row[-1]) for row in signals.select(
        *(vote(rule).alias(rule) for rule in names), base_failed().alias("failed")).groupBy(
        *names, "failed").count().collect() if not row["failed"]]
    chances = [0.1 if -1 in pattern else 0.95 for pattern, _ in patterns]
    model = RuleModel(0.9, {})
    for _ in range(rounds if patterns else 0):
        good = sum(n * p for (_, n), p in zip(patterns, chances)) + 1
        bad = sum(n * (1 - p) for (_, n), p in zip(patterns, chances)) + 1
        votes = {}
        for k, rule in enumerate(names):
            votes[rule] = {}
            for cast in (-1, 0, 1):
                on_good = sum(n * p for (pattern, n), p in zip(patterns, chances) if pattern[k] == cast)
                on_bad = sum(n * (1 - p) for (pattern, n), p in zip(patterns, chances) if pattern[k] == cast)
                on_good, on_bad = (on_good + 0.1) / (good + 0.3), (on_bad + 0.1) / (bad + 0.3)
                if (on_good - on_bad) * cast < 0:
                    on_good = on_bad = (on_good + on_bad) / 2
                votes[rule][cast] = (on_good, on_bad)
        model = RuleModel(good / (good + bad), votes)
        chances = [1 / (1 + math.exp(-_prior(model) - sum(
            _evidence(model, rule, cast) for rule, cast in zip(names, pattern)))) for pattern, _ in patterns]
    return model


def _prior(model: RuleModel) -> float:
    return math.log(model.good / (1 - model.good))


def _evidence(model: RuleModel, rule: str, cast: int) -> float:
    """How much a vote raises the log odds of a good document; abstaining counts for nothing."""
    on_good, on_bad = model.votes[rule][cast]
    return math.log(on_good / on_bad) if cast else 0.0


def base_failed() -> Column:
    """Whether a row with signals is too short, or more than half repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def with_verdict(signals: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``base_failed``, the posterior ``quality`` (0 to 1) and ``kept``."""
    odds = F.lit(_prior(model))
    for rule in model.votes:
        odds += F.when(vote(rule) == 1, _evidence(model, rule, 1)).when(
            vote(rule) == -1, _evidence(model, rule, -1)).otherwise(0.0)
    return (signals.withColumn("base_failed", base_failed())
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Keep the documents that the rules find good; columns stay as they are.

    A document with a null or empty text goes.
    """
    # Stored, because the signals are read twice and cost more than reading the documents again.
    signals = stored(with_signals(docs.select(F.struct("*").alias("_row"), "text")).drop("text"), "quality")
    return with_verdict(signals, fit_rules(signals)).where("kept").select("_row.*")


def rated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's signals and the verdict of the rules on it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    signals = stored(with_signals(docs).drop("text"), "quality")
    return with_verdict(signals, fit_rules(signals)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
