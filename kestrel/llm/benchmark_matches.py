"""Benchmark passages inside training documents, found with a positional inverted index.

1. Documents are split into words once and stored as arrays of word hashes.
2. The index lists where each word of the benchmark that is worth searching for stands. These are
   the two rarest of every window: by counts over all documents, so common words are never listed
   unless a window has nothing else.
3. A window's two lists are moved by the words' places in it and intersected. Where they meet, or
   nearly meet, the whole window is compared with the stored words of the document.

All of it is done by SQL functions. Nothing is sent to the driver, and no table is assumed small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 3) -> DataFrame:
    """What each of ``docs (doc_id, text)`` shares with ``items (item_id, text)``.

    Words are letters and digits, A-Z in lower case. Every ``window`` consecutive words of an item
    form a window; an item with fewer is one window, and one without words is nothing. A window
    occurs where its words stand one after another. It is nearby where its rarest word has each
    other one within ``slack`` words of its place.

    Returns for each row of ``docs``: ``doc_id, n_words``, ``n_hit`` (words inside occurring
    windows), ``items`` (sorted ids, as text, of items with such windows), ``matches`` (start, length
    and item of each) and ``nearby_items`` (those with nearby windows; contains ``items``).

    A null text has no words. Repeated rows are kept, each on its own, as are rows without ``doc_id``.
    An item without id counts towards ``n_hit`` but isn't listed. Other columns are ignored.
    """
    texts = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _hashes(_words("text")).alias("words")),
                   "benchmark-matches")
    phrases = items.select(F.col("item_id").cast("string").alias("item_id"), _hashes(_words("text")).alias("phrase")).where(
        "size(phrase) > 0").distinct().withColumn("item", F.xxhash64("item_id", "phrase"))
    rarest = stored(_rarest(phrases, texts, window), "benchmark-matches")

    index = texts.select("row", F.posexplode("words").alias("pos", "word")).join(rarest.select("word").distinct(), "word", "left_semi")
    # Where an item would begin if this were its word. The second word may be a little off.
    entries = index.join(rarest, "word").select(
        "row", "item", "pair", "part", (F.col("pos") - F.col("place")).alias("start"))
    width = 2 * slack + 1
    bucket = F.floor(F.col("start") / width)
    near = F.array_distinct(F.array(bucket, F.floor((F.col("start") - slack) / width), F.floor((F.col("start") + slack) / width)))
    entries = entries.withColumn("bucket", F.explode(F.when(F.col("part") == 1, F.array(bucket)).otherwise(near)))
    met = entries.groupBy("row", "item", "pair", "bucket").agg(
        F.bit_or("part").alias("parts"), F.collect_set(F.when(F.col("part") % 2 == 1, F.col("start"))).alias("starts")).where("parts = 3")
    places = met.select("row", "item", F.explode("starts").alias("start")).distinct()
    places = places.join(phrases, "item").groupBy("row").agg(F.collect_list(F.struct("start", "item_id", "phrase")).alias("places"))

    found = texts.join(places, "row").select("row", F.array_sort(_occurrences(window, slack)).alias("found"))
    # Repeats are neighbours now. An item that repeats words may bring a window from several places.
    found = found.select("row", F.filter("found", lambda one, k: (k == 0) | ~one.eqNullSafe(F.get("found", k - 1))).alias("found"))
    found = found.select(
        "row", F.filter("found", lambda one: one["exact"]).alias("exact"),
        F.array_sort(F.array_distinct(F.array_compact(F.transform("found", lambda one: one["item_id"])))).alias("nearby_items"))
    found = found.select("row", "nearby_items", _covered("exact").alias("n_hit"), F.transform(
        "exact", lambda one: F.struct(one["start"].alias("start"), one["length"].alias("length"), one["item_id"].alias("item_id"))).alias("matches"))
    none = F.array().cast("array<string>")
    sizes = texts.select("row", "doc_id", F.size("words").cast("long").alias("n_words"))
    return sizes.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.array_compact("matches.item_id"))), none).alias("items"),
        F.coalesce("matches", F.array().cast("array<struct<start: int, length: int, item_id: string>>")).alias("matches"),
        F.coalesce("nearby_items", none).alias("nearby_items"))


def _words(text: str) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _windows(phrase: Column, window: int) -> Column:
    """Where the windows of a phrase begin."""
    return F.sequence(F.lit(0), F.greatest(F.size(phrase) - window, F.lit(0)))


def _rarest(phrases: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """``item, pair, part, word, place``: the words to look up, two for every window.

    ``part`` is 1 for the rarest word, 2 for the next and 3 for the only word of a window. Windows that
    have the same two words at the same places share a ``pair``.
    """
    words = phrases.select("item", F.posexplode("phrase").alias("place", "word"))
    counts = texts.select(F.explode("words").alias("word")).join(words.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    ranked = words.join(counts, "word", "left").groupBy("item").agg(F.array_sort(F.collect_list(
        F.struct("place", F.coalesce("count", F.lit(0)).alias("count"), "word"))).alias("words"))
    parts = ranked.select("item", F.explode(F.transform(_windows(F.col("words"), window), lambda at: F.slice(F.array_sort(F.transform(
        F.slice("words", at + 1, window), lambda one: F.struct(one["count"], one["place"], one["word"]))), 1, 2))).alias("two")).distinct()
    part = F.when(F.size("two") == 1, 3).otherwise(F.col("part") + 1)
    return parts.select("item", "two", F.xxhash64("two").alias("pair"), F.posexplode("two").alias("part", "one")).select(
        "item", "pair", part.alias("part"), F.col("one")["word"].alias("word"), F.col("one")["place"].alias("place"))


def _occurrences(window: int, slack: int) -> Column:
    """All windows that stand in ``words`` at the ``places`` to look at: ``start, length, item_id, exact``."""

    def at(place: Column) -> Column:
        phrase, start = place["phrase"], place["start"]
        length = F.least(F.size(phrase), F.lit(window))

        def look(k: Column) -> Column:
            wanted, first = F.slice(phrase, k + 1, window), start + k
            exact = (first >= 0) & (F.slice("words", F.greatest(first, F.lit(0)) + 1, length) == wanted)
            around = F.transform(wanted, lambda word, i: F.array_contains(F.slice(
                "words", F.greatest(first + i - slack, F.lit(0)) + 1, F.greatest(F.least(first + i, F.lit(slack)) + slack + 1, F.lit(0))), word))
            return F.struct(first.alias("start"), length.alias("length"), place["item_id"].alias("item_id"), exact.alias("exact"),
                            (exact | F.forall(around, lambda there: there)).alias("near"))

        return F.filter(F.transform(_windows(phrase, window), look), lambda one: one["near"])

    return F.flatten(F.transform("places", at))


def _covered(stretches: str) -> Column:
    """How many words lie in any of the stretches, which are in order of their starts."""
    return F.aggregate(
        stretches, F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda state, one: F.struct(
            (state["words"] + F.greatest(one["start"] + one["length"] - F.greatest(one["start"], state["end"]), F.lit(0))).alias("words"),
            F.greatest(one["start"] + one["length"], state["end"]).alias("end")),
        lambda state: state["words"])


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of ``benchmark``, how many words of them, and of how many items."""
    docs, items = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_matches(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("nearby_items").cast("long").alias("n_nearby_items"))
