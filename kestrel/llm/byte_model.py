"""Score texts with a context-tree model of bytes, beside a plain word model.

The byte model predicts each bit of each byte from the bytes before it. Every context length has
its own estimate (Krichevsky-Trofimov), and context-tree weighting mixes them: a context's weight
is how well it would have predicted the training bytes compared with the longer contexts below
it. All training texts are counted and every context of up to ``DEPTH`` bytes is kept, also
across words, so the model grows with the corpus. It is a table, one row per *gram*: a byte with
the ``DEPTH`` bytes before it.

1. Tasks count the grams of their texts.
2. All grams whose nearest ``SHARED`` context bytes agree come to one task, which mixes the longer
   contexts. The shorter ones, at most 2^16 grams, are mixed on the driver.
3. A text's score is the sum over its grams. The most frequent grams are looked up where the text
   is; the others are joined. The word model's counts are found in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.llm.texts import is_held_out, limit_batches, with_text_columns
from kestrel.llm.words import Words, find_words, mix, release_memory, slices, sum_per_text

# Columns that scoring adds.
ADDED = ("n_tokens", "n_known", "train_tokens", "base_score", "score")

DEPTH = 6                    # longest context, in bytes
SHARED = 2                   # context bytes that bring grams to one task
FREQUENT_WORDS = 1 << 17     # looked up without a join
FREQUENT_GRAMS = 1 << 20
COUNTED_AT_ONCE = 1 << 23    # grams that a task sorts at a time
ADDED_AT_ONCE = 1 << 20      # counts that a task adds up at a time
PART_BITS = 12               # items are dealt into 2^PART_BITS parts by hash
END = 0x0A                   # byte that ends a text and stands before it; words hold no line break
END_HASH = int(mix(np.array([END], np.uint64)).view(np.int64)[0])


def text_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The grams of every text, and where each text's grams start (and the last one's end).

    A text is its words with a space after each, then ``END``. A gram's lowest byte is the one to
    predict; the one before it is the highest, so that sorted grams of equal contexts adjoin.
    """
    lengths = words.ends - words.starts
    texts = len(words.firsts) - 1
    text = np.repeat(np.arange(texts), np.diff(words.firsts))
    ends = np.cumsum(lengths + 1)
    # Every text has DEPTH bytes before it and one after it.
    starts = ends - lengths - 1 + text * (DEPTH + 1) + DEPTH
    stream = np.full((int(ends[-1]) if len(ends) else 0) + texts * (DEPTH + 1), 0x20, np.uint8)
    places = np.arange(int(lengths.sum())) + np.repeat(words.starts - np.cumsum(lengths) + lengths, lengths)
    stream[places + np.repeat(starts - words.starts, lengths)] = words.data[places]
    bounds = np.concatenate([[0], ends])[words.firsts] + np.arange(texts + 1) * (DEPTH + 1)
    inside = np.ones(len(stream), bool)
    for place in range(DEPTH):
        stream[bounds[:-1] + place] = END
        inside[bounds[:-1] + place] = False
    stream[bounds[1:] - 1] = END
    # Eight bytes read as one number, from each byte on, hold the context of the byte DEPTH places later.
    padded = np.concatenate([stream, np.zeros(8, np.uint8)])
    grams = np.ndarray(max(len(stream) - DEPTH, 0), "<i8", padded, 0, (1,)) & ((1 << 8 * DEPTH) - 1)
    grams <<= 8
    grams |= stream[DEPTH:]
    return grams[inside[DEPTH:]], bounds - np.arange(texts + 1) * DEPTH


def count_words_and_grams(docs: DataFrame, learned: Column) -> DataFrame:
    """Return ``gram, word, n``: how often each gram and each word (by hash) occurs in ``learned`` rows of ``docs (text)``.

    What only other rows hold has ``n`` = 0. Tasks exchange their counts in blocks, one for each part of
    the items, and the blocks of one part are added up together.
    """
    limit_batches(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = {"gram": [], "word": [], "other gram": []}, 0
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                known = batch.column("learned").slice(done, len(texts)).to_numpy(zero_copy_only=False)
                done += len(texts)
                words = find_words(texts, lower=True)
                grams, bounds = text_grams(words)
                in_known = np.repeat(known, np.diff(bounds))
                waiting["gram"].append(grams[in_known])
                waiting["other gram"].append(grams[~in_known])
                waiting["word"].append(words.hashes.view(np.int64)[np.repeat(known, np.diff(words.firsts))])
                waiting["word"].append(np.full(int(known.sum()), END_HASH))
                held += len(grams)
                if held >= COUNTED_AT_ONCE:
                    yield from summed(waiting)
                    held = 0
        yield from summed(waiting)
        release_memory()

    def summed(waiting: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for name, values in waiting.items():
            found, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *values]), return_counts=True)
            values.clear()
            part = (mix(found.view(np.uint64)) >> np.uint64(64 - PART_BITS)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            sizes = np.bincount(part, minlength=1 << PART_BITS)
            filled = np.flatnonzero(sizes)
            offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes[filled]) * 8]).astype(np.int32))
            blocks = [pa.Array.from_buffers(pa.binary(), len(filled), [None, offsets, pa.py_buffer(column[order].astype(np.int64))])
                      for column in (found, counts * (name != "other gram"))]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(filled), name == "word")), pa.array(filled.astype(np.int32)), *blocks],
                ["is_word", "part", "items", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, held, last = [], 0, (None, None)
        for batch in batches:
            for is_word, part, *block in zip(*(column.to_pylist() for column in batch.columns)):
                if blocks and (is_word != last[0] or part != last[1] and held >= ADDED_AT_ONCE):
                    yield added(last[0], blocks)
                    blocks, held = [], 0
                blocks.append(block)
                held, last = held + len(block[0]) // 8, (is_word, part)
        if blocks:
            yield added(last[0], blocks)
        release_memory()

    def added(is_word: bool, blocks: list[list[bytes]]) -> pa.RecordBatch:
        items, counts = (np.frombuffer(b"".join(column), np.int64) for column in zip(*blocks))
        order = np.argsort(items)
        items = items[order]
        firsts = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
        found, none = pa.array(items[firsts]), pa.nulls(len(firsts), pa.int64())
        return pa.RecordBatch.from_arrays(
            [*((none, found) if is_word else (found, none)), pa.array(np.add.reduceat(counts[order], firsts))], ["gram", "word", "n"])

    blocks = docs.select("text", F.coalesce(learned, F.lit(False)).alias("learned")).mapInArrow(
        count, "is_word boolean, part int, items binary, counts binary")
    return blocks.repartition("is_word", "part").sortWithinPartitions("is_word", "part").mapInArrow(
        add_up, "gram long, word long, n long")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument above 8."""
    shift = np.zeros_like(x)
    for _ in range(8):
        small = x < 8
        shift = shift + np.where(small, np.log(x), 0)
        x = np.where(small, x + 1, x)
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


_SMALL = np.arange(1 << 12, dtype=np.float64)
_SMALL_LOGS = {offset: _log_gamma(_SMALL + offset) for offset in (0.5, 1.0)}


def _log_gamma_of_counts(counts: np.ndarray, offset: float) -> np.ndarray:
    """Log gamma of ``counts + offset``; most counts are small and were computed before."""
    logs = _SMALL_LOGS[offset][np.minimum(counts, len(_SMALL) - 1).astype(np.int64)]
    large = counts >= len(_SMALL)
    logs[large] = _log_gamma(counts[large] + offset)
    return logs


def _code_length(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of so many zeros and ones by the Krichevsky-Trofimov estimate."""
    return (_log_gamma_of_counts(zeros, 0.5) + _log_gamma_of_counts(ones, 0.5)
            - _log_gamma_of_counts(zeros + ones, 1.0) - np.log(np.pi))


def mix_contexts(grams: np.ndarray, counts: np.ndarray, depths: range, longest: int,
                 below: np.ndarray | None = None, longer: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Mix the estimates of all context lengths in ``depths`` for each bit of each gram's last byte.

    ``grams`` are distinct, have ``longest`` context bytes, and hold every gram of their contexts.
    ``longer`` (gram, bit) is what contexts longer than ``depths`` make of a bit, NaN where they never
    occurred, and ``below`` (gram, bit) their log probability of the training bits, each given once
    per node. Returns the mixed chance of each bit, NaN where nothing is known, and the log
    probability of the training bits at the shortest context, again once per node.
    """
    byte = grams & 255
    chances, logs = np.full((len(grams), 8), np.nan), np.zeros((len(grams), 8))
    if not len(grams):
        return chances, logs
    orders = []
    for depth in depths:
        leaves, leaf = np.unique(grams >> 8 * (longest - depth + 1) << 8 | byte, return_inverse=True)
        orders.append((leaves, leaf))
    for bit in range(8):
        one = (byte >> (7 - bit) & 1).astype(bool)
        chance = np.full(len(grams), np.nan) if longer is None else longer[:, bit]
        split = None if below is None else below[:, bit]
        for leaves, leaf in reversed(orders):
            # Sorted leaves with the same context and the same first bits adjoin: they are a node.
            prefix = leaves >> (8 - bit)
            starts = np.concatenate([[True], prefix[1:] != prefix[:-1]])
            node = (np.cumsum(starts) - 1)[leaf]
            nodes = int(starts.sum())
            ones = np.bincount(node, counts * one, nodes)
            zeros = np.bincount(node, counts * ~one, nodes)
            alone = _code_length(zeros, ones)
            if split is None:
                mixed, weight = alone, np.ones(nodes)
            else:
                mixed = np.logaddexp(alone, np.bincount(node, split, nodes)) - np.log(2)
                weight = np.exp(alone - np.log(2) - mixed)
            seen = zeros + ones
            own = np.where(one, (ones + 0.5)[node], (zeros + 0.5)[node]) / (seen + 1)[node]
            share = weight[node]
            chance = np.where(np.isnan(chance), own, share * own + (1 - share) * chance)
            chance[seen[node] == 0] = np.nan
            # The next shorter context adds up one figure per node, so only a node's first gram carries it.
            first = np.full(nodes, len(grams))
            np.minimum.at(first, node, np.arange(len(grams)))
            split = np.zeros(len(grams))
            split[first] = mixed
        chances[:, bit], logs[:, bit] = chance, split
    return chances, logs


def gram_scores(counted: DataFrame) -> DataFrame:
    """Return ``gram, n, score`` for ``counted (gram, n)``: the log10 probability of each gram's last byte.

    Grams of one pair of nearest context bytes are mixed by one task. In English text the
    commonest pair has about a thirtieth of the distinct grams; repeats are already added up.
    """
    pair = F.shiftright("gram", 8 * (DEPTH + 1 - SHARED))

    def mixed(grams: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        chances, logs = mix_contexts(grams, counts, range(SHARED, DEPTH + 1), DEPTH)
        ends, end = np.unique(_shortened(grams), return_inverse=True)
        sums = np.stack([np.bincount(end, column, len(ends)) for column in (counts, *logs.T)], axis=1)
        yield pa.RecordBatch.from_arrays([
            pa.array(grams), pa.array(counts), pa.array([row.tobytes() for row in chances.astype(np.float32)], pa.binary()),
            pa.nulls(len(grams), pa.list_(pa.float64()))], ["gram", "n", "chances", "sums"])
        yield pa.RecordBatch.from_arrays([
            pa.array(ends), pa.nulls(len(ends), pa.int64()), pa.nulls(len(ends), pa.binary()),
            pa.array(list(sums), pa.list_(pa.float64()))], ["gram", "n", "chances", "sums"])

    def mix_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            grams = np.concatenate([grams, batch.column("gram").to_numpy()])
            counts = np.concatenate([counts, batch.column("n").to_numpy()])
            shared = grams >> 8 * (DEPTH + 1 - SHARED)
            # The last pair of bytes may go on in the next batch.
            whole = int(np.searchsorted(shared, shared[-1])) if len(shared) else 0
            if whole >= 1 << 17:
                yield from mixed(grams[:whole], counts[:whole])
                grams, counts = grams[whole:], counts[whole:]
        yield from mixed(grams, counts)
        release_memory()

    longer = stored(counted.select("gram", "n").repartition(pair).sortWithinPartitions("gram").mapInArrow(
        mix_sorted, "gram long, n long, chances binary, sums array<double>"), "byte-model")
    short = longer.where("sums is not null").groupBy("gram").agg(
        *(F.sum(F.col("sums")[k]).alias(str(k)) for k in range(9))).toArrow().sort_by("gram")
    grams = short["gram"].to_numpy()
    counts, *below = (short[str(k)].to_numpy() for k in range(9))
    below = np.stack(below, axis=1)
    # The mix is linear in what the longer contexts say, so three cases give it for all.
    zero, one, unknown = (mix_contexts(grams, counts, range(SHARED), SHARED - 1, below, np.full(below.shape, case))[0]
                          for case in (0.0, 1.0, np.nan))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.searchsorted(grams, _shortened(batch.column("gram").to_numpy()))
            chances = np.frombuffer(b"".join(batch.column("chances").to_pylist()), np.float32).reshape(-1, 8).astype(float)
            chances = np.where(np.isnan(chances), unknown[at], zero[at] + (one - zero)[at] * chances)
            scores = np.log10(np.where(np.isnan(chances), 0.5, chances)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("gram"), batch.column("n"), pa.array(scores)], ["gram", "n", "score"])

    return longer.where("sums is null").select("gram", "n", "chances").mapInArrow(score, "gram long, n long, score double")


def _shortened(grams: np.ndarray) -> np.ndarray:
    """The grams with only the context bytes that are mixed on the driver."""
    return grams >> 8 * (DEPTH + 2 - SHARED) << 8 | grams & 255


class FrequentItems:
    """Finds the values of ``items``, which come most frequent first.

    Each item has a place in a table by its hash. The most frequent one of a place is found in one
    step, the others by a search.
    """

    def __init__(self, items: np.ndarray, values: np.ndarray):
        self.items, self.values, self.table = items, values, None

    def _fill(self) -> None:
        """Done by the task that looks things up, so that the table is not sent to it."""
        self.bits = max((len(self.items) - 1).bit_length(), 1)
        # Places without an item of their own hold the first one, which is then not asked for there.
        self.table = np.empty((1 << self.bits, 2), np.int64)
        self.table[:] = self.items[0], self.values[:1].view(np.int64)[0]
        places = self._places(self.items)[::-1]
        self.table[places, 0], self.table[places, 1] = self.items[::-1], self.values.view(np.int64)[::-1]
        order = np.argsort(self.items)
        self.items, self.values = self.items[order], self.values[order]

    def _places(self, items: np.ndarray) -> np.ndarray:
        return (items.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def look_up(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``wanted`` (0 where missing), and which are there."""
        if not len(self.items):
            return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
        if self.table is None:
            self._fill()
        rows = self.table.take(self._places(wanted), axis=0)
        known = rows[:, 0] == wanted
        found = np.where(known, rows.view(np.float64)[:, 1], 0)
        others = np.flatnonzero(~known)
        others = others[np.argsort(wanted[others])]     # neighbours in memory are then looked up one after another
        asked = wanted[others]
        at = np.minimum(np.searchsorted(self.items, asked), len(self.items) - 1)
        there = self.items[at] == asked
        known[others] = there
        found[others] = np.where(there, self.values[at], 0)
        return found, known


def _most_frequent(items: DataFrame, item: str, value: str, most: int) -> FrequentItems:
    """The ``most`` items of largest ``n`` and their values."""
    top = items.orderBy(F.desc("n"), item).limit(most).select(item, value).toArrow()
    return FrequentItems(top[item].to_numpy(), top[value].to_numpy())


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Score ``docs (text)`` by models of those rows for which ``learned`` is true.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those that occur in learned texts),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts) and ``score`` (by the
    byte model, of the words with one space after each, and the end). Other columns stay, except
    those with the name of an added one; ``text`` goes. A null or empty text is just its end. Without
    anything learned all counts are 0 and every bit has a chance of one half.
    """
    counted = stored(count_words_and_grams(docs, learned), "byte-model")
    words = counted.where("word is not null").select("word", "n", F.log10(F.col("n") + 0.1).alias("score"))
    tokens, distinct, ends = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == END_HASH, F.col("n"))), F.lit(0))).first()
    grams = stored(gram_scores(counted.where("gram is not null")), "byte-model")
    frequent_words = _most_frequent(words, "word", "score", FREQUENT_WORDS)
    frequent_grams = _most_frequent(grams, "gram", "score", FREQUENT_GRAMS)

    def score(texts: pa.Array) -> list[pa.Array]:
        found = find_words(texts, lower=True)
        columns = [pa.array(np.diff(found.firsts) + 1)]
        for wanted, firsts, frequent in ((found.hashes.view(np.int64), found.firsts, frequent_words),
                                         (*text_grams(found), frequent_grams)):
            logs, known = frequent.look_up(wanted)
            rare = np.concatenate([[0], np.cumsum(~known)])[firsts].astype(np.int32)
            columns += [pa.array(sum_per_text(known, firsts)), pa.array(sum_per_text(logs, firsts)),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(wanted[~known]))]
        return columns

    # In a struct, the caller's columns can't clash with those of the steps.
    kept = [name for name in docs.columns if name != "text" and name not in ADDED]
    rows = docs.select("text", *([F.struct(*kept).alias("kept")] if kept else []))
    rows = stored(with_text_columns(
        rows, score, "n_tokens long, n_words long, word_logs double, rare_words array<long>, "
        "n_grams long, gram_logs double, rare_grams array<long>")
        .drop("text", "n_grams").withColumn("row", F.monotonically_increasing_id()), "byte-model")
    rare = rows.select("row", F.lit(True).alias("is_word"), F.explode("rare_words").alias("item")).unionByName(
        rows.select("row", F.lit(False).alias("is_word"), F.explode("rare_grams").alias("item")))
    scores = words.select(F.lit(True).alias("is_word"), F.col("word").alias("item"), "score").unionByName(
        grams.select(F.lit(False).alias("is_word"), F.col("gram").alias("item"), "score"))
    rare = rare.join(scores, ["is_word", "item"], "left").groupBy("row").agg(
        F.count_if(F.col("is_word") & F.col("score").isNotNull()).alias("n_rare"),
        F.sum(F.when(F.col("is_word"), F.coalesce("score", F.lit(-1.0)))).alias("rare_word_logs"),
        F.sum(F.when(~F.col("is_word"), F.col("score"))).alias("rare_gram_logs"))
    none = F.lit(0.0)
    return rows.join(rare, "row", "left").select(
        *(["kept.*"] if kept else []), "n_tokens",
        (F.col("n_words") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("word_logs") + F.coalesce("rare_word_logs", none) + float(np.log10(ends + 0.1))
         - F.col("n_tokens") * float(np.log10(tokens + 0.1 * (distinct + 1)))).alias("base_score"),
        (F.col("gram_logs") + F.coalesce("rare_gram_logs", none)).alias("score"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log probability by models that have not seen a tenth of the documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", is_held_out(10, 0)), ~F.col("held_out"))
