"""The corpus operators on small odd tables, against plain versions. All texts are made up for the test."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kestrel.llm import (
    byte_model, language, licenses, near_duplicates, nearest_vectors, packing, pieces, quality, surrogates, toxicity)

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, _row STRING, label STRING"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def _text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = _text(1, 200)
    texts = [base, base, base.upper(), base.replace("alpha", "ALPHA") + " more", base[:300], None, "", " \n\t ", "one",
             "one", "two words", _text(2, 120), _text(2, 121), _text(3, 6000), "x\n" * 40 + "y", "é ß 中文 " * 30, "a" * 5000]
    rows = [(k, text, "en", "s", None, "clash", "clash") for k, text in enumerate(texts)]
    rows += [rows[0], (0, "another text of the same id", None, None, None, None, None), (None, base, "en", None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _shingles(text: str | None, k: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(*(words[i:] for i in range(k)))) if len(words) >= k else {tuple(words)} if words else set()


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, docs, empty, size, percent):
    draw = random.Random(size)
    rows = []
    for k in range(120):
        words = _text(k % 12, 90).split()
        for _ in range(draw.randrange(5)):
            words[draw.randrange(90)] = "new" + str(draw.randrange(99))
        # Every third text is shorter, so linked sets differ in size as well.
        rows.append((100 + k, " ".join(words[:90 - draw.randrange(18) * (k % 3 == 0)])))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    texts = [(r.doc_id, _shingles(r.text, size)) for r in table.collect() if r.doc_id is not None]
    component = {i: i for i, _ in texts}
    changed = True
    while changed:
        changed = False
        for i, a in texts:
            for j, b in texts:
                if a and b and component[i] != component[j] and 100 * len(a & b) >= percent * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    got = near_duplicates.near_duplicate_components(table, size, percent).collect()
    assert len(got) == table.count()
    assert {r.doc_id: r.component_id for r in got if r.n_shingles and r.doc_id not in (0, None)} == {
        i: component[i] for i, s in texts if s and i != 0}
    assert all(r.component_id == r.doc_id for r in got if not r.n_shingles)
    assert near_duplicates.near_duplicate_components(empty, size, percent).count() == 0


def test_form_letters_that_do_not_link_are_not_compared(spark, monkeypatch):
    # Made-up letters: one wording with ten fields of their own, about 86 % alike.
    wording, rows = _text(9, 400).split(), []
    for k in range(80):
        for field in range(10, 400, 40):
            wording[field] = f"field{k}-{field}"
        rows.append((k, " ".join(wording)))
    rows.append((80, rows[7][1] + " postscript"))
    compared, settled = [], near_duplicates._settled

    def counted(docs, pairs, *rest):
        compared.append(pairs.count())
        return settled(docs, pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_settled", counted)
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id LONG, text STRING"), 3, 90)
    assert {r.doc_id: r.component_id for r in got.collect()} == {k: k for k in range(80)} | {80: 7}
    assert sum(compared) < 80


def test_surrogates_stay_distinct_where_a_form_is_used_up():
    # Made-up names: all that have one vowel and one consonant, so each surrogate of that form is taken.
    people = [f"Mr {first}{second}" for first in "AEIOU" for second in "bcdfghjklmnpqrstvwxyz"]
    text, found = surrogates.replace_entities(", ".join(people + people[:3]), b"made-up key")
    new = text.split(", ")
    assert len(found) == len(people) + 3 and new[len(people):] == new[:3]
    assert len(set(new)) == len(people) and not set(new) & set(people)


def test_quality_signals_and_verdict(docs, empty):
    rows = quality.with_verdict(signals := quality.with_signals(docs), quality.fit_rules(signals)).collect()
    for row in rows:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = collections.Counter(windows)
        covered = {k + step for k, window in enumerate(windows) if counts[window] > 1 for step in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality.drop_low_quality(docs).schema == docs.schema
    assert quality.drop_low_quality(empty).count() == 0


def test_language_of_texts_not_learned_from(spark, data_root, docs, empty):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = {r.doc_id: r for r in language.predicted_languages(spark, f"{data_root}/sf0.01").collect()}
    held = [r for r in table.select("doc_id", "lang").collect() if got[r.doc_id].held_out]
    assert len(held) > 100 and np.mean([got[r.doc_id].lang_pred == r.lang for r in held]) > 0.97
    odd = language.with_language(docs, language.learn_languages(table)).collect()
    assert {r.lang_pred for r in odd if not re.search(r"[^\W\d_]", r.text or "")} == {"und"}
    assert all(0 <= r.lang_score <= 1 for r in odd)
    assert language.drop_unknown_language(docs).schema == docs.schema
    assert language.drop_unknown_language(empty).count() == 0


def test_packing_keeps_every_token_once(spark, docs, empty):
    from tokenizers import Tokenizer
    odd = ["a<|endoftext|>b <|ENDOFTEXT|> End", "Don't we'll, x's 3,141.59! (ÉA) \"é\", e\u0301. A\u030a/B; 'tis", "=\u0338 1\u20e3 a\u00a0B\u2028c ǅ İI ΑΣ. \x1c_x"]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(700 + k, text) for k, text in enumerate(odd)], "doc_id LONG, text STRING"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path, with_ids=True)).orderBy("sequence_id", "offset").collect()
    whole = collections.Counter()
    for row in docs.collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2], "<u4")
        whole.update((row.doc_id, k, zlib.crc32(ids[k:k + 4096].tobytes()), len(ids)) for k in range(0, len(ids), 4096))
    assert whole == collections.Counter((r.doc_id, r.start, r.ids_crc32, r.doc_tokens) for r in rows)
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    ends = collections.defaultdict(int)
    for row in rows:
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 4096
    assert packing.pack_texts(empty).count() == 0


def test_plan_uses_every_length_once():
    histogram = np.random.default_rng(3).integers(0, 50, 129)
    histogram[0] = 0
    used = np.zeros_like(histogram)
    for combination, repeats in packing.plan_sequences(histogram):
        assert sum(combination) <= 128 and repeats > 0
        np.add.at(used, list(combination), repeats)
    assert (used == histogram).all()


def test_licence_phrases_and_notices(spark, docs, empty):
    texts = ["Licensed under the\nApache License, Version 2.0. cc-by-nc! CC BY NC", "under the MIT license under the mit license",
             "released under the GNU General Public License, version 3", "the licence of the apache", licenses.TEMPLATES[0][1].upper()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING")
    rows = licenses.with_licenses(table).orderBy("doc_id").collect()
    found = [[(one.label, one.first, one.last) for one in row.licenses if one.phrase] for row in rows]
    assert found == [[("apache-2", 3, 6), ("cc-by-nc", 8, 10), ("cc-by-nc", 11, 13)], [("mit", 0, 3), ("mit", 4, 7)], [], [], []]
    assert [{one.label for one in row.licenses} for row in rows[2:]] == [{"gpl-3"}, set(), {"mit"}]
    assert licenses.with_licenses(docs).count() == docs.count() and licenses.with_licenses(empty).count() == 0


def test_notices_that_share_wording():
    scanner = licenses.LicenseScanner(licenses.PHRASES, licenses.TEMPLATES)
    notice = "licensed under a Creative Commons Attribution (CC BY) 4.0 International License"
    assert [(one.label, one.covered) for one in scanner.scan(pa.array([notice]))[1][0]] == [("cc-by", 10 / 12)]
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
    notices = {gnu.format("Lesser ", 3): "lgpl-3", gnu.format("Affero ", 3): "agpl-3", gnu.format("", 3): "gpl-3", gnu.format("", 2): "gpl-2"}
    for parts, label in [("", "cc-by"), ("-ShareAlike", "cc-by-sa"), ("-NoDerivatives", "cc-by-nd"), ("-NonCommercial", "cc-by-nc"),
                         ("-NonCommercial-ShareAlike", "cc-by-nc-sa"), ("-NonCommercial-NoDerivatives", "cc-by-nc-nd")]:
        notices[f"This is licensed under a Creative Commons Attribution{parts} 4.0 International License."] = label
    assert [[one.label for one in row] for row in scanner.scan(pa.array(list(notices)))[1]] == [[label] for label in notices.values()]
    for number, sequence in enumerate(scanner.sequences):
        for place, (state, _) in enumerate(scanner.automaton.runs(sequence)):
            assert (number, place) in scanner.automaton.ends[state]


def _weighted_chance(tree: dict, context: str, bits: str) -> tuple[float, float]:
    """Log probabilities of a node's bits by its own estimate and by the mix with longer contexts, one bit after another."""
    alone, zeros, ones = 0.0, 0, 0
    for bit in tree.get((context, bits), ""):
        alone += math.log(((ones if bit == "1" else zeros) + 0.5) / (zeros + ones + 1))
        zeros, ones = zeros + (bit == "0"), ones + (bit == "1")
    if len(context) == byte_model.DEPTH:
        return alone, alone
    longer = {c for c, b in tree if b == bits and len(c) == len(context) + 1 and c.endswith(context)}
    return alone, np.logaddexp(alone, sum(_weighted_chance(tree, c, bits)[1] for c in longer)) - math.log(2)


def _plain_score(tree: dict, text: str) -> float:
    """Log10 probability of a text by context-tree weighting, worked out bit by bit."""
    total, stream = 0.0, "\n" * byte_model.DEPTH + "".join(word + " " for word in text.split()) + "\n"
    for place in range(byte_model.DEPTH, len(stream)):
        byte = f"{ord(stream[place]):08b}"
        for k in range(8):
            chance = None
            for depth in range(byte_model.DEPTH, -1, -1):
                context = stream[place - depth:place]
                seen = tree.get((context, byte[:k]), "")
                if seen:
                    own = (seen.count(byte[k]) + 0.5) / (len(seen) + 1)
                    alone, mixed = _weighted_chance(tree, context, byte[:k])
                    share = 1.0 if depth == byte_model.DEPTH else math.exp(alone - math.log(2) - mixed)
                    chance = own if chance is None else share * own + (1 - share) * chance
            total += math.log10(chance or 0.5)
    return total


def test_byte_model_equals_a_plain_context_tree(spark, monkeypatch):
    learned = ["the cat sat on the mat", "the cat ran", "a dog sat", "the cat sat", ""]
    others = ["the dog sat on a cat", "zq the", "", "Cat"]
    tree = collections.defaultdict(str)
    for text in learned:
        stream = "\n" * byte_model.DEPTH + "".join(word + " " for word in text.split()) + "\n"
        for place in range(byte_model.DEPTH, len(stream)):
            byte = f"{ord(stream[place]):08b}"
            for depth in range(byte_model.DEPTH + 1):
                for k in range(8):
                    tree[stream[place - depth:place], byte[:k]] += byte[k]
    rows = [(text, True) for text in learned] + [(text, False) for text in others]
    table = spark.createDataFrame(rows, "text STRING, known BOOLEAN").withColumn("copy", F.col("text"))
    expected = sorted((text, round(_plain_score(tree, text.lower()), 4)) for text, _ in rows)
    for frequent in (1 << 20, 5, 1):
        monkeypatch.setattr(byte_model, "FREQUENT_GRAMS", frequent)
        scored = byte_model.score_texts(table, F.col("known")).collect()
        assert sorted((r.copy, pytest.approx(r.score, abs=2e-4)) for r in scored) == expected


def test_byte_model_learns_and_counts_words(spark, docs, empty, monkeypatch):
    rows = byte_model.score_texts(docs, F.lit(True)).collect()
    assert len(rows) == docs.count() and all(r.n_known == r.n_tokens for r in rows)
    assert {r._row for r in rows} == {r._row for r in docs.collect()}
    counts = collections.Counter()
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + ["\n"]
             for r in docs.select(F.monotonically_increasing_id().alias("doc_id"), "text").collect()}
    for words in texts.values():
        counts.update(words)
    n = sum(counts.values())
    plain = sorted(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words) for words in texts.values())
    assert sorted(r.base_score for r in rows) == pytest.approx(plain)
    monkeypatch.setattr(byte_model, "FREQUENT_WORDS", 3)
    few = byte_model.score_texts(docs, F.lit(True)).collect()
    assert sorted((r.n_known, round(r.base_score, 6)) for r in few) == sorted((r.n_known, round(r.base_score, 6)) for r in rows)
    unknown = byte_model.score_texts(docs.select("text"), F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in unknown)
    assert sum(r.score for r in rows) > sum(r.score for r in unknown)
    assert byte_model.score_texts(empty, F.lit(True)).collect() == []


def test_frequent_items_are_found_whatever_shares_their_place():
    items = np.random.default_rng(1).permutation(np.arange(-500, 500) * 7919)
    for n in (0, 1, 2, 1000):
        known, frequent = dict(zip(items[:n].tolist(), range(n))), byte_model.FrequentItems(items[:n], np.arange(n, dtype=float))
        values, there = frequent.look_up(np.concatenate([items, items + 1]))
        assert there.tolist() == [k in known for k in [*items.tolist(), *(items + 1).tolist()]]
        assert values.tolist() == [known.get(k, 0) for k in [*items.tolist(), *(items + 1).tolist()]]


def test_counts_of_many_blocks_are_added_up(spark, monkeypatch):
    monkeypatch.setattr(byte_model, "COUNTED_AT_ONCE", 1)
    monkeypatch.setattr(byte_model, "ADDED_AT_ONCE", 1)
    monkeypatch.setattr(byte_model, "PART_BITS", 2)
    table = spark.createDataFrame([("a b a", True), ("b a", True), ("c a", False), (None, True)], "text STRING, known BOOLEAN")
    counted = byte_model.count_words_and_grams(table.repartition(3), F.col("known")).collect()
    assert sorted(r.n for r in counted if r.word is not None) == [2, 3, 3]     # b, a and the ends
    grams = collections.Counter()
    for text, known in (("a b a ", 1), ("b a ", 1), ("c a ", 0), ("", 1)):
        stream = "\n" * byte_model.DEPTH + text + "\n"
        for place in range(byte_model.DEPTH, len(stream)):
            grams[stream[place - byte_model.DEPTH:place + 1]] += known
    assert sorted(r.n for r in counted if r.gram is not None) == sorted(grams.values())


def test_pieces_equal_those_of_the_library(docs):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, encoder, draw = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceEncoder(path), random.Random(4)
    texts = [r.text for r in docs.collect()] + [" " * k + "x" for k in range(40)] + [
        "".join(draw.choice("ab th e  inr▁\n\té好\0") for _ in range(draw.randrange(200))) for _ in range(300)]
    ids, starts = encoder.encode(pa.array(texts, pa.string()))
    wanted = library.encode([text or "" for text in texts])
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == wanted
    assert encoder.decode(ids, starts) == [library.decode(row) for row in wanted]


def test_nearest_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    vectors = [[float(x) for x in row] for row in draw.normal(size=(300, 8))]
    rows = [(k, vector) for k, vector in enumerate(vectors + vectors[:9])]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8), (905, [1.0]), (None, vectors[0]), (3, vectors[3])]
    table = spark.createDataFrame(rows + odd, "vec_id LONG, embedding ARRAY<DOUBLE>")
    got = collections.defaultdict(list)
    for row in nearest_vectors.nearest_vectors(table.where("vec_id % 20 = 0"), table, 7).orderBy("query_id", "rank").collect():
        got[row.query_id].append(row.vec_id)
    wanted = {q: sorted((k for k, _ in rows if k != q), key=lambda k: (-np.dot(rows[q][1], rows[k][1]).round(12), k))[:7] for q in range(0, 309, 20)}
    assert got == wanted
    assert nearest_vectors.nearest_vectors(table.limit(0), table.limit(0)).count() == 0
    assert nearest_vectors.nearest_vectors(table, table.where("vec_id < 3")).where("query_id = 0").count() == 2


def test_surrogates_are_one_to_one_and_keep_their_form(docs, empty):
    mails = {surrogates.permute(f"{a}{b}.{c}", b"k") for a in "abcde" for b in "xyz" for c in range(10)}
    assert len(mails) == 150
    text = "Mr. John Smith (john.smith@corp.com, 10.0.0.7) paid with 4111 1111 1111 1111; john.smith@corp.com"
    new, found = surrogates.replace_entities(text, b"k")
    assert [one["kind"] for one in found] == ["person", "email", "address", "card", "email"]
    assert found[1]["surrogate"] == found[4]["surrogate"] and "smith" not in new.lower()
    assert new.startswith("Mr. ") and found[0]["surrogate"].split()[1] in surrogates.GIVEN_NAMES[0]
    digits = found[3]["surrogate"].replace(" ", "")
    assert surrogates._check_digit(digits[:-1]) == int(digits[-1]) and found[3]["surrogate"][4] == " "
    hidden = surrogates.hide_personal_data(docs)
    assert hidden.schema == docs.schema and hidden.where("text is null").count() == docs.where("text is null").count()
    assert surrogates.hide_personal_data(empty).count() == 0


def test_secrets_are_found_by_any_spelling_of_their_name():
    # These credentials are made up for the test.
    for text in ['TOKEN = "9233A8EC01F7B6D4"', "API_KEY=q8Zr71mmP0", "client_secret=q8Zr71mmP0", "DB_PASSWORD: q8Zr71mmP0",
                 '{"api-key": "q8Zr71mmP0"}', "AWS_SECRET_ACCESS_KEY=q8Zr71mmP0", "token=9233a8ec01f7b6d4"]:
        new, found = surrogates.replace_entities(text, b"k")
        value = re.search(r"\w{10,}(?=\W*$)", text)
        assert [one["kind"] for one in found] == ["secret"] and value[0] not in new
        assert new[:value.start()] == text[:value.start()] and len(new) == len(text)
    capital = surrogates.replace_entities('TOKEN = "9233A8EC01F7B6D4"', b"k")[0]
    assert re.fullmatch(r'TOKEN = "[0-9A-F]{16}"', capital)


def test_card_numbers_beside_other_numbers():
    # These numbers are made up for the test; the cards are those that payment services reserve for trials.
    for text, card in [("4111 1111 1111 1111 123", "4111 1111 1111 1111"), ("4111111111111111 12/27", "4111111111111111"),
                       ("no. 3 5555-5555-5555-4444-99", "5555-5555-5555-4444"), ("4111 1111 1111 1111", "4111 1111 1111 1111")]:
        new, found = surrogates.replace_entities(text, b"k")
        assert [(one["kind"], text[one["start"]:][:one["length"]]) for one in found] == [("card", card)]
        assert card not in new and new.endswith(text.partition(card)[2])
    assert [one["kind"] for one in surrogates.replace_entities("555-123-4567 12345", b"k")[1]] == ["phone"]
    assert surrogates.replace_entities("4111 1111 1111 1112", b"k")[1] == []


@pytest.mark.parametrize("kind, value", [
    # These data are made up for the test.
    ("long_address", "2001:db8:85a3::8a2e:370:7334"), ("account", "GB82 WEST 1234 5698 7654 32"),
    ("bearer", "Bearer abcDEF123456ghijkl789"), ("repository", "ghp_abcdefghijklmnopqrst12345"), ("phone", "020 7946 0958"),
    ("person", "Dr. Weber"), ("person", "Prof Anna Klein"), ("person", "Frau Müller-Lüdenscheidt"),
    ("block", "-----BEGIN PRIVATE KEY-----\nMIIEabc123\nqwe/+==\n-----END PRIVATE KEY-----")])
def test_each_kind_is_found_whole(kind, value):
    new, found = surrogates.replace_entities(f"so {value}, then", b"k")
    assert [(one["kind"], one["start"], one["length"]) for one in found] == [(kind, 3, len(value))]
    assert value not in new and (kind == "person" or len(new) == len(f"so {value}, then"))
    again = surrogates.replace_entities(new, b"k")[1]
    assert kind == "person" or [one["kind"] for one in again] == [kind]


def test_ordinary_text_stays():
    text = "At 12:30:45 std::vector a::b cost 10.50, see RFC 2616 or ISBN 0306406152; GB12 ABCD 1234 5678 is no account. Prof of it, Dr no."
    assert surrogates.replace_entities(text, b"k") == (text, [])


def test_surrogates_need_a_secret_key(spark, docs):
    with pytest.raises(ValueError, match="secret key"):
        surrogates.with_surrogates(docs, "")
    assert surrogates.session_key(spark) != surrogates.session_key(spark)
    spark.conf.set(surrogates.KEY_SETTING, "made up")
    assert surrogates.session_key(spark) == "made up"
    spark.conf.unset(surrogates.KEY_SETTING)


def test_parts_of_a_name_that_stand_alone():
    # These people are made up for the test.
    text = "Smith's bill: Mr John Smith came. Smith paid, then John left with Anna Weber. Weber and Smithson stayed."
    new, found = surrogates.replace_entities(text, b"k")
    _, given, family = next(one["surrogate"] for one in found if one["length"] == len("Mr John Smith")).split()
    anna = next(one["surrogate"] for one in found if one["length"] == len("Anna Weber"))
    assert new == (f"{family}'s bill: Mr {given} {family} came. {family} paid, then {given} left with {anna}. "
                   f"{anna.split()[1]} and Smithson stayed.")
    assert [text[one["start"]:][:one["length"]] for one in found] == [
        "Smith", "Mr John Smith", "Smith", "John", "Anna Weber", "Weber"]


def test_toxicity_on_texts_not_learned_from(spark, docs, empty):
    rude = ["dreadful", "vile", "rotten", "foul"]
    rows = [(k, _text(k, 40) + (" " + rude[k % 4] + " " + rude[(k + 1) % 4]) * (k % 3 == 0), int(k % 3 == 0)) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id LONG, text STRING, toxic INT")
    examples = toxicity.learn_toxicity(table, table.where("doc_id < 400"))
    scored = toxicity.with_toxicity(table.where("doc_id >= 400"), examples).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in scored]) > 0.95
    terms, weights = np.arange(len(examples.terms)), np.ones(len(examples.terms))
    dense = np.bincount(examples.rows, examples.weights, len(examples.ids))
    nearest, similar = examples.nearest(terms, weights)
    assert similar == pytest.approx(np.sort(dense)[::-1][:len(similar)]) and len(nearest) == toxicity.NEIGHBOURS
    nothing = toxicity.learn_toxicity(table, table.limit(0))
    assert {r.toxicity for r in toxicity.with_toxicity(docs, nothing).collect()} == {0.0}


def test_toxicity_does_not_depend_on_how_labels_were_sampled():
    # Of all labelled texts a seventh is toxic, of the sample half.
    toxic = np.arange(240) % 2
    texts = pa.array(["vile" if label or k % 10 == 0 else "kind" for k, label in enumerate(toxic)])
    examples = toxicity.ToxicExamples(np.arange(240), texts, toxic, 1 / 7)
    (score,), _ = examples.score(pa.array(["vile"]))
    bad = toxic[np.flatnonzero(np.array(texts) == "vile")[:15]].sum()
    assert score == pytest.approx((bad * 2 / 7 + 0.5 / 7) / (bad * 2 / 7 + (15 - bad) * 12 / 7 + 0.5))


def test_toxicity_of_a_text_whose_insults_are_rare():
    toxic = (np.arange(300) % 6 == 0).astype(int)
    texts = [_text(k, 30) + f" insult{k} slur{k}" * label for k, label in enumerate(toxic)]
    examples = toxicity.ToxicExamples(np.arange(300), pa.array(texts), toxic, toxic.mean())
    scores, evidence = examples.score(pa.array([texts[66] + " indeed", texts[67] + " indeed", ""]))
    assert 66 in evidence[0] and scores[0] > scores[2] > scores[1] and scores[2] == pytest.approx(toxic.mean())


def test_pipeline_stages_keep_columns(spark, data_root):
    import corpus_pipeline
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_root)
        assert kept.schema == docs.schema
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
    assert packed.where(F.col("offset") + F.col("length") > 4096).count() == 0
