"""Benchmark passages in documents, against a plain search. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from kestrel.llm.benchmark_matches import benchmark_matches

DOCS = "doc_id LONG, text STRING, row STRING, words STRING, item STRING"
ITEMS = "item_id LONG, text STRING, phrase STRING"


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, window):
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, phrase in items:
            phrase = _words(phrase)
            for first in range(max(len(phrase) - window, 0) + 1 if phrase else 0):
                part = phrase[first:first + window]
                for at in range(len(words) - len(part) + 1):
                    if words[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(str(item_id))
        yield str(doc_id), len(words), len(hit), sorted(found - {"None"})


@pytest.mark.parametrize("window", [1, 3, 10])
def test_exact_matches(spark, window):
    draw = random.Random(window)
    docs = [(k, " ".join(draw.choice("ab") for _ in range(draw.randrange(60)))) for k in range(50)]
    docs += [(50, None), (51, ""), (51, "a"), (None, "A-b! A, b"), (52, "b " * 30_000), (53, "é中文 b\0a")]
    items = [(k, " ".join(draw.choice("Ab") for _ in range(draw.randrange(14)))) for k in range(12)]
    items += [(None, "b b a"), (3, None), (77, "b a"), (77, "b a"), (78, "é中文")]
    got = benchmark_matches(spark.createDataFrame([(*doc, "", "", "") for doc in docs], DOCS),
                            spark.createDataFrame([(*item, "") for item in items], ITEMS), window).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(_plain(docs, items, window))


def test_places_and_nearby_passages(spark):
    passage = "the quick brown fox jumps over the lazy dog today"
    texts = [f"so {passage} again", passage.replace("brown fox", "brown red fox"), passage.replace("quick brown", "brown quick"),
             passage.replace("lazy", "tired"), " ".join(reversed(passage.split()))]
    docs = spark.createDataFrame([(k, text, "", "", "") for k, text in enumerate(texts)], DOCS)
    rows = benchmark_matches(docs, spark.createDataFrame([(5, passage, "")], ITEMS)).orderBy("doc_id").collect()
    assert [tuple(one) for one in rows[0].matches] == [(1, 10, "5")]
    assert [(r.n_hit, r.nearby_items) for r in rows] == [(10, ["5"]), (0, ["5"]), (0, ["5"]), (0, []), (0, [])]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "", "")], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in benchmark_matches(docs, items.limit(0)).collect()] == [0]
