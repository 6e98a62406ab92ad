"""Find licence notices in texts with a suffix automaton of licence wording.

The automaton holds every run of words of all templates. Streaming a text through it gives, at
each word, the longest run ending there that occurs in some template. Long runs that follow one
another in both text and template are chained; a template whose words are mostly covered by one
chain is found, also when words were changed or line breaks and punctuation differ.

Most words of ordinary text can't be part of a run of ``SHORTEST_RUN`` words. They are skipped by
looking up word pairs in flat arrays first. Of notices that fit the same place the best one counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.texts import with_text_columns
from kestrel.llm.words import ALPHANUMERIC, find_words

SHORTEST_RUN = 3
COVERED = 0.7       # share of a template's words that a chain must cover
MAX_GAP = 12        # words that may lie between two runs of a chain

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Wording of common licence notices, by label.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                 "with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
# Notices of one family differ in a few words only.
for _label, _name in (("gpl", ""), ("lgpl", "Lesser "), ("agpl", "Affero ")):
    for _version in (("2.1", "3") if _label == "lgpl" else ("3",) if _label == "agpl" else ("2", "3")):
        _notice = f"under the {{}}GNU {_name}General Public License{{}} version {_version}"
        TEMPLATES += [(f"{_label}-{_version}", _notice.format("", "")), (f"{_label}-{_version}", _notice.format(
            "terms of the ", " as published by the Free Software Foundation, either") + " of the License, or any later version")]
for _label, _name in (("", ""), ("-sa", "ShareAlike "), ("-nd", "NoDerivatives "), ("-nc", "NonCommercial "),
                      ("-nc-sa", "NonCommercial ShareAlike "), ("-nc-nd", "NonCommercial NoDerivatives ")):
    TEMPLATES.append((f"cc-by{_label}", f"licensed under a Creative Commons Attribution {_name}4.0 International License"))


class SuffixAutomaton:
    """All runs of words of several sequences. State 0 stands for the empty run."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        # Later sequences split states of earlier ones, so ends are only known when all are in.
        self.ends: list[set[tuple[int, int]]] = [set() for _ in self.next]
        for number, sequence in enumerate(sequences):
            whole = 0
            for place, word in enumerate(sequence):
                state = whole = self.next[whole][word]
                while state > 0:
                    self.ends[state].add((number, place))
                    state = self.link[state]

    def _add(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that ``word`` leads to from ``state``, made to hold runs up to that length only."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def runs(self, words: list[int]):
        """Per word, the state and length of the longest known run that ends there."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Found(NamedTuple):
    """Words ``first`` to ``last`` of a text hold ``covered`` (0 to 1) of a notice."""

    label: str
    first: int
    last: int
    covered: float
    phrase: bool


class LicenseScanner:
    """Finds phrases and templates in flat words."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.n_phrases = len(phrases)
        words = find_words(pa.array([*phrases, *(text for _, text in templates)]), ALPHANUMERIC, lower=True)
        self.vocabulary, ids = np.unique(words.hashes, return_inverse=True)
        self.sequences = [ids[a:b].tolist() for a, b in zip(words.firsts[:-1], words.firsts[1:])]
        self.automaton = SuffixAutomaton(self.sequences)
        self.matches = [self._known(state) for state in range(len(self.automaton.next))]
        self.pairs = np.unique([a * len(self.vocabulary) + b for s in self.sequences for a, b in zip(s, s[1:])])

    def _known(self, state: int) -> list[tuple[int, int, int]]:
        """Where the runs that end in ``state`` end in each sequence, and how long the longest there is."""
        longest: dict[tuple[int, int], int] = {}
        while state > 0 and self.automaton.length[state] >= SHORTEST_RUN:
            for end in self.automaton.ends[state]:
                longest.setdefault(end, self.automaton.length[state])
            state = self.automaton.link[state]
        return sorted((number, end, length) for (number, end), length in longest.items())

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Found]]]:
        """Words per text, and what was found in it."""
        words = find_words(texts, ALPHANUMERIC, lower=True)
        found: list[list[Found]] = [[] for _ in range(len(texts))]
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[at] == words.hashes, at, -1)
        paired = (ids[:-1] >= 0) & (ids[1:] >= 0)
        paired[paired] = np.isin(ids[:-1][paired] * len(self.vocabulary) + ids[1:][paired], self.pairs)
        inner = words.firsts[(words.firsts > 0) & (words.firsts < len(ids))]
        paired[inner - 1] = False
        edges = np.flatnonzero(np.diff(np.concatenate([[False], paired, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2] + 1
        long = ends - starts >= SHORTEST_RUN
        runs: dict[int, list] = {}
        text_of = np.searchsorted(words.firsts, starts[long], "right") - 1
        for text, start, end in zip(text_of.tolist(), starts[long].tolist(), ends[long].tolist()):
            runs.setdefault(text, []).append((start - int(words.firsts[text]), ids[start:end].tolist()))
        for text, pieces in runs.items():
            found[text] = self._chain(pieces)
        return np.diff(words.firsts), found

    def _chain(self, pieces: list[tuple[int, list[int]]]) -> list[Found]:
        found, chains = [], {}

        def close(number: int) -> None:
            first, last, _, covered = chains.pop(number)
            # Words that only the text has count against the notice, as those do that it lacks.
            share = covered / max(len(self.sequences[number]), last - first + 1)
            if share >= COVERED:
                found.append(Found(self.labels[number], first, last, share, False))

        for start, words in pieces:
            for place, (state, run) in enumerate(self.automaton.runs(words), start):
                for number, end, length in self.matches[state]:
                    length, size = min(length, run), len(self.sequences[number])
                    if number < self.n_phrases:
                        if end == size - 1 and length >= size:
                            found.append(Found(self.labels[number], place + 1 - size, place, 1.0, True))
                        continue
                    first, last, reached, covered = chains.get(number, (0, -2 * MAX_GAP, -1, 0))
                    if number in chains and place - length - last <= MAX_GAP:
                        if end > reached:
                            new = min(length, end - reached)
                            chains[number] = (first, place, end, covered + new)
                    elif length >= SHORTEST_RUN:
                        if number in chains:
                            close(number)
                        chains[number] = (place - length + 1, place, end, length)
        for number in list(chains):
            close(number)
        # Notices that differ in a word or two cover the same place; the best covered one counts.
        kept = [one for one in found if one.phrase]
        for one in sorted(found, key=lambda one: -one.covered):
            if not one.phrase and all(one.last < other.first or other.last < one.first
                                      for other in kept if not other.phrase):
                kept.append(one)
        return sorted(kept, key=lambda one: (one.first, one.last, one.label))


def with_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Add ``n_words`` and ``licenses`` to ``docs (text)``.

    ``licenses`` lists what was found: ``label, first, last`` (words, from 0), ``covered`` (0 to 1)
    and whether it is a ``phrase``. Words are runs of ASCII letters, digits and non-ASCII
    characters, A-Z in lower case. A null or empty text has 0 words and an empty list.
    """
    scanners = []

    def scan(texts: pa.Array) -> list[pa.Array]:
        if not scanners:
            scanners.append(LicenseScanner(phrases or PHRASES, templates or TEMPLATES))
        n_words, found = scanners[0].scan(texts)
        kind = pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                          ("covered", pa.float64()), ("phrase", pa.bool_())])
        return [pa.array(n_words), pa.array([[one._asdict() for one in row] for row in found], pa.list_(kind))]

    return with_text_columns(docs, scan, "n_words long, licenses array<struct<label: string, first: long, "
                                         "last: long, covered: double, phrase: boolean>>")


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = with_licenses(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    phrases = F.filter("licenses", lambda found: found["phrase"])

    def labels(found: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(found, lambda one: one["label"]))), ",")

    return docs.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda one: one["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda one: one["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda one: one["covered"])), F.lit(0.0)).alias("score"))
