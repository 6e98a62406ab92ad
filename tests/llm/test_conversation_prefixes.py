"""The prefix tree against a plain one in Python. All chat turns are made up for the test."""

from __future__ import annotations

import collections
import hashlib
import random

from kestrel.llm.conversation_prefixes import prefix_tree

SCHEMA = "conv_id LONG, turn INT, role STRING, text STRING, depth STRING, path STRING"


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = collections.defaultdict(list)
    for conversation, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    children = collections.Counter(start[:-1] for start in members if start)
    leaves, saved = collections.Counter(), collections.Counter()
    for start, those in members.items():
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += start not in children
            saved[start[:depth]] += (len(those) - 1) * len(start[-1][1]) if start else 0
    ends = collections.defaultdict(list)
    for conversation, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(str(conversation))
    return sorted((those[0], len(start), members[start[:-1]][0] if start else None, len(those), children[start], leaves[start],
                   saved[start], hashlib.sha256(",".join(ends[start]).encode()).hexdigest()) for start, those in members.items())


def _sorted(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()))


def test_tree_matches_plain_one(spark):
    draw = random.Random(2)
    conversations = {k * 37: [("user", draw.choice("ab") * draw.randrange(1, 3)) for _ in range(draw.randrange(11))] for k in range(150)}
    conversations |= {9000 + k: [("user", "hello"), ("bot", "good day"), ("user", "")] * 4 for k in range(300)}
    conversations[8999] = [("user", "x" * 200_000)]
    rows = [(k, place, *turn, "clash", "clash") for k, turns in conversations.items() for place, turn in enumerate(turns)]
    draw.shuffle(rows)
    names = spark.createDataFrame([(k,) for k in conversations] + [(None,)], "conv_id LONG")
    assert _sorted(prefix_tree(spark.createDataFrame(rows, SCHEMA), names)) == _plain(conversations)


def test_nulls_and_repeated_turns(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "user", "b"), (2, 0, "", "a"), (2, 1, "user", None), (None, 1, "user", "a")]
    frame = spark.createDataFrame([(*row, "", "") for row in rows], SCHEMA)
    assert _sorted(prefix_tree(frame)) == _plain({1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("", "a"), ("user", "")]})


def test_without_conversations_the_root_remains(spark):
    (root,) = prefix_tree(spark.createDataFrame([], SCHEMA)).collect()
    assert tuple(root)[:7] == (None, 0, None, 0, 0, 1, 0)
