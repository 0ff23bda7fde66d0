"""The tree of shared beginnings against one built by looking at every prefix of made-up conversations."""

from __future__ import annotations

import random
from collections import defaultdict

from lendflow.llm.prefix_tree import gathered, prefix_tree


def brute_force(talks: dict) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    smallest = lambda ids: min(ids, key=lambda x: (x is not None, x))
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def below(p):
        yield p
        for q in children[p]:
            yield from below(q)

    rows = set()
    for p, ids in members.items():
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below(p) if q)
        rows.add((smallest(ids), len(p), smallest(members[p[:-1]]) if p else None, len(ids), len(children[p]),
                  sum(not children[q] for q in below(p)), saved, tuple(sorted(str(c) for c in ids if len(talks[c]) == len(p)))))
    return rows


def check(spark, talks: dict, ranges: int) -> None:
    rows = [(c, role, text) for c, turns in talks.items() for role, text in turns]
    table = spark.createDataFrame([(c, [{"role": r, "text": t} for r, t in turns], 1) for c, turns in talks.items()],
                                  "conv_id long, turns array<struct<role:string, text:string>>, node int")
    given = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        tree, ends = (x.collect() for x in prefix_tree(table))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", given)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    ended = defaultdict(list)
    for x in ends:
        ended[x.node].append(str(x.conv_id))
    got = [(*tuple(x)[1:], tuple(sorted(ended[x.node]))) for x in tree]
    assert len(got) == len(set(got)) and set(got) == brute_force(talks) and len(rows) == sum(map(len, talks.values()))


def test_random_trees_cut_into_ranges(spark):
    pick = random.Random(5)
    turn = lambda: (pick.choice(["user", "assistant", ""]), pick.choice(["", "ja", "né", "a longer answer"]))
    talks = {i * 3: [turn() for _ in range(pick.randrange(5))] for i in range(120)}
    talks |= {1000 + i: [("user", "same"), ("assistant", "copy")] for i in range(60)} | {None: [("user", "same")]}
    talks[7] = [("user", "same")] * 300
    for ranges in (1, 4, 23):
        check(spark, talks, ranges)


def test_few_and_turnless_conversations(spark):
    for talks in ({}, {4: []}, {4: [], 2: []}, {9: [("user", "x")]}, {9: [("user", "x")], 3: [("user", "x")], 1: []}):
        check(spark, talks, 3)


def test_turns_are_ordered_and_nulls_are_empty(spark):
    rows = [(1, 2, "b", "second"), (1, None, None, "first"), (1, 2, "b", "second"), (1, 3, "c", None), (None, 1, "x", "y")]
    got = {x.conv_id: [tuple(t) for t in x.turns] for x in gathered(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("", "first"), ("b", "second"), ("b", "second"), ("c", "")], None: [("x", "y")]}
