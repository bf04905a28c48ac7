"""Prefix trees compared with a plain grouping of all beginnings. The turns are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from pricebook.llm.prefix_tree import COLUMNS, FEWEST_CELLS, prefix_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, key int"


def plain_tree(conversations):
    convs = {c: tuple((r or "", t or "") for r, t in turns or ()) for c, turns in conversations.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        own = len(node[-1][1].encode()) if node else 0
        saved[node] = (len(members[node]) - 1) * own + sum(saved[n] for n in below)
    found = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def made_up_conversations():
    draw = random.Random(8)
    text = lambda: draw.choice(["", "yes", "né", None, "tell me more", "why?"])
    turns = lambda n: [(draw.choice(["user", "tool", None]), text()) for _ in range(n)]
    convs = {i: turns(draw.randrange(7)) for i in range(150)}
    convs |= {i: [("user", "hello")] * 3 + turns(2) for i in range(200, 260)}
    convs |= {i: convs[200] for i in range(300, 340)}
    return convs | {-4: convs[201], 400: None, 401: [], 402: [("user", f"{i}") for i in range(500)], 403: [("u", "ser")], 404: [("us", "er")]}


@pytest.mark.parametrize("most_cells", [1 << 23, FEWEST_CELLS])
def test_tree(spark, most_cells):
    convs = made_up_conversations()
    rows = [(c, turns, "x", 1) for c, turns in convs.items()] + [(None, [("user", "hello")], None, None)]
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(4), most_cells)
    assert tuple(found.columns) == COLUMNS
    assert sorted(map(tuple, found.collect()), key=str) == plain_tree(convs)


def test_crowded_sketch(spark):
    """More beginnings than cells: next to nothing is proven single, and the result is the same."""
    convs = {i: [("user", f"{i} {d}") for d in range(40)] for i in range(400)}
    found = prefix_tree(spark.createDataFrame([(c, t, "", 0) for c, t in convs.items()], SCHEMA), FEWEST_CELLS)
    assert sorted(map(tuple, found.collect()), key=str) == plain_tree(convs)


def test_small_tables(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = spark.createDataFrame([(7, None, "", 0)], SCHEMA)
    assert list(map(tuple, prefix_tree(alone).collect())) == plain_tree({7: None})
