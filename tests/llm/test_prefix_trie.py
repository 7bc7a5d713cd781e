"""The trie of conversations against a plain computation over all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from vulnsheet.llm.prefix_trie import ordered_turns, prefix_trie, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string"


def by_hand(rows: list[tuple], others: list[int] = ()) -> set[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(x)] for c, x in turns.items()} | {c: [] for c in others if c not in turns}
    members = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
    kids = defaultdict(int)
    for node in members:
        if node:
            kids[node[:-1]] += 1
    saved, leaves = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1].encode().split()) if node else 0
            leaves[node[:d]] += node not in kids
    digest = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(talks[c]) == len(node)).encode()).hexdigest()
    return {(ids[0], len(n), members[n[:-1]][0] if n else None, len(ids), kids.get(n, 0), leaves[n], saved[n], digest(n)) for n, ids in members.items()}


def found(turns, conversations=None) -> list[tuple]:
    rows = prefix_trie(turns, conversations)
    return [tuple(r) for r in rows.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()]


def test_trie_of_random_conversations(spark):
    random.seed(5)
    rows = []  # invented turns
    for c in range(300):
        for t in range(random.randint(1, 9)):
            rows.append((c, random.choice([t, t, t, None]), random.choice(["user", "assistant", None]), random.choice(["yes", "no", " two  words ", None, ""])))
    rows += rows[:20] + [(None, 1, "user", "nobody")]
    rows += [(1000 + k, t, "user", f"turn {t}") for k in range(3) for t in range(90 + k)]  # long chains
    rows += [(2000 + k, 0, "user", "the same") for k in range(1500)]
    turns = spark.createDataFrame(rows, SCHEMA)
    others = [5000, 5001, 3]
    result = found(turns, spark.createDataFrame([(c,) for c in [*others, None]], "conv_id long"))
    expected = by_hand(rows, others)
    assert len(result) == len(expected) and set(result) == expected


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert found(none) == []
    assert found(none, spark.createDataFrame([(4,)], "conv_id long")) == [(4, 0, None, 1, 0, 1, 0, hashlib.sha256(b"4").hexdigest())]


def test_places_of_turns(spark):
    rows = [(1, 2, "b", "y"), (1, None, "a", None), (1, 2, "a", "z"), (1, 2, "a", "z"), (2, 7, None, "x")]
    result = ordered_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, result)) == [(1, 1, "a", ""), (1, 2, "a", "z"), (1, 3, "a", "z"), (1, 4, "b", "y"), (2, 1, "", "x")]


def test_subtree_totals_of_random_forests(spark):
    random.seed(6)
    parent, depth = {0: None, 1: None}, {0: 0, 1: 0}
    for k in range(2, 300):
        parent[k] = k - 1 if random.random() < 0.8 else random.randrange(k)
        depth[k] = depth[parent[k]] + 1
    total = dict.fromkeys(parent, 0)
    for k in parent:
        up = k
        while up is not None:
            total[up] += k
            up = parent[up]
    name = lambda k: None if k is None else str(k)
    nodes = spark.createDataFrame([(name(k), name(p), depth[k], k) for k, p in parent.items()], "node string, parent string, depth long, value long")
    assert {int(r.node): r.value for r in subtree_totals(nodes, ["value"]).collect()} == total
