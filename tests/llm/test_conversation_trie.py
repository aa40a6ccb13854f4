"""The prefix trie of conversations against one built in memory."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from orrery.llm import conversation_trie
from orrery.llm.conversation_trie import follow_chains, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, row long, depth string"


def plain_trie(rows, ids) -> set:
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    whole = {c: tuple(t[2:] for t in sorted(turns[c])) for c in sorted(set(ids) - {None})}
    for c, t in whole.items():
        for d in range(len(t) + 1):
            members[t[:d]].append(c)
    below = defaultdict(list)
    for path in members:
        if path:
            below[path[:-1]].append(path)
    leaves, saved, out = {}, {}, set()
    for path, found in sorted(members.items(), key=lambda x: -len(x[0])):
        leaves[path] = sum(leaves[b] for b in below[path]) or 1
        own = (len(found) - 1) * len(path[-1][1].encode()) if path else 0
        saved[path] = own + sum(saved[b] for b in below[path])
        ends = ",".join(str(c) for c in found if len(whole[c]) == len(path))
        out.add((found[0], len(path), members[path[:-1]][0] if path else None, len(found), len(below[path]),
                 leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def check(spark, rows, more=()):
    ids = [r[0] for r in rows] + list(more)
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA),
                        spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    want = plain_trie(rows, ids)
    assert len(found) == len(want) and {tuple(r)[:8] for r in found} == want
    places = {(r.conv_id, r.depth): r.place for r in found}
    assert len(set(places.values())) == len(found)
    assert all(r.depth == 0 or places[r.conv_id, r.depth] > min(places.values()) for r in found)


def test_made_up_conversations(spark):
    # Made-up turns; few different ones, so that many conversations share their beginnings.
    r = random.Random(3)
    rows = [(c, t, r.choice(["user", "user", None]), r.choice(["hi", "é", "hi", None]), 1, "x")
            for c in range(-20, 200) for t in range(r.randint(1, 6))]
    check(spark, rows, more=[500, 501, None])


def test_odd_turns(spark):
    same = [(7, None, "user", "again", 1, None)] * 900           # one conversation with most of the rows
    copies = [(c, 0, "user", "common", 1, None) for c in range(100, 400)]
    rows = [*same, *copies, (8, None, None, None, 1, None), (8, 0, "user", "again", 1, None), (8, 0, "user", "again", 2, None),
            (9, 3, "user", "b" * 300_000, 1, None), (9, 3, "user", "a", 1, None), (None, 1, "user", "no conversation", 1, None)]
    check(spark, [r for r in rows if r[0] is not None])
    assert prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows, SCHEMA)).count() == len(
        plain_trie(rows[:-1], [r[0] for r in rows]))


def test_none_and_turnless(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none, none).count() == 0
    root = prefix_trie(none, spark.createDataFrame([(4,), (2,), (2,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(2, 0, None, 2, 0, 1, 0)]
    assert root[0].ends_sha256 == hashlib.sha256(b"2,4").hexdigest()


def test_chains_are_followed_until_they_leave():
    rng = np.random.default_rng(1)
    tour = rng.permutation(1000)
    after = dict(zip(tour, [*tour[1:], -1]))
    held = np.array([a for a in rng.permutation(1000) if a % 3])
    weights = np.stack([np.ones(len(held), int), held])
    out, sums, first = follow_chains(held, np.array([after[a] for a in held]), weights)
    for arc, end, steps, total, begins in zip(held, out, *sums, first):
        way = [arc]
        while after[way[-1]] != -1 and after[way[-1]] % 3:
            way.append(after[way[-1]])
        assert (end, steps, total) == (after[way[-1]], len(way), sum(way))
        assert begins == (arc not in {after[a] for a in held})


def test_tours_held_in_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "PIECE", 1)
    tour = np.random.default_rng(2).permutation(3000).tolist()
    rows = [(a, b, 1, a % 2, a) for a, b in zip(tour, [*tour[1:], -1])]
    arcs = spark.createDataFrame(rows, "arc long, after long, steps long, leaves long, saved long")
    found = {r.arc: (r.steps, r.leaves, r.saved) for r in conversation_trie.tour_sums(arcs).collect()}
    steps = leaves = saved = 0
    for a in reversed(tour):
        steps, leaves, saved = steps + 1, leaves + a % 2, saved + a
        assert found[a] == (steps, leaves, saved)
