"""The prefix tree of conversations against a plain one, over few and many shards; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from goldleaf.llm import prefix_trie as P


def _plain(conversations: list[tuple]) -> set[tuple]:
    turns = {i: [((t or (None, None))[0] or "", (t or (None, None))[1] or "") for t in ts or []] for i, ts in conversations}
    members: dict[tuple, list[int]] = {}
    for i, ts in turns.items():
        for d in range(len(ts) + 1):
            members.setdefault(tuple(ts[:d]), []).append(i)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(i) for i in sorted(members[node]) if len(turns[i]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                 leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [7, 10**6])
def test_tree_matches_a_plain_one(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(P, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(P, "COLUMNS", 3)
    monkeypatch.setattr(P, "PART_BYTES", 5)
    pick = random.Random(3)
    kinds = [("user", "a"), ("user", "b"), ("assistant", "é" * 9), ("user", None), (None, "a"), ("a", ""), ("", "a"), None]
    conversations = [(i, [pick.choice(kinds[:3 + i % 6]) for _ in range(pick.randrange(6))]) for i in range(60)]
    conversations += [(100 + i, [kinds[0], kinds[2]]) for i in range(40)]  # one conversation very often
    conversations += [(150, None), (151, []), (152, [kinds[1]] * 40), (153, [kinds[1]] * 41), (-9, [kinds[1]] * 40)]
    frame = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role string, text string>>")
    frame = frame.withColumns({name: F.lit(7) for name in ("path", "shard", "node", "sizes")})
    got = [tuple(r) for r in P.prefix_trie(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(conversations)
    assert P.prefix_trie(frame.where("false")).count() == 0
