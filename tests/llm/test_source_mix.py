"""Mixing sources: targets against a plain sharing out, exact totals, and how often documents are drawn."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from goldleaf.llm import source_mix as M


def _plain_targets(sizes: dict[str | None, int], weights: list[float]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = float(sum(sizes.values())), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        out = {s: 3.0 * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        above = {s for s in names if s not in full and out[s] > 3 * sizes[s]}
        if not above:
            return out
        full |= above


def _documents() -> list[tuple]:
    pick = random.Random(2)
    rows = [(i, " ".join(["word"] * int(pick.paretovariate(0.8) * 5) + [str(i)]), f"s{pick.randrange(7) ** 2 % 11}") for i in range(300)]
    return rows + [(400, None, "s1"), (401, " \t\n", "s4"), (402, "one two three", None), (403, "x " * 5000, None), (404, "a", "tiny"),
                   (405, "", "empty"), (406, None, "empty"), (404, "a", "tiny"), (404, "b c", "tiny"), (None, "d e f", "é")]


def test_every_source_gives_its_target(spark):
    frame = spark.createDataFrame(_documents(), "doc_id long, text string, source string")
    frame = frame.withColumns({name: F.lit(7) for name in ("size", "rank", "bin", "rest", "words", "copies")}).repartition(5)
    got = M.mix_sources(frame, (1, 2, 3)).collect()
    again = M.mix_sources(frame.repartition(3), (1, 2, 3)).collect()
    key = lambda r: str(tuple(r))
    assert sorted(got, key=key) == sorted(again, key=key) and len(got) == len(_documents())
    count = lambda t: len((t or "").replace("\t", " ").replace("\n", " ").strip(" ").split(" ")) if (t or "").strip(" \t\n") else 0
    sizes, source_of = defaultdict(int), {}
    for _, text, source in _documents():
        sizes[source] += count(text)
    targets = _plain_targets(sizes, [1, 2, 3])
    taken = defaultdict(int)
    names = {(sizes[s], round(t, 6)): s for s, t in targets.items()}
    assert len(names) == len(targets)
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        taken[names[r.source_size, round(r.target, 6)]] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.5 + 1e-6 for s in targets)
    assert M.mix_sources(frame.where("false"), (1, 2, 3)).count() == 0


def test_longer_documents_are_drawn_more_often(spark):
    # Source a must give 1.3 times its words.  Half of them lie in documents of 8 words, half in documents of 32.
    rows = [(i, "w " * (32 if i % 5 == 0 else 8), "a") for i in range(4000)] + [(9999, "w " * 81920, "b")]
    got = M.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1,)).where("doc_id < 9999")
    drawn = {r["size"]: r.drawn for r in got.groupBy("size").agg(F.avg(F.col("taken") / F.col("size") - 1).alias("drawn")).collect()}
    assert drawn == pytest.approx({8: 0.2, 32: 0.4}, abs=0.03)


@pytest.mark.parametrize("missing, short, long", [(0.3, 0.2, 0.4), (0.9, 0.8, 1.0)])
def test_inclusion_follows_length(spark, missing, short, long):
    parts = spark.createDataFrame([("a", 100.0, 1.0), ("a", 100.0, 2.0)], "source string, words double, favour double")
    shares = M.shared_out(parts, ["source"], F.lit(200 * missing), F.col("words"), F.col("favour")).orderBy("favour").collect()
    assert [r.share / 100 for r in shares] == pytest.approx([short, long])
