"""The comparison of sources and its transducers against plain restatements, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from goldleaf.llm import source_divergence as D, transducer


@settings(max_examples=60, deadline=None)
@given(st.sets(st.text("abé", max_size=6)), st.lists(st.text("abéz", max_size=7)))
def test_transducer_gives_places(words, others):
    known = sorted(w.encode() for w in words)
    machine = transducer.build(known)
    asked = [*words, *others]
    assert machine.places(pa.array(asked, pa.string())).tolist() == [known.index(w.encode()) if w in words else -1 for w in asked]


def test_transducer_shares_endings():
    words = sorted(a + b + c for a in (b"a", b"b", b"c") for b in (b"x", b"y") for c in (b"", b"ing", b"ed"))
    machine = transducer.build(words)
    assert len(machine.final) == 7  # start, one state after the first letter, one after the second, and those of the endings


def _plain(rows: list[tuple], least: int, top: int) -> set[tuple]:
    rows = [(text or "", lang or "", source or "") for text, lang, source in rows]
    find = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    used, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        used[lang].update(set(find(text)))
        counts[lang, source].update(find(text))
    out = set()
    for lang in {r[1] for r in rows}:
        kept = sorted((t for t, n in used[lang].items() if n >= least), key=str.encode)
        sources = sorted({s for _, l, s in rows if l == lang}, key=str.encode)

        def shares(names: list[str]) -> list[int]:
            n = [sum(counts[lang, s][t] for s in names) for t in kept]
            return [1 + 10**9 * (c + 5) // (sum(n) + 5 * len(kept)) for c in n]

        usual = shares(sources)
        for s in sources:
            own = shares([s])
            pairs = [(-sum(abs(p - q) for p, q in zip(own, shares([o]))), o.encode(), o) for o in sources if o != s]
            terms = [(q - p, t.encode(), t) for t, p, q in zip(kept, own, usual) if counts[lang, s][t] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("few", [2, 10**6])
def test_divergence_matches_a_plain_count(spark, monkeypatch, few):
    monkeypatch.setattr(D, "TRANSDUCER_TERMS", few)
    monkeypatch.setattr(D, "PASS_TERMS", 3 * few)
    monkeypatch.setattr(D, "BLOCK_TERMS", min(few + 1, 1024))
    pick = random.Random(4)
    words = ["the", "The", "été", "É", "漢字", "a", "b", "zz", "don't", "x1y", "co-op", "\x7fdel"]
    rows = [(" ".join(pick.choices(words[:3 + i % 9], k=pick.randrange(30))), pick.choice(["en", "de", None]), pick.choice("abcd"))
            for i in range(120)]
    rows += [(None, "en", "a"), ("", "fr", "a"), ("one two", "fr", "b"), (None, None, None), ("the", "it", None), ("the " * 9000, "en", "B")]
    frame = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    frame = frame.withColumns({name: F.lit(7) for name in ("term", "number", "n", "total", "terms", "value", "item")})
    got = [tuple(r) for r in D.source_divergence(frame, 8, 3).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(rows, 8, 3)
    assert D.source_divergence(frame.where("false")).count() == 0
