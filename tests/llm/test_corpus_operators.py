"""The corpus operators against plain restatements, on small made-up texts with odd rows among them."""

from __future__ import annotations

import itertools
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from goldleaf.llm import (char_tagger, components, decontamination, jobs, license_scan, main_text, near_duplicates, packing, personal_data,
                          quality_rules, stages, subword_lattice, token_counts, url_filter)
from goldleaf.llm.license_templates import TEMPLATES

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "sa", "to") for b in ("ba", "der", "fin", "gul", "hest", "jor", "ven")]
SPACE = " \t\n\x0b\x0c\r"


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _changed(text: str, seed: int, n: int) -> str:
    words = text.split()
    for at in random.Random(seed).sample(range(len(words)), n):
        words[at] = f"x{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Documents with nulls, blanks, copies, chains of near copies and one long text."""
    base = _text(1, 120)
    texts = [None, "", " \n\t ", "one", "One", "two words", base, base.upper(), _text(2, 4000), "a b c d e f " * 12, "#$% " * 30]
    for seed in range(3, 15):
        texts.append(_changed(texts[-1] if seed % 3 else base, seed, seed % 4 + 1) if seed > 3 else _changed(base, seed, 1))
    return [(100 - i, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The documents with extra columns whose names the operators use themselves, and one row twice."""
    frame = spark.createDataFrame([*rows, rows[6]], "doc_id long, text string")
    return frame.withColumns({name: F.lit(7) for name in ("n_words", "words", "component", "digest", "block", "failures", "length")})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _lower_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_components_match_a_search(spark):
    pick = random.Random(5)
    edges = [(pick.randrange(60), pick.randrange(60)) for _ in range(45)] + [(90, i) for i in range(91, 130)] + [(7, None)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    label = {n: n for e in edges[:-1] for n in e}
    for _ in label:
        for a, b in edges[:-1]:
            label[a] = label[b] = min(label[a], label[b])
    assert got == label


def test_near_duplicates_match_all_pairs(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)  # so that groups are cut into blocks
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 3)
    sets = {}
    for i, text in rows:
        w = _lower_words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), label[i], label[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_bands_miss_few_pairs_at_any_threshold():
    for percent in (50, 80, 85, 95, 100):
        assert (1 - (percent / 100) ** near_duplicates.ENTRIES) ** near_duplicates.bands_for(percent) <= 1e-4


def test_common_passages_chain_no_candidates(spark, monkeypatch):
    """Half of every text is the same passage; only the two near copies are compared word by word."""
    passage = _text(90, 150)
    texts = [f"{passage} {' '.join(f'own{i}x{k}' for k in range(150))}" for i in range(150)]
    docs = spark.createDataFrame([*enumerate(texts), (500, texts[7] + " more")], "doc_id long, text string")
    compared = []
    confirmed = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda d, c, candidates, p: compared.extend(
        r.node for r in candidates.collect()) or confirmed(d, c, candidates, p))
    got = near_duplicates.near_duplicates(docs, 80)
    assert [(r.doc_id, r.component_id) for r in got.where("not kept").collect()] == [(500, 7)]
    assert sorted(compared) == [7, 500]


def test_pairs_just_similar_enough_agree_in_enough_entries():
    bands = near_duplicates.bands_for(85)
    random_sets = np.random.Generator(np.random.PCG64(3)).integers(0, 2**64, (300, 200), dtype=np.uint64)
    agree = []
    for s in random_sets:
        ours, theirs = (near_duplicates.signature(part, bands)[1] for part in (s[:185], s[15:]))  # 170 of 200 shared
        agree.append(np.count_nonzero(ours == theirs))
    assert min(agree) >= near_duplicates.least_agreement(85)
    assert abs(np.mean(agree) / len(ours) - 0.85) < 0.01


def test_one_document_of_each_group_goes_on(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    near = [*words[:95], *(f"x{i}" for i in range(9))]  # 91 of them and 9 others: a similarity of 0.83
    docs = spark.createDataFrame(
        [(1, " ".join(words), "a"), (2, " ".join(near), "b"), (3, _text(60, 50), "c"), (3, _text(60, 50), "c"),
         (4, " ".join(words), "d"), (4, "z " + _text(61, 50), "e"), (None, "no id", "f"), (None, "no id", "f")],
        "doc_id long, text string, place string")
    kept = stages.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.place for r in kept.collect()) == ["a", "c", "e", "f", "f"]


def test_quality_measures_and_ablation(docs, rows, empty):
    got = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    for i, text in rows:
        words = [w for w in (text or "").translate({ord(c): " " for c in SPACE}).split(" ") if w]
        lines = [line for line in (text or "").split("\n") if line.strip(SPACE)]
        seen = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if seen[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert got[i].n_symbols == sum(c in "#*$%&|<>" for c in text or "")
    report = {r.rule: r for r in quality_rules.ablation(quality_rules.ledger(docs), "v1").collect()}
    assert report["too_few_words"].failed == 6 and report["symbols"].failed == 1
    assert quality_rules.ledger(empty).count() == 0


def test_repeated_lines_weigh_by_their_text(spark):
    short, long = "see the notes", " ".join(WORDS[:40])
    texts = [f"{short}\n{long}\n{short}", f"{long}\n {short}\n{long}", f"{short}\n\t\n{long}"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    repeated = [len(short.replace(" ", "")), len(long.replace(" ", "")), 0]
    assert [r.dup_line_chars for r in quality_rules.ledger(docs).orderBy("doc_id").collect()] == repeated
    assert sorted(r.doc_id for r in stages.keep_good_documents(spark, docs, "").collect()) == [0, 2]


def test_leaked_passages_with_substitutions(spark, docs, empty):
    item, short = _text(50, 40), _text(51, 12)
    found = spark.createDataFrame(
        [(1, f"{_text(52, 30)} {_changed(item, 9, 4)} {_text(53, 30)}"), (2, f"start {short.upper()}!"), (3, _text(54, 300)), (4, None)],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, short), (2, short), (3, "too short"), (4, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_passages(found, benchmark).collect()}
    assert set(got) == {(1, 1), (2, 2)}
    assert (got[2, 2].score, got[2, 2].first_word, got[2, 2].last_word) == (12, 1, 12)
    assert decontamination.benchmark_passages(empty, benchmark).count() == 0
    assert decontamination.benchmark_passages(docs, benchmark.where("false")).count() == 0


def test_a_long_text_may_repeat_a_passage_many_times(spark):
    item = " ".join(f"word{i}" for i in range(12))
    text = " ".join(f"{item} other{i} text{i}" for i in range(5000))
    found = decontamination.benchmark_passages(spark.createDataFrame([(1, text)], "doc_id long, text string"),
                                               spark.createDataFrame([(7, item)], "item_id long, text string")).first()
    assert (found.score, found.last_word - found.first_word) == (12, 11)


def test_personal_data(spark, empty):
    # All addresses and numbers are made up.
    good, _ = personal_data.pattern_spans("a@b@c.de, 1.2.3.4.5.6.7.8 9.9.9.999, 4111 1111 1111 1111, +1 (555) 010-9999.")
    assert good == [("email", 2, 8), ("ip", 10, 17), ("ip", 18, 25), ("card", 37, 56), ("phone", 58, 75)]
    assert personal_data.pattern_spans("7" * 200_000 + "@" + "x" * 200_000)[0] == []
    texts = [f"{_text(i, 12)} {personal_data._invented(kind, np.random.default_rng(i))} {_text(i + 1, 12)}"
             for i in range(60) for kind in personal_data.KINDS]
    people = spark.createDataFrame([*enumerate(texts), (900, None), (901, _text(3, 50))], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.personal_data(people).collect()}
    caught = sum(any(s.startswith(kind) for s in rows[i].spans.split(",")) for i, kind in zip(range(240), personal_data.KINDS * 60))
    assert caught >= 0.9 * 240 and rows[900].spans == rows[901].spans == ""
    assert personal_data.personal_data(empty).count() == 0


def test_tokenizing_many_texts_takes_bounded_memory():
    texts = pa.array([_text(i % 50, 300) for i in range(6000)])
    path = _tokenizer("word_bpe_49k.json")
    next(packing.token_ids(texts[:1], path))
    tracemalloc.start()
    n_tokens = sum(len(ids) for ids in packing.token_ids(texts, path))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_tokens > 6000 * 300 and texts.nbytes > 8e6 and peak < 120e6


def test_packing_places_every_token_once(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    path = _tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    many = docs.union(docs.withColumn("doc_id", F.col("doc_id") + 1000))
    pieces = packing.pack(many, path, length=256).toPandas()
    for i, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = pieces[pieces.doc_id == i].drop_duplicates("start").sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, one in pieces.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 256
    assert packing.pack(empty, path).count() == 0
    odd = ["Σίσυφος ΟΔΟΣ. don't", "", "é. ½, a..b!?", "...", "a\x1cb.\x1c c", "<|endoftext|>", None, "e\u0301.\u00a0x!", "?", "x. y", " \n", "A_ b's' c#$."]
    got = [ids.tolist() for ids in packing.token_ids(pa.array(odd), path)]
    assert got == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in odd]


def test_lattice_sums_all_segmentations(docs, rows, empty):
    pieces = subword_lattice.Pieces({"▁": 1, "▁a": 2, "a": 3, "ab": 1, "b": 2, "": 1} | {f"<{b}>": 0.01 for b in range(256)})
    p = {k: np.exp(v) for k, v in pieces.logs.items()}

    def every(word: str) -> float:
        if not word:
            return 1.0
        whole = {word[:n]: p[word[:n]] for n in range(1, len(word) + 1) if word[:n] in p}
        whole.setdefault(word[0], np.prod([p[f"<{b}>"] for b in word[0].encode()]))
        return sum(chance * every(word[len(piece):]) for piece, chance in whole.items())

    words = ["".join(word) for n in range(5) for word in itertools.product("abé", repeat=n)]
    got = pieces.log_probabilities([word.encode() for word in words])
    assert got == pytest.approx([np.log(every("▁" + word)) for word in words])
    got = {r.doc_id: r for r in subword_lattice.score_texts(docs, _tokenizer("piece_bpe_32k.model")).collect()}
    learnt = Counter()
    for i, text in [*rows, rows[6]]:
        if zlib.crc32(str(i).encode()) % 5 != 1:
            learnt.update([*_lower_words(text), b"\n"])
    total = sum(learnt.values())
    for i, text in rows:
        tokens = [*_lower_words(text), b"\n"]
        base = sum(np.log10((learnt[t] + 0.5) / (total + 0.5 * (len(learnt) + 1))) for t in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(learnt[t] > 0 for t in tokens), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert subword_lattice.score_texts(empty, _tokenizer("piece_bpe_32k.model")).count() == 0


def test_characters_spelt_in_bytes_are_learnt(spark):
    pieces = subword_lattice.Pieces({"▁": 1, "a": 1, "": 1} | {f"<{b}>": 0.001 for b in range(256)})
    words = spark.createDataFrame([(bytearray("漢".encode()), 1_000_000, True)], "word binary, c long, first boolean")
    learnt = subword_lattice._adjusted(pieces, words, 1)
    assert all(learnt.logs[f"<{b}>"] > np.log(0.2) for b in "漢".encode())


def test_url_rules_and_aliases(spark):
    link = '<link href="https://bad.example.com/x" rel="canonical">'
    pages = spark.createDataFrame(
        [(1, "http://A.bad.example.com/x?q", None), (2, "https://bad.example.com/x/", ""), (3, "http://other.test/y", link),
         (4, "http://good.test/z", '<meta http-equiv=refresh content="0; url=http://other.test/y">'), (5, None, link), (6, "no address", None)],
        "page_id long, url string, html string")
    rules = [("block", "bad.example.com", "/"), ("allow", "a.bad.example.com", "/x")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged(pages, rules).collect()}
    assert got == {1: ("a.bad.example.com", "/x", "a.bad.example.com/x", "allow"), 2: ("bad.example.com", "/x/", "bad.example.com/", "block"),
                   3: ("other.test", "/y", None, "block"), 4: ("good.test", "/z", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow")}
    allowed = url_filter.judged(pages, [*rules, ("allow", "good.test", "/")]).where("page_id = 3").first()
    assert allowed.verdict == "allow"


def test_main_text_leaves_the_frame_out(spark):
    page = ("<body><nav>menu</nav><div class='cookie-notice'>cookies</div><main><h1>Title {0}</h1><p>a &lt; b<br>c  <b>d</b>"
            "<p>own {0}</p><div><p>Same on every page</p></div><div class=comments>me too</div></main><footer>x</footer>")
    pages = spark.createDataFrame([*((i, "http://h.test/p", page.format(i)) for i in range(10)), (10, None, None), (11, "http://i.test/", "plain")],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.main_text(pages).collect()}
    want = "Title 3\na < b c d\nown 3"
    assert got[3] == (want, len(want)) and got[10] == ("", 0) and got[11] == ("plain", 5)


def test_names_of_wrappers_do_not_hide_the_article():
    story = "<article><div class='post-header'><h1>Title</h1></div><p>Story</p><div class='share'>Share</div></article>"
    for name in ("content no-sidebar", "hasSidebar", "content sidebar-right"):
        page = f"<div class='{name}'>{story}</div><div id='comments'><article class='comment'>Me too</article></div>"
        assert [b.text for b in main_text.blocks(page)] == ["Title", "Story"]
    plain = f"<div class='sidebar-left'><p>{_text(80, 40)}</p><div class='ad'>Buy</div></div><div class='menu'>Home</div>"
    assert [b.text for b in main_text.blocks(plain)] == [_text(80, 40)]


def test_url_rules_reach_pages_by_addresses_outside_the_crawl(spark):
    links = ["http://bad.test/x", "old/x", "../old/x?y=1", "/a/./old/", "fine/x", "mailto:me@bad.test"]
    pages = spark.createDataFrame([(i, f"http://h.test/a/{'b/' * (i == 2)}{i}", f"<link rel=canonical href='{link}'>")
                                   for i, link in enumerate(links)], "page_id long, url string, html string")
    redirects = spark.createDataFrame([("http://h.test/a/4", "http://bad.test/y")], "url string, target string")
    rules = [("block", "bad.test", "/"), ("block", "h.test", "/a/old")]
    got = url_filter.judged(pages, rules, redirects).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block"] * 5 + ["allow"]


def test_copies_of_a_page_are_no_frame(spark):
    page = "<div><p>Site</p></div><main><p>Story {0}</p></main>"
    texts = [*(("copies.test", 1) for _ in range(12)), *(("mixed.test", max(0, i - 190)) for i in range(200))]
    pages = spark.createDataFrame([(i, f"http://{host}/{i}", page.format(n)) for i, (host, n) in enumerate(texts)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.main_text(pages).collect()}
    assert got == {i: f"Story {n}" for i, (_, n) in enumerate(texts)}


def test_line_tokens_add_up_and_licences(spark, docs, empty):
    path = _tokenizer("byte_bpe_50k.tiktoken")
    starts, counts, crossing = token_counts.section_tokens("ab\n\n\ncé d\nx", path, "first")
    assert (starts.tolist(), counts.tolist(), crossing.tolist()) == ([0, 3, 4, 5, 10], [2, 0, 1, 3, 1], [1, 0, 0, 0, 0])
    assert token_counts.count_tokens(empty, path).count() == 0
    reworded = TEMPLATES[1][1].replace("free of charge, ", "").replace("Software", "Code")
    notices = spark.createDataFrame([(1, f"é {_text(4, 9)} {reworded} end"), (2, None), (3, _text(5, 80)), (4, "released under the MIT license")],
                                    "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(notices, TEMPLATES).collect()}
    assert set(got) == {1, 4} and got[1].license == got[4].license == "MIT" and got[4].coverage == 1
    assert (got[4].start, got[4].end) == (0, 30)


def test_repeated_licence_notices_are_all_found(spark):
    notice = "Released under the MIT License."
    gaps = [0, 3, 8, 12, 18, 30]
    texts = [f"{notice} {_text(70, gap)} {notice}" for gap in gaps]
    texts += [f"under the MIT License {_text(71, 9)} {TEMPLATES[2][1]} under the Apache License {_text(72, gap)} {TEMPLATES[2][1]}" for gap in gaps]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = Counter((r.doc_id, r.license) for r in license_scan.scan_licenses(docs, TEMPLATES).collect())
    assert all(got[i, "MIT"] == 2 and got[i + len(gaps), "Apache-2.0"] == 2 for i in range(len(gaps)))


def test_licence_versions_and_variants_keep_their_names(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
           "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    texts = {"GPL-2.0": gnu.format("General", 2), "GPL-3.0": gnu.format("General", 3), "AGPL-3.0": gnu.format("Affero General", 3),
             "LGPL-2.1": gnu.format("Lesser General", 2.1), "CC-BY-3.0": "Licensed under CC BY 3.0.", "CC-BY-4.0": "under CC BY 4.0",
             "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0.", "LicenseRef-All-Rights-Reserved": "All rights reserved."}
    docs = spark.createDataFrame([*enumerate([*texts.values(), "Released under the XYZ License."])], "doc_id long, text string")
    got = [(r.doc_id, r.license) for r in license_scan.scan_licenses(docs, TEMPLATES).orderBy("doc_id").collect()]
    assert got == [*enumerate(texts)]


def test_pipeline_steps_keep_the_columns(spark, docs, empty):
    kept = stages.keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns and kept.where("doc_id = 94").count() == 2
    assert stages.keep_one_of_each_group(spark, empty, "").columns == docs.columns
    assert stages.mask_documents(spark, kept, "").columns == docs.columns


def test_ablation_reads_the_stored_ledger(spark, docs, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(jobs, "warehouse_root", lambda _: f"{tmp_path}/warehouse")
    want = quality_rules.ablation(quality_rules.ledger(docs), quality_rules.CURRENT).collect()
    assert jobs.quality_rule_ablation(spark, str(tmp_path)).collect() == want
    monkeypatch.setattr(quality_rules, "ledger", None)  # a second measurement would fail
    assert jobs.quality_rule_ablation(spark, str(tmp_path)).collect() == want
    assert "documents" not in "".join(jobs.stored_ledger(spark, str(tmp_path)).inputFiles())


def test_a_very_long_text_is_decoded_by_itself(monkeypatch):
    pick = np.random.default_rng(1)
    sizes = [3, 90, 5, 0, 4000, 7, 88]
    texts = [pick.integers(0, char_tagger.N_CHARS, n).astype(np.int16) for n in sizes]
    tagger = char_tagger.train(pick.integers(0, char_tagger.N_CHARS, (20, 8)), pick.integers(0, 3, (20, 8)), 3, steps=2)
    want = tagger.tags(texts, 8)
    groups, decode = [], char_tagger.CharTagger._best_paths

    def decoded(self, scores):
        groups.append([len(s) for s in scores])
        return decode(self, scores)

    monkeypatch.setattr(char_tagger, "TOGETHER", 200)
    monkeypatch.setattr(char_tagger.CharTagger, "_best_paths", decoded)
    got = tagger.tags(texts, 8)
    assert groups == [[3, 5, 7], [88, 90], [4000]] and all((a == b).all() for a, b in zip(got, want))
