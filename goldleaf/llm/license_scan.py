"""Find licence notices in documents, also reworded or with words left out.

Winnowing keeps a few fingerprints of each template, and an inverted index over them picks the templates a document may
hold and where.  A banded alignment there says which words match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from goldleaf.llm.words import PUNCTUATION, located_words, mixed, slices

#: Words in a fingerprint, and how many neighbouring ones winnowing keeps one of: four equal words in a row are always found.
RUN = 3
WINDOW = 2
#: How far an alignment may stray from the place of the fingerprint, in words.
BAND = 12
LEAST_COVERAGE = 0.8


def _runs(words: np.ndarray) -> np.ndarray:
    """A hash for each run of ``RUN`` words."""
    out = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
    for i in range(RUN):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(out)]
    return mixed(out)


def winnowed(words: np.ndarray) -> list[tuple[int, int]]:
    """The fingerprints of a text with their places: the least hash of every window of runs."""
    runs = _runs(words)
    kept = {i + int(np.argmin(runs[i:i + WINDOW])) for i in range(max(1, len(runs) - WINDOW + 1))} if len(runs) else set()
    return [(int(runs[i]), i) for i in sorted(kept)]


def aligned(template: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Align a template with the words near place ``shift``: equal words, and the first and last place of them.

    The alignment is local and stays within ``BAND`` words of the straight line; an equal word earns two, one that differs
    or is missing on either side costs one.
    """
    n, width = len(template), 2 * BAND + 1
    score = np.zeros((n + 1, width + 1), np.int32)
    steps = np.arange(width)
    places = shift - BAND + steps
    for i in range(1, n + 1):
        at = places + i - 1
        inside = (at >= 0) & (at < len(words))
        equal = inside & (words[np.clip(at, 0, len(words) - 1)] == template[i - 1])
        best = np.maximum(np.maximum(score[i - 1, :width] + np.where(equal, 2, -1), score[i - 1, 1:] - 1), 0)
        score[i, :width] = np.maximum.accumulate(best + steps) - steps
    i, j = np.unravel_index(int(score[:, :width].argmax()), (n + 1, width))
    matched, first, last = 0, -1, -1
    while i > 0 and score[i, j] > 0:
        at = int(places[j]) + i - 1
        equal = 0 <= at < len(words) and words[at] == template[i - 1]
        if score[i, j] == score[i - 1, j] + (2 if equal else -1):
            if equal:
                matched, first, last = matched + 1, at, max(last, at)
            i -= 1
        elif j < width - 1 and score[i, j] == score[i - 1, j + 1] - 1:
            i, j = i - 1, j + 1
        elif j > 0:
            j -= 1
        else:
            break
    return matched, first, last


def _coded(texts: list[str]) -> list[np.ndarray]:
    """The hashed words of each text."""
    coded: list[np.ndarray] = []
    for _, offsets, chars in slices(pa.array(texts, pa.string())):
        words, starts, _ = located_words(offsets, chars, PUNCTUATION)
        coded += np.split(words, np.searchsorted(starts, offsets)[1:-1])
    return coded


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of a phrase stand side by side somewhere."""
    return any(np.array_equal(words[i:i + len(phrase)], phrase) for i in np.flatnonzero(words == phrase[0]))


def scan_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]]) -> DataFrame:
    """Find the notices of ``templates`` (name, wording) in every text of ``docs`` (``doc_id``, ``text``).

    Returns a row per notice found: ``doc_id``, ``license``, ``template`` (its number), ``matched`` (equal words),
    ``coverage`` (their share of the template), and ``start`` and ``end``, the characters between the first and the last equal
    word.  Case and punctuation don't matter.  Matches need a coverage of 0.8 and the template's words in brackets just so; of those that overlap, the one with most
    equal words stays.  Null and empty texts give no rows, repeated rows give theirs again.  The templates are few and travel with the tasks.
    """
    templates = list(templates)
    names = [name for name, _ in templates]
    coded = _coded([text for _, text in templates])
    exact = [_coded(re.findall(r"\[([^]]*)\]", text)) for _, text in templates]
    index = defaultdict(list)
    for number, words in enumerate(coded):
        for run, at in winnowed(words):
            index[run].append((number, at))
    known = np.array(sorted(index), dtype=np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, offsets, chars in slices(batch.column("text")):
                words, starts, ends = located_words(offsets, chars, PUNCTUATION)
                runs = _runs(words)
                slot = np.minimum(np.searchsorted(known, runs), len(known) - 1)
                hits = np.flatnonzero(known[slot] == runs)
                bounds = np.searchsorted(starts, offsets)
                by_text = np.searchsorted(bounds, hits, side="right") - 1
                for k in np.unique(by_text):
                    a, b = bounds[k], bounds[k + 1]
                    for number, matched, p, q in _notices(words[a:b], runs[hits[by_text == k]], hits[by_text == k] - a):
                        chars_before = lambda end: int(((chars[offsets[k]:end] & 0xC0) != 0x80).sum())
                        rows.append((batch.column("doc_id")[first + int(k)].as_py(), names[number], number, matched,
                                     matched / len(coded[number]), chars_before(starts[a + p]), chars_before(ends[a + q])))
            columns = list(zip(*rows)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def _near(number: int, words: np.ndarray, shift: int) -> Iterator[tuple[int, int, int, int]]:
        """All notices of a template near place ``shift``: the words beside each match are aligned again."""
        least = LEAST_COVERAGE * len(coded[number])
        parts = [(max(0, shift - BAND), min(len(words), shift + len(coded[number]) + BAND))]
        while parts:
            low, high = parts.pop()
            if high - low < least:
                continue
            matched, p, q = aligned(coded[number], words[low:high], shift - low)
            if matched:
                parts += [(low, low + p), (low + q + 1, high)]
            if matched >= least and all(_holds(words[low + p:low + q + 1], phrase) for phrase in exact[number]):
                yield number, matched, low + p, low + q

    def _notices(words: np.ndarray, runs: np.ndarray, places: np.ndarray) -> list[tuple[int, int, int, int]]:
        found: defaultdict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        tried = set()
        for run, place in zip(runs.tolist(), places.tolist()):
            for number, at in index[run]:
                if (number, place - at) in tried or any(p <= place <= q for _, _, p, q in found[number]):
                    continue
                tried.add((number, place - at))
                found[number] += _near(number, words, place - at)
        kept: list[tuple[int, int, int, int]] = []
        for notice in sorted(chain(*found.values()), key=lambda f: (-f[1], f[1] / -len(coded[f[0]]), f[2], f[0])):
            if all(notice[3] < p or notice[2] > q for _, _, p, q in kept):
                kept.append(notice)
        return sorted(kept, key=lambda f: f[2])

    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("template", pa.int64()), ("matched", pa.int64()),
                        ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, license string, template long, matched long, coverage double, start long, end long")
