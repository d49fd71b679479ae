"""Pack tokenized documents into training sequences of a fixed length with little padding.

Only the histogram of piece lengths is needed to plan.  Combinations of two or three lengths that fill
a sequence exactly are weighted by non-negative least squares against the histogram, rounded, and what is
left is packed greedily.  The plan says how often each combination is used; a piece finds its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from goldleaf.llm.storage import written
from goldleaf.llm.words import lower_case, slices, word_places

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Combinations offered to the least squares solver, and its steps.
COMBINATIONS = 20_000
STEPS = 300

#: Words whose tokens a Python worker remembers, and as many earlier ones: some 50 to 100 MB.
_CACHED_WORDS = 250_000
#: Texts are tokenized in slices of about this many bytes; the arrays for one take some 30 times as much.
_SLICE_BYTES = 1 << 21
#: Words encoded in one call, since the tokenizer keeps much more than the ids until it returns.
_ENCODED_WORDS = 10_000
_WORD_BYTES = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])
_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_PUNCTUATION = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


class _WordIds:
    """The token ids of words, as little-endian 32-bit numbers; those of words met lately are remembered."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        self._latest: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}
        upper, lower = (tokenizer.encode(letters, add_special_tokens=False).ids for letters in (ascii_uppercase, ascii_lowercase))
        self.ignores_case = upper == lower

    def of(self, words: list[str]) -> list[bytes]:
        """The ids of each of some different words."""
        if len(self._latest) >= _CACHED_WORDS:
            # Words in use come back from the earlier ones; the others are forgotten.
            self._earlier, self._latest = self._latest, {}
        latest, earlier = self._latest, self._earlier
        found = [latest.get(word) for word in words]
        new = []
        for place in [k for k, ids in enumerate(found) if ids is None]:
            ids = earlier.get(words[place])
            if ids is None:
                new.append(place)
            else:
                found[place] = latest[words[place]] = ids
        for first in range(0, len(new), _ENCODED_WORDS):
            places = new[first:first + _ENCODED_WORDS]
            encoded = self._tokenizer.encode_batch_fast([words[k] for k in places], add_special_tokens=False)
            for place, word in zip(places, encoded):
                found[place] = latest[words[place]] = struct.pack(f"<{len(word)}I", *word.ids)
        return found


@lru_cache(maxsize=2)
def _word_ids(path: str) -> _WordIds:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return _WordIds(tokenizer)


def _words(offsets: np.ndarray, chars: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of a slice of texts, and where each text's words begin (one entry more than texts).

    Texts are cut at white space and also before the ASCII punctuation that ends a word, where a tokenizer whose tokens
    never span white space always cuts; so there are fewer different words.
    """
    inside = _WORD_BYTES[chars]
    starts, ends = word_places(offsets, inside)
    other = np.flatnonzero(~_PUNCTUATION[chars])
    last = other[np.maximum(np.searchsorted(other, ends) - 1, 0)] if len(other) else np.full(len(ends), -1)
    cut = (last >= starts) & (last + 1 < ends)
    cut[cut] = _LETTERS[chars[last[cut]]]
    before = np.zeros(len(chars) + 1, np.int32)
    np.cumsum(inside, out=before[1:])
    places = np.sort(np.concatenate([before[starts], before[last[cut] + 1], before[-1:]]))
    words = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(chars[inside]))
    return words, np.searchsorted(places, before[offsets])


def token_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The token ids of each text by a tokenizer whose tokens never span white space; each different word is encoded once."""
    known = _word_ids(path)
    for _, offsets, chars in slices(texts, _SLICE_BYTES):
        words, begins = _words(offsets, lower_case(chars) if known.ignores_case else chars)
        words = words.dictionary_encode()
        ids = known.of(words.dictionary.to_pylist())
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first, codes = np.cumsum(length) - length, words.indices.to_numpy()
        ends = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(length[codes], out=ends[1:])
        # A word's ids lie together among those of all different words: shift each place by where its word's ids begin.
        shift = np.repeat(first[codes] - ends[:-1], length[codes])
        tokens = np.frombuffer(b"".join(ids), "<u4")[shift + np.arange(ends[-1])]
        begins = ends[begins]
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            yield tokens[a:b]


def _cutter(path: str, length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), [0] * (length + 1)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), token_ids(batch.column("text"), path)):
                total = len(ids) + 1
                for start in range(0, total, length):
                    n = min(length, total - start)
                    check = zlib.crc32(ids[start:start + n])
                    if start + n == total:
                        check = zlib.crc32(end, check)
                    rows.append((doc_id, start, n, check, total, part, seen[n]))
                    seen[n] += 1
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_PIECES)
    return cut


_PIECES = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"]


def _fillings(counts: np.ndarray, full: int) -> np.ndarray:
    """Rows of two or three lengths (0 for none) that occur and add up to ``full``, the most frequent first."""
    lengths = np.flatnonzero(counts)
    pairs = lengths[(lengths <= full - lengths) & (counts[full - lengths] > 0)]
    rows = [np.stack([pairs, full - pairs, np.zeros_like(pairs)], axis=1)]
    common = lengths[np.argsort(-counts[lengths], kind="stable")]
    found = len(pairs)
    for a in common:
        b = lengths[lengths <= full - a - 1]
        c = full - a - b
        keep = (counts[c] > 0) & (b <= c)
        rows.append(np.sort(np.stack([np.full(keep.sum(), a), b[keep], c[keep]], axis=1), axis=1)[:, ::-1])
        found += keep.sum()
        if found > COMBINATIONS:
            break
    return np.unique(np.concatenate(rows), axis=0)


def repeats(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each combination so that their lengths come near ``counts``, by non-negative least squares.

    Multiplicative steps keep the solution positive; each also lowers the distance.
    """
    n = np.zeros(len(combinations)) + counts.sum() / max(1, 3 * len(combinations))
    used = combinations > 0

    def totals(x: np.ndarray) -> np.ndarray:
        return np.bincount(combinations[used], weights=np.repeat(x, used.sum(axis=1)), minlength=len(counts))

    wanted = (counts[combinations] * used).sum(axis=1)
    for _ in range(STEPS):
        n *= wanted / np.maximum((totals(n)[combinations] * used).sum(axis=1), 1e-12)
    return n


def plan(counts: np.ndarray) -> list[tuple[int, tuple[int, ...]]]:
    """How often to use which combination of lengths, so that every piece of the histogram ``counts`` is placed once."""
    full, left = len(counts) - 1, counts.copy()
    out = [(int(left[full]), (full,))] if left[full] else []
    left[full] = 0
    combinations = _fillings(left, full)
    if len(combinations):
        solved = repeats(combinations, left.astype(float))
        for k in np.argsort(-solved, kind="stable"):
            lengths = [int(x) for x in combinations[k] if x]
            fit = min(left[x] // lengths.count(x) for x in lengths)
            times = min(int(round(solved[k])), int(fit))
            if times:
                out.append((times, tuple(lengths)))
                for x in lengths:
                    left[x] -= times
    while left.any():
        lengths, room = [], full
        rest = left.copy()
        while room and rest[1:room + 1].any():
            longest = int(np.flatnonzero(rest[:room + 1])[-1])
            lengths.append(longest)
            rest[longest] -= 1
            room -= longest
        used = np.bincount(lengths, minlength=len(left))
        times = int((left[used > 0] // used[used > 0]).min())
        out.append((times, tuple(lengths)))
        left -= times * used
    return out


def pack(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all of ``docs`` (``doc_id``, ``text``) into sequences of at most ``length`` tokens.

    ``tokenizer`` is the file of a tokenizer whose tokens never span white space; it must be readable by every
    executor.  Each document gets an end token (id 2) and is cut only if it is longer than a sequence.
    Returns per piece ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` of
    its ids as little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A null or
    empty text is one end token; each row counts as a document, even if it repeats another.

    The driver sees the histogram of lengths only, and the plan grows with the number of lengths, not of documents.
    """
    pieces = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cutter(tokenizer, length), ", ".join(f"{name} long" for name in _PIECES)), "packing")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(length + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    # The pieces of one length are numbered through all parts; the plan deals them out in that order.
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    first = by_part.select("length", "part", before.alias("before"))
    ranked = pieces.join(first, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    slots = docs.sparkSession.createDataFrame(
        _slots(plan(counts), length), "length long, slots array<struct<up_to: long, sequence: long, offset: long>>")
    # The slots of a length are sorted: the piece's is the first that ends after its rank.
    slot = F.get(F.filter("slots", lambda s: s["up_to"] > F.col("rank")), F.lit(0))
    return (ranked.join(F.broadcast(slots), "length").withColumn("slot", slot)
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("slot.sequence") + F.col("rank")).alias("sequence_id"), F.col("slot.offset").alias("offset")))


def _slots(planned: list[tuple[int, tuple[int, ...]]], length: int) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """For each length its ranges of ranks: where a range ends, what to add to a rank for its sequence, and the offset."""
    taken: dict[int, int] = {}
    out: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for times, lengths in planned:
        offset = 0
        for n in lengths:
            rank = taken.get(n, 0)
            out.setdefault(n, []).append((rank + times, sequence - rank, offset))
            taken[n] = rank + times
            offset += n
        sequence += times
    return list(out.items())
