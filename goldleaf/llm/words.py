"""Hash the words of many texts at once with numpy, straight from Arrow string buffers.

A word is a run of characters other than space and the ASCII control characters 9 to 13;
the letters A-Z count as a-z.  Both rules concern single bytes only, so they can be applied
to UTF-8 without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: The words of a Spark string column by the same rule: split on this, then drop empty strings.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"

#: Texts are hashed in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: For comparisons that ignore punctuation: every ASCII character but letters and digits ends a word.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_case(chars: np.ndarray) -> np.ndarray:
    """The bytes of UTF-8 texts with A-Z lower-cased."""
    return _LOWER[chars]


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _room(n: int) -> int:
    """The next power of two, so that few tables of powers are ever made."""
    return 1 << max(10, int(n).bit_length())


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into parts of bounded size: first index, offsets from 0, bytes.  Nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    chars = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, ends[first:last + 1] - ends[first], chars[ends[first]:ends[last]]
        first = last


def hashed_words(offsets: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of a slice, and where each text's words begin (one entry more than texts)."""
    hashes, starts, _ = located_words(offsets, chars, _IS_SPACE)
    return hashes, np.searchsorted(starts, offsets)


def word_places(offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first byte and end of every run of bytes that are ``inside`` a word."""
    before = np.zeros(len(inside) + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(inside) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    return starts, np.flatnonzero(inside & ~after[1:]) + 1


def lowered_words(offsets: np.ndarray, chars: np.ndarray, letters: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Every run of bytes in the table ``letters``, with A-Z lower-cased, and the text of the slice that it lies in."""
    inside = letters[chars]
    starts, ends = word_places(offsets, inside)
    places = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(ends - starts, out=places[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(lower_case(chars[inside])))
    return words, np.searchsorted(offsets, starts, side="right") - 1


def located_words(offsets: np.ndarray, chars: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte and end of every run of bytes that aren't in the table ``separators``."""
    starts, ends = word_places(offsets, ~separators[chars])
    room = _room(len(chars) + 1)
    total = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[chars]] * _powers(_BASE, room)[:len(chars)], out=total[1:])
    return mixed((total[ends] - total[starts]) * _powers(_BASE_INVERSE, room)[starts]), starts, ends


def hashed_shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct hashes, sorted, of a text's runs of ``width`` words; a shorter text is one run, an empty one none."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    runs = max(1, len(words) - width + 1)
    total = np.zeros(runs, dtype=np.uint64)
    for i in range(min(width, len(words))):
        total = total * np.uint64(_BASE) + words[i:i + runs]
    return np.unique(mixed(total + np.uint64(min(width, len(words)))))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """:func:`hashed_shingles` of every text, in order."""
    for _, offsets, chars in slices(texts):
        words, begins = hashed_words(offsets, chars)
        for a, b in zip(begins[:-1], begins[1:]):
            yield hashed_shingles(words[a:b], width)
