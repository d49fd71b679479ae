"""Count the tokens of each section of a document from one encoding of the whole text.

Encoding sections one by one gives other tokens than training will see.  Here the text is encoded once, every
token gets its place, and the places are joined with the sections' ranges.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: How the public byte-level vocabularies cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RULES = ("first", "last")


@lru_cache(maxsize=2)
def _encoder(path: str):
    """The encoder of a file of ranks, and the length in bytes of each of its tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def section_tokens(text: str, path: str, rule: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line of a text (its line break included) where it begins, its tokens, and those that cross its borders.

    Places count characters.  A token that crosses a border belongs to the section of its first byte, or of its last.
    """
    encoder, sizes = _encoder(path)
    data = np.frombuffer(text.encode(), np.uint8)
    begins = np.concatenate([[0], np.flatnonzero(data == 10) + 1])
    begins = begins[(begins < len(data)) | (begins == 0)]
    ends = np.cumsum(sizes[encoder.encode_ordinary(text)])
    first = np.searchsorted(begins, np.concatenate([[0], ends])[:-1], side="right") - 1
    last = np.searchsorted(begins, ends - 1, side="right") - 1
    owner, crossing = (first if rule == "first" else last), first != last
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    n = len(begins)
    return before[begins], np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def count_tokens(docs: DataFrame, vocabulary: str, rule: str = "first") -> DataFrame:
    """Count tokens per line of every text of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is a file of byte-level ranks.  Returns per row and line ``doc_id``, ``section`` (from 0),
    ``start`` (characters before it), ``n_tokens`` and ``n_crossing`` (those of them that reach into another line, which
    ``rule`` gives to the line where they begin, ``first``, or end, ``last``).  The lines of a text add up to the tokens
    of the whole.  A null or empty text has one line without tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [section_tokens(text.as_py() or "", vocabulary, rule) for text in batch.column("text")]
            sizes = [len(starts) for starts, _, _ in found]
            if not found:
                continue
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                 pa.array(np.concatenate([np.arange(n) for n in sizes])),
                 *(pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*found))],
                names=["doc_id", "section", "start", "n_tokens", "n_crossing"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, section long, start long, n_tokens long, n_crossing long")
