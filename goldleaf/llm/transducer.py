"""A sorted vocabulary as a minimal acyclic transducer: it reads a word byte by byte and gives the word's place in the order.

Words share the states of equal beginnings and of equal endings.  An edge carries the number of words that come before
those it leads to, so the numbers along a word add up to its place.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass
class Transducer:
    """Edges sorted by state and byte (``edges`` = 256 * state + byte), and for each state whether a word may end there."""

    edges: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    final: np.ndarray
    start: int

    def places(self, words: pa.Array) -> np.ndarray:
        """The place of each of ``words`` in the vocabulary, -1 for others.  All words move on by one byte at a time."""
        _, offsets, data = words.buffers()
        ends = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        at, ends = ends[:-1].copy(), ends[1:]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        out = np.full(len(words), -1, np.int64)
        active, state, total = np.arange(len(words)), np.full(len(words), self.start), np.zeros(len(words), np.int64)
        while len(active):
            done = at[active] == ends[active]
            accepted = done & self.final[state]
            out[active[accepted]] = total[accepted]
            active, state, total = active[~done], state[~done], total[~done]
            wanted = state * 256 + data[at[active]]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            known = self.edges[edge] == wanted if len(self.edges) else np.zeros(len(active), bool)
            active, edge = active[known], edge[known]
            state, total = self.targets[edge], total[known] + self.outputs[edge]
            at[active] += 1
        return out


def build(words: Sequence[bytes]) -> Transducer:
    """The smallest transducer for ``words``, which must be sorted and distinct.

    Of the last word added, the states are still open, as the next word may share them.  Once a word has left them they never
    change again, and an equal state that exists already takes their place.
    """
    known: dict[tuple, int] = {}
    edges: list[int] = []
    targets: list[int] = []
    outputs: list[int] = []
    final: list[bool] = []
    below: list[int] = []
    path: list[list] = [[False]]  # per open state: may a word end there, then byte and target of each edge

    def closed(state: list) -> int:
        signature = tuple(state)
        number = known.get(signature)
        if number is None:
            number = known[signature] = len(final)
            count = int(state[0])
            for byte, target in zip(state[1::2], state[2::2]):
                edges.append(256 * number + byte)
                targets.append(target)
                outputs.append(count)
                count += below[target]
            final.append(state[0])
            below.append(count)
        return number

    def close(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            last = closed(path.pop())
            path[-1] += (word[len(path) - 1], last)

    before = b""
    for word in words:
        close(len(os.path.commonprefix([before, word])), before)
        path += [[False] for _ in range(len(word) + 1 - len(path))]
        path[-1][0] = True
        before = word
    close(0, before)
    start = closed(path[0])
    return Transducer(*(np.array(x, np.int64) for x in (edges, targets, outputs)), np.array(final, bool), start)
