"""Score texts by a unigram model of word pieces, summed over every way to cut a word into pieces.

The pieces are those of a public vocabulary.  Its scores give the first weights, which expected
counts over the corpus then adjust.  A piece never spans white space, so a text's probability is the
product of its words' and each distinct word is worked out once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from goldleaf.llm import transducer
from goldleaf.llm.storage import written
from goldleaf.llm.words import lowered_words, slices

#: Rounds of adjusting the weights to the corpus.
ROUNDS = 1
#: Texts whose words share one dictionary, in bytes; a task holds one such block at a time.
BLOCK_BYTES = 32 << 20

_WORD_BYTES = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])

_START = "▁"
_END = ""


class Pieces:
    """The natural logarithm of each piece's probability; the empty piece ends a text.

    All words of a batch are worked out together: a transducer of the pieces finds the places where they fit, and every place in
    a word then takes the probability of all ways that lead there.
    """

    def __init__(self, weights: dict[str, float]):
        total = sum(weights.values())
        self.logs = {piece: math.log(w / total) for piece, w in weights.items()}
        self._names = sorted((piece for piece in self.logs if piece), key=str.encode)
        self._weights = np.array([self.logs[piece] for piece in self._names] + [0.0])
        self._machine = transducer.build([piece.encode() for piece in self._names])
        self._bytes = np.array([self.logs[f"<{b}>"] for b in range(256)])

    @classmethod
    def from_vocabulary(cls, path: str) -> Pieces:
        """Weights from a vocabulary whose scores are negative ranks: a piece's frequency falls as one over its rank."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        weights = {model.id_to_piece(i): 1 / (10 - model.get_score(i)) for i in ids}
        rare = min(weights.values())
        return cls(weights | {f"<{byte}>": rare / 100 for byte in range(256)} | {_END: rare * 100})

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """The probability of each word over all its segmentations."""
        return _Lattice(self, words).forward()

    def expected(self, words: list[bytes], times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each piece, by number, and each byte is expected if ``words`` occur so many ``times``.

        A character that is no piece is spelt in bytes.
        """
        return _Lattice(self, words).expected(times)

    def named(self, counts: np.ndarray, spelt: np.ndarray) -> dict[str, float]:
        """The pieces of :meth:`expected` that were found."""
        found = {self._names[i]: float(counts[i]) for i in np.flatnonzero(counts)}
        for b in np.flatnonzero(spelt):
            found[f"<{b}>"] = found.get(f"<{b}>", 0.0) + float(spelt[b])
        return found


class _Lattice:
    """The pieces that fit into each of some words: where they begin and end, their number (the last for spelt characters) and weight."""

    def __init__(self, pieces: Pieces, words: list[bytes]):
        self._pieces = pieces
        # Every word is followed by one byte, so that a word's end is a place of its own.
        texts = [_START.encode() + word + b"\n" for word in words]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        length = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(length) - 1
        self.begins = self.ends + 1 - length
        #: The place in its word of every byte.
        self.depth = np.arange(len(self.data)) - np.repeat(self.begins, length)
        machine = pieces._machine
        characters = np.flatnonzero((self.data & 0xC0) != 0x80)
        start = at = characters[self.data[characters] != 10]
        following = np.append(characters, len(self.data))[1:][self.data[characters] != 10]
        state, number = np.full(len(start), machine.start), np.zeros(len(start), np.int64)
        single = np.zeros(len(self.data), bool)
        next_character = np.zeros(len(self.data), np.int64)
        next_character[start] = following
        found = []
        while len(at):
            wanted = state * 256 + self.data[at]
            edge = np.minimum(np.searchsorted(machine.edges, wanted), len(machine.edges) - 1)
            known = machine.edges[edge] == wanted
            start, at, edge = start[known], at[known] + 1, edge[known]
            state, number = machine.targets[edge], number[known] + machine.outputs[edge]
            final = machine.final[state]
            found.append((start[final], at[final], number[final]))
            single[start[final & (at == next_character[start])]] = True
        spelt = np.flatnonzero((next_character > 0) & ~single)
        found.append((spelt, next_character[spelt], np.full(len(spelt), len(pieces._names))))
        self.start, self.end, self.number = (np.concatenate(part) for part in zip(*found))
        self.weight = pieces._weights[self.number]
        self.spelling = np.append(0.0, np.cumsum(pieces._bytes[self.data]))
        own = self.number == len(pieces._names)
        self.weight[own] = self.spelling[self.end[own]] - self.spelling[self.start[own]]

    def _sums(self, at: np.ndarray, other: np.ndarray, order: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For every place the logarithm of the sum over the pieces ``at`` it, taking ``other`` ends in the given order of depth."""
        out = np.full(len(self.data), -np.inf)
        out[first] = 0.0
        at, other, weight, depth = at[order], other[order], self.weight[order], self.depth[at[order]]
        levels = np.append(np.flatnonzero(np.append(True, depth[1:] != depth[:-1])), len(depth)) if len(depth) else [0]
        for a, b in zip(levels[:-1], levels[1:]):
            place = at[a:b]
            new = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            out[place[new]] = np.logaddexp.reduceat(weight[a:b] + out[other[a:b]], new)
        return out

    def _ahead(self) -> np.ndarray:
        return self._sums(self.end, self.start, np.lexsort((self.end, self.depth[self.end])), self.begins)

    def forward(self) -> np.ndarray:
        """The probability of each word, from its beginning on."""
        return self._ahead()[self.ends]

    def expected(self, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ahead = self._ahead()
        behind = self._sums(self.start, self.end, np.lexsort((self.start, -self.depth[self.start])), self.ends)
        word = np.searchsorted(self.ends, self.start)
        share = np.exp(ahead[self.start] + self.weight + behind[self.end] - ahead[self.ends[word]]) * times[word]
        counts = np.bincount(self.number, share, len(self._pieces._names) + 1)
        own = np.flatnonzero(self.number == len(self._pieces._names))
        width = self.end[own] - self.start[own]
        within = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        spelt = np.bincount(self.data[np.repeat(self.start[own], width) + within], np.repeat(share[own], width), 256)
        return counts[:-1], spelt


_BLOCKS = pa.schema([("block", pa.int64()), ("id", pa.int64()), ("held_out", pa.bool_()), ("data", pa.binary()),
                     ("n", pa.int64())])


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct words of each block of texts.

    Gives two sorts of rows: a text with its words' numbers (``n`` null), and a number's word with how often the block's
    training texts use it.
    """
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        ids = batch.column("doc_id")
        for first, offsets, chars in slices(batch.column("text"), BLOCK_BYTES):
            words, text = lowered_words(offsets, chars, _WORD_BYTES)
            words = words.dictionary_encode()
            codes, n = words.indices.to_numpy(), len(offsets) - 1
            out = held[first:first + n]
            used = np.bincount(codes[~out[text]], minlength=len(words.dictionary))
            ends = (4 * np.searchsorted(text, np.arange(n + 1))).astype(np.int32)
            coded = pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(codes.astype(np.int32))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), ids.slice(first, n), pa.array(out), coded, pa.nulls(n, pa.int64())], schema=_BLOCKS)
            n = len(words.dictionary)
            if n:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, block)), pa.array(np.arange(n)), pa.nulls(n, pa.bool_()),
                     words.dictionary.cast(pa.binary()), pa.array(used.astype(np.int64))], schema=_BLOCKS)
            block += 1


def _adjusted(pieces: Pieces, words: DataFrame, n_texts: int) -> Pieces:
    """Weights by the expected counts over all training words; the old ones count as one text more."""
    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, spelt = 0.0, 0.0
        for batch in batches:
            if batch.num_rows:
                more = pieces.expected(batch.column("word").to_pylist(), batch.column("c").to_numpy())
                counts, spelt = counts + more[0], spelt + more[1]
        known = pieces.named(counts, spelt) if np.ndim(counts) else {}
        yield pa.RecordBatch.from_pydict({"piece": list(known), "n": list(known.values())},
                                         schema=pa.schema([("piece", pa.string()), ("n", pa.float64())]))

    found = (words.where("first and c > 0").select("word", "c").mapInArrow(expected, "piece string, n double")
             .groupBy("piece").agg(F.sum("n").alias("n")))
    counts = {row["piece"]: row["n"] for row in found.collect()}  # at most one row per piece of the vocabulary
    counts[_END] = n_texts
    return Pieces({piece: counts.get(piece, 0.0) + 1000 * math.exp(w) for piece, w in pieces.logs.items()})


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) by word counts and by the piece model.

    ``vocabulary`` is a SentencePiece file.  Both models learn from the texts whose id, written out, has a
    CRC-32 that leaves another remainder than 1 when divided by 5.  Tokens are words (A-Z lower-cased, cut at ASCII
    white space) and one end per text.  Returns per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (sum of the logarithms to base 10 of smoothed word frequencies) and
    ``score`` (that of the text's probability under the piece model).  A null text counts as
    empty; a row without an id is a training text.

    Words are exchanged per block of texts, not per text, so a frequent word costs one row a block.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    coded = written(docs.select(F.col("doc_id").cast("long"), "text", held.alias("held_out")).mapInArrow(
        _coded, "block long, id long, held_out boolean, data binary, n long"), "lattice")
    texts, used = coded.where("n is null"), coded.where("n is not null")
    same = Window.partitionBy("word")
    words = written(used.select("block", "id", F.col("data").alias("word"), "n").select(
        "block", "id", "word", F.sum("n").over(same).alias("c"),
        (F.row_number().over(same.orderBy("block")) == 1).alias("first")), "lattice")
    ends = texts.where("not held_out").count()
    seen = words.where("first and c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = seen[0] + ends, seen[1] + (ends > 0)
    pieces = Pieces.from_vocabulary(vocabulary)
    for _ in range(ROUNDS if train_tokens else 0):
        pieces = _adjusted(pieces, words, ends)

    def marginal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").dictionary_encode()  # equal words stand together
            logs = pieces.log_probabilities(words.dictionary.to_pylist())[words.indices.to_numpy()]
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("id"), batch.column("c"), pa.array(logs, pa.float64())],
                                             names=["block", "id", "c", "log_p"])

    def frequency(c):
        return np.log10((c + 0.5) / (train_tokens + 0.5 * (distinct + 1)))

    def add_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        c, log_p = np.zeros(len(words) + 1, np.int64), np.zeros(len(words) + 1)
        at = words.column("id").to_numpy()
        c[at], log_p[at] = words.column("c").to_numpy(), words.column("log_p").to_numpy() / math.log(10)
        logs, end, rows = frequency(c), float(frequency(ends)), []
        for codes in texts.column("data"):
            codes = np.frombuffer(codes.as_py(), np.int32)
            rows.append((len(codes) + 1, int((c[codes] > 0).sum()) + (ends > 0), train_tokens, float(logs[codes].sum()) + end,
                         float(log_p[codes].sum()) + pieces.logs[_END] / math.log(10)))
        return pa.table([texts.column("doc_id"), texts.column("held_out"), *map(pa.array, zip(*rows))],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    fetched = words.select("block", "id", "word", "c").mapInArrow(marginal, "block long, id long, c long, log_p double")
    texts = texts.select(F.col("block").alias("of"), F.col("id").alias("doc_id"), F.col("held_out").alias("held_out"),
                         F.col("data").alias("data"))
    return (texts.groupBy("of").cogroup(fetched.groupBy("block")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
