"""What conversations share: every beginning that one or more of them have, as the nodes of a prefix tree.

Conversations that begin alike can share the work on their common turns, for example in a cache of a model's
states.  The tree tells how many tokens that saves at every turn.

Conversations are dealt out over range shards in the order of their turns, so those that begin alike lie side by
side.  In a shard, turns are numbers in a padded matrix with a row per conversation; the columns in which sorted
neighbours first differ mark where nodes start, and all nodes of a depth are summed up at once.  Only a beginning that
runs over the border of two shards needs more: its parts are added up afterwards.  As one conversation may occur very
often, its copies are dealt out by id too.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from goldleaf.llm.storage import cut, written

#: Turns of a shard, on average, and columns of the padded matrix held at a time.
SHARD_TURNS = 200_000
COLUMNS = 64

#: Bytes of a turn's digest, and of the parts in which long lists of ids are hashed.
TURN = 16
PART_BYTES = 8192

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                    *((name, pa.int64()) for name in _SUMS), ("ends_sha256", pa.string()),
                    ("node", pa.binary()), ("parent", pa.binary()), ("place", pa.int64()), ("ends", pa.binary())])
_NODES_SQL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
              "ends_sha256 string, node binary, parent binary, place long, ends binary")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All distinct beginnings of ``conversations`` (``conv_id`` long, ``turns`` array of structs with ``role`` and ``text``).

    Returns a row per node: ``conv_id``, the smallest id of its conversations; ``depth``, its turns; ``parent_conv_id``, the
    same id of the beginning one turn shorter (null for the root); ``n_convs``; ``n_children``; ``n_leaves``, the nodes below it,
    or itself, that nothing continues; ``saved_tokens``, the bytes of text that sharing saves from its last turn on; and
    ``ends_sha256`` of the ids, ascending and comma-joined, of the conversations that end there.

    Null turns, roles and texts count as empty ones, and a conversation without turns belongs to the root only.  Rows that repeat
    an id count as conversations of their own; other columns are ignored.  No conversations have no nodes.  A single
    conversation must fit into the memory of a task.
    """
    role, text = (lambda t, name=name: F.coalesce(t[name], F.lit("")) for name in ("role", "text"))
    digest = lambda t: F.md5(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = cut(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.octet_length(text(t))).alias("sizes")))
    total = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = cut(paths.repartitionByRange(1 + total // SHARD_TURNS, "path", "conv_id")
                 .withColumn("shard", F.spark_partition_id()))
    nodes = written(shards.mapInArrow(_shard_nodes(_borders(shards)), _NODES_SQL), "prefix_trie")
    return _joined(nodes)


def _borders(shards: DataFrame) -> dict[int, tuple[int, int]]:
    """For every shard, how many turns its first row shares with the row before, and its last row with the row after; -1 if none."""
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    before = ends.select("shard", "first", F.lag("last").over(Window.orderBy("shard")).alias("before"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["first"].to_pylist(), batch["before"].to_pylist())
            turns = [-1 if b is None else len(os.path.commonprefix([a, b])) // TURN for a, b in pairs]
            yield pa.RecordBatch.from_arrays([batch["shard"].cast(pa.int64()), pa.array(turns, pa.int64())], ["shard", "turns"])

    rows = sorted(before.mapInArrow(shared, "shard long, turns long").collect())
    after = [row.turns for row in rows[1:]] + [-1]
    return {row.shard: (row.turns, next_) for row, next_ in zip(rows, after)}


class _Shard:
    """The conversations of a shard, in order: ids, numbers of turns, turn numbers and sizes in one row after the other."""

    def __init__(self, table: pa.Table):
        paths, sizes = table["path"].combine_chunks(), table["sizes"].combine_chunks()
        self.conv = table["conv_id"].to_numpy()
        self.digests = paths.to_pylist()
        self.length = np.array([len(p) // TURN for p in self.digests], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.sizes = sizes.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        halves = np.frombuffer(b"".join(self.digests), ">u8").reshape(-1, 2)
        order = np.lexsort((halves[:, 1], halves[:, 0]))
        self.turns = np.zeros(len(order), np.int64)
        if len(order):
            new = np.ones(len(order), np.int64)
            new[1:] = (halves[order[1:]] != halves[order[:-1]]).any(axis=1)
            self.turns[order] = np.cumsum(new)
        self.order = self._sorted()

    def _columns(self, rows: np.ndarray, first: int) -> np.ndarray:
        """The turn numbers of ``rows`` from column ``first`` on, padded with 0."""
        column = first + np.arange(COLUMNS)
        there = column < self.length[rows][:, None]
        return np.where(there, self.turns[np.where(there, self.begin[rows][:, None] + column, 0)], 0)

    def _sorted(self) -> np.ndarray:
        """The rows by their turns, then by id: stable sorts from the last columns to the first."""
        order = np.argsort(self.conv, kind="stable")
        for first in reversed(range(0, int(self.length.max(initial=0)), COLUMNS)):
            longer = self.length[order] > first
            rows = order[longer]
            order = np.concatenate([order[~longer], rows[np.lexsort(self._columns(rows, first).T[::-1])]])
        return order

    def shared_turns(self) -> np.ndarray:
        """How many turns each row, in order, has in common with the one before it."""
        shared = np.zeros(len(self.order), np.int64)
        same = np.arange(1, len(self.order))
        for first in range(0, int(self.length.max(initial=0)), COLUMNS):
            same = same[np.minimum(self.length[self.order[same]], self.length[self.order[same - 1]]) > first]
            here, before = (self._columns(self.order[rows], first) for rows in (same, same - 1))
            changed = np.logical_or.accumulate((here != before) | (here == 0), axis=1)
            shared[same] += (~changed).sum(axis=1)
            same = same[~changed[:, -1]]
        return shared


def _shard_nodes(borders: dict[int, tuple[int, int]]):
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
        if table is not None:
            number = table["shard"][0].as_py()
            yield from _levels(_Shard(table), number, *borders[number])
    return nodes


def _prefix_digests(path: bytes, turns: int) -> list[bytes]:
    """A digest of each beginning of ``path`` with up to ``turns`` turns."""
    state, out = hashlib.sha256(), []
    for depth in range(turns + 1):
        out.append(state.digest())
        state.update(path[TURN * depth:TURN * (depth + 1)])
    return out


def _levels(shard: _Shard, number: int, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard, the deepest first.

    ``before`` and ``after`` tell how many turns its first and last row share with the neighbouring shards.  All sums add up
    over the shards of a node: a node counts where it starts, a leaf where its last conversation lies.
    """
    order, shared = shard.order, shard.shared_turns()
    shared[0] = before
    conv, length, begin = shard.conv[order], shard.length[order], shard.begin[order]
    leaf = np.append(shared[1:], after) < length
    first_digests = _prefix_digests(shard.digests[order[0]], before)
    last_digests = _prefix_digests(shard.digests[order[-1]], after)
    by_length = np.argsort(-length, kind="stable")
    longer = np.searchsorted(-length[by_length], -np.arange(length.max() + 1), side="right")
    saved, children = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    pending, place = None, 0
    for depth in range(int(length.max()), -1, -1):
        rows = np.sort(by_length[:longer[depth]])
        new = shared[rows] < depth
        starts = np.flatnonzero(new | (np.arange(len(rows)) == 0))
        n = np.diff(np.append(starts, len(rows)))
        top = rows[starts]
        size = shard.sizes[begin[top] + depth - 1] if depth else np.zeros(len(top), np.int64)
        own = (n - new[starts]) * size
        ends = np.add.reduceat((length[rows] == depth).astype(np.int64), starts)
        level = {"conv_id": np.minimum.reduceat(conv[rows], starts), "n_convs": n, "top": top, "depth": depth,
                 "n_children": np.add.reduceat(children[rows], starts), "n_leaves": np.add.reduceat(leaf[rows].astype(np.int64), starts),
                 "saved_tokens": np.add.reduceat(saved[rows], starts) + own}
        saved[top] += own
        children[:] = 0
        children[top] = new[starts]
        # Only the first and the last node of a depth can go on in a neighbouring shard.
        level["node"] = node = [None] * len(top)
        if rows[-1] == len(order) - 1 and depth <= after:
            node[-1] = last_digests[depth]
        if rows[0] == 0 and depth <= before:
            node[0] = first_digests[depth]
        level["ends_sha256"] = []
        for at, count, key in zip(top, ends, node):
            text = ",".join(map(str, conv[at:at + count].tolist())).encode()
            level["ends_sha256"].append(None if key else hashlib.sha256(text).hexdigest())
            if key and count:
                yield from _parts(key, text, number, place)
                place += len(text) // PART_BYTES + 1
        if pending:
            yield _batch(pending, level)
        pending = level
    yield _batch(pending, None)


def _batch(level: dict, parents: dict | None) -> pa.RecordBatch:
    """The rows of one depth; each takes its parent's id or, if that goes on in another shard, its digest."""
    n = len(level["top"])
    parent, parent_conv = [None] * n, [None] * n
    if parents:
        at = np.searchsorted(parents["top"], level["top"], side="right") - 1
        parent = [parents["node"][i] for i in at]
        parent_conv = [None if key else c for key, c in zip(parent, parents["conv_id"][at].tolist())]
    columns = {**level, "depth": np.full(n, level["depth"]), "parent": parent, "parent_conv_id": parent_conv}
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in _NODES], schema=_NODES)


def _parts(key: bytes, text: bytes, shard: int, place: int) -> Iterator[pa.RecordBatch]:
    """The ids that end at a node of several shards, in short parts with their places."""
    parts = [text[i:i + PART_BYTES] for i in range(0, len(text), PART_BYTES)]
    places = [(shard << 32) + place + i for i in range(len(parts))]
    columns = {"node": [key] * len(parts), "place": places, "ends": [b"," * (i == 0) + p for i, p in enumerate(parts)]}
    yield pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * len(parts)), f.type) for f in _NODES], schema=_NODES)


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the sorted parts of each node's ids as they come, so that no list is ever held whole."""
    key, state = None, None
    for batch in batches:
        done = []
        for node, part in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if node != key:
                if key:
                    done.append((key, state.hexdigest()))
                key, state, part = node, hashlib.sha256(), part[1:]
            state.update(part)
        yield _digests(done)
    if key:
        yield _digests([(key, state.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.binary()), pa.array([h for _, h in rows], pa.string())],
                                      ["node", "hash"])


def _joined(nodes: DataFrame) -> DataFrame:
    """Add up the parts of nodes that lie in several shards, and tell their children the smallest id."""
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    hashes = (nodes.where("ends is not null").select("node", "place", "ends").repartition("node")
              .sortWithinPartitions("node", "place").mapInArrow(_hashed_ends, "node binary, hash string"))
    parts = nodes.where("node is not null and ends is null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(name).alias(name) for name in _SUMS), F.max("parent").alias("parent"))
    parts = cut(parts.join(hashes, "node", "left").withColumn("ends_sha256", F.coalesce("hash", F.sha2(F.lit(""), 256))))
    whole = nodes.where("node is null").select(*columns, "parent").union(parts.select(*columns, "parent"))
    ids = parts.select(F.col("node").alias("parent"), F.col("conv_id").alias("joined"))
    return whole.join(ids, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "joined")).select(*columns)
