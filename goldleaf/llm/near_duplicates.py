"""Group documents whose sets of word shingles are nearly equal.

Every document gets a min-max signature: under each hash permutation of its shingles both
the smallest and the largest value are kept, so one permutation yields two entries, each of
which agrees between two documents with a probability equal to their similarity.  Runs of
entries form bands; documents that share a band and agree in enough entries of the whole signature are candidates.
The candidates' full sets are then compared, so the groups rest on exact similarities.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from goldleaf.llm.components import connected_components
from goldleaf.llm.storage import cut
from goldleaf.llm.words import mixed, shingle_sets

WIDTH = 5
#: Entries in a band, an even number.
ENTRIES = 6
#: The share of pairs just similar enough to be linked that the bands may miss.
MISSED = 1e-4
#: Most documents and shingles of a candidate group that one task compares with each other.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 400_000
#: Most documents of a band whose signatures one task compares with each other.
BLOCK_SIGNATURES = 10_000


def bands_for(percent: int) -> int:
    """How many bands find all but ``MISSED`` of the pairs whose similarity is ``percent``: 20 for 85, 31 for 80."""
    agree = (percent / 100) ** ENTRIES
    return math.ceil(math.log(MISSED) / math.log1p(-agree)) if agree < 1 else 1


def least_agreement(percent: int) -> int:
    """How many signature entries two documents must share, so that at most ``MISSED / 10`` of the pairs just similar enough fail.

    With 85 percent that is about 84 of 120 entries, which pairs of similarity 0.5 practically never reach.
    """
    entries, p = bands_for(percent) * ENTRIES, percent / 100
    below = 0.0
    for agreeing in range(entries + 1):
        below += math.comb(entries, agreeing) * p ** agreeing * (1 - p) ** (entries - agreeing)
        if below > MISSED / 10:
            return agreeing
    return entries


@lru_cache(maxsize=8)
def _factors(permutations: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, (permutations, 1), dtype=np.uint32) | 1


def signature(shingles: np.ndarray, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """A set's min-max signature: one hash per band, and one byte per entry."""
    low = shingles.astype(np.uint32)
    permutations = bands * ENTRIES // 2
    factors = _factors(permutations)
    values = np.empty((permutations, 2), dtype=np.uint64)
    least = np.full(permutations, 2**32 - 1, dtype=np.uint32)
    most = np.zeros(permutations, dtype=np.uint32)
    for i in range(0, len(low), 4096):
        h = low[None, i:i + 4096] * factors
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        np.minimum(least, h.min(axis=1), out=least)
        np.maximum(most, h.max(axis=1), out=most)
    values[:, 0], values[:, 1] = least, most
    keys = np.zeros(bands, dtype=np.uint64)
    for column in values.reshape(bands, ENTRIES).T:
        keys = mixed(keys + column + np.uint64(1))
    return keys, mixed(values.ravel()).astype(np.uint8)


def _signatures(bands: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, entries = [], [], [], []
            for s in shingle_sets(batch.column("text"), WIDTH):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                hashes, sketch = signature(s, bands) if len(s) else (None, None)
                keys.append(hashes.view(np.int64) if len(s) else None)
                entries.append(sketch.tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(entries, pa.binary())],
                names=["doc_id", "n_shingles", "digest", "bands", "entries"])
    return sign


def alike_signatures(entries: np.ndarray, least: int) -> np.ndarray:
    """Label each row with the first row that it reaches over rows agreeing in at least ``least`` places."""
    label = np.full(len(entries), -1)
    rest = np.arange(len(entries))
    queue: list[int] = []
    while len(rest):
        if not queue:
            label[rest[0]] = rest[0]
            queue, rest = [int(rest[0])], rest[1:]
        at = queue.pop()
        found = np.count_nonzero(entries[rest] == entries[at], axis=1) >= least
        label[rest[found]] = label[at]
        queue += rest[found].tolist()
        rest = rest[~found]
    return label


def _alike(percent: int):
    least = least_agreement(percent)

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("class_id").to_numpy()
        entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        first = ids[alike_signatures(entries, least)]
        return pa.table({"a": ids[ids != first], "b": first[ids != first]})
    return compare


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label each set with the index of the first set that it reaches over links.

    Two sets are linked if ``100 * shared >= percent * all`` of their elements.  Sets that
    already belong to a group are not compared with each other again.
    """
    sizes = np.array([len(s) for s in sets])
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(vocabulary), dtype=np.int32)
    label = np.full(len(sets), -1)
    rest = np.arange(len(sets))
    rest_codes = codes
    queue: list[int] = []
    while len(rest):
        if not queue:
            label[rest[0]] = rest[0]
            queue = [int(rest[0])]
            keep = np.arange(len(rest)) > 0
        else:
            at = queue.pop()
            marked[parts[at]] = 1
            begins = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
            shared = np.add.reduceat(marked[rest_codes], begins)
            marked[parts[at]] = 0
            found = 100 * shared >= percent * (sizes[rest] + sizes[at] - shared)
            label[rest[found]] = label[at]
            queue += rest[found].tolist()
            keep = ~found
        if not keep.all():
            rest_codes = rest_codes[np.repeat(keep, sizes[rest])]
            rest = rest[keep]
    return label


def _linked(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("class_id")
        ids = table.column("class_id").to_numpy()
        label = linked_sets(list(shingle_sets(table.column("text"), WIDTH)), percent)
        return pa.table({"a": ids, "b": ids[label]})
    return compare


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Find groups of documents linked by nearly equal sets of five-word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns for each row
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the smallest doc_id it
    reaches over links, itself included) and ``kept`` (whether that is its own).  Two documents are linked if
    ``100 * shared >= percent * all`` shingles of both.  A text of fewer than five words is
    one shingle; null and empty texts have none and are linked with nothing.  Rows that
    repeat a doc_id stay, each with the document's component; a row without doc_id is its own
    component (null) and is kept.

    Equal sets are reduced to one class first, so large groups of copies cost one row.
    Classes that share a band are linked to candidate groups only if their signatures agree well enough, so
    common passages don't chain different texts together.  Texts are shuffled once, to
    the task that compares their group; a band or group too large for one task is cut into blocks,
    and every pair of blocks gets a task, so no pair is lost.
    """
    signed = cut(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signatures(bands_for(percent)), "doc_id long, n_shingles long, digest binary, bands array<long>, entries binary"))
    classes = (signed.where("digest is not null and doc_id is not null")
               .groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands", "entries")).alias("first"))
               .select("digest", F.col("first.doc_id").alias("class_id"), "first.n_shingles", "first.bands", "first.entries"))
    classes = cut(classes)
    candidates = connected_components(_candidates(classes, percent))
    links = cut(_confirmed(docs, classes, candidates, percent))
    groups = connected_components(links).withColumnRenamed("node", "class_id")
    components = (classes.select("digest", "class_id").join(groups, "class_id", "left")
                  .select("digest", F.coalesce("component", "class_id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "digest").join(components, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between classes that share a band and whose signatures agree well enough.

    Near copies share many bands, mostly with the same members each time; such bands are compared once.
    """
    banded = classes.select("class_id", F.posexplode("bands").alias("band", "key"))
    shared = (banded.groupBy("band", "key")
              .agg(F.min("class_id").alias("first"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("class_id")).alias("members"))
              .where("n > 1").groupBy("first", "n", "members").agg(F.min(F.struct("band", "key")).alias("bucket"))
              .select("bucket.band", "bucket.key", F.ceil(F.col("n") / BLOCK_SIGNATURES).alias("blocks")))
    members = banded.join(shared, ["band", "key"]).join(classes.select("class_id", "entries"), "class_id")
    return (_paired_blocks(members).select("class_id", "entries", "band", "key", "i", "j")
            .groupBy("band", "key", "i", "j").applyInArrow(_alike(percent), "a long, b long"))


def _paired_blocks(members: DataFrame) -> DataFrame:
    """Deal the rows of each group to its number of ``blocks``, and repeat them for every pair (``i``, ``j``) of blocks.

    A group of one block is a pair of its own.
    """
    block = F.pmod(F.xxhash64("class_id"), "blocks")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    return (members.withColumn("block", block).withColumn("other", F.explode(others))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))


def _confirmed(docs: DataFrame, classes: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """The links (``a``, ``b``) that connect each candidate group's documents by exact similarity."""
    members = classes.select("class_id", "n_shingles").join(candidates.withColumnRenamed("node", "class_id"), "class_id")
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_DOCUMENTS), F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    members = members.join(sizes.where("n > 1").select("component", blocks.alias("blocks")), "component")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("class_id"), "text")
    return (_paired_blocks(members.join(texts, "class_id")).select("class_id", "text", "component", "i", "j")
            .groupBy("component", "i", "j").applyInArrow(_linked(percent), "a long, b long"))
