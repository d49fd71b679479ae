"""How far the sources of each language differ in their words, and which words mark a source.

A language's vocabulary is the terms that enough of its documents use.  It is held as transducers (see
:mod:`goldleaf.llm.transducer`), each built in a task from a range of sorted terms; all texts are then streamed through them
and counted by the terms' places in the order.  From there on terms are numbers, which also break ties.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from goldleaf.llm import transducer
from goldleaf.llm.storage import cut, written
from goldleaf.llm.words import lowered_words, slices
from goldleaf.operators.surrogate import dense_keys_with_count

MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Added to every count, so that a term that a source lacks has a small share too; shares are in billionths.
SMOOTHING = 5

#: Terms of one transducer, and of those that a pass over the texts takes along: some 100 MB at most.
TRANSDUCER_TERMS = 100_000
PASS_TERMS = 2_000_000
#: Terms whose shares are compared at once between all sources.
BLOCK_TERMS = 1024

_SLICE_BYTES = 1 << 24
#: The bytes of terms: ASCII letters and all of any other character.
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _terms(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """For slices of a batch: each term's row in the batch, the distinct terms, and each term's number among them."""
    for first, offsets, chars in slices(batch["text"], _SLICE_BYTES):
        words, text = lowered_words(offsets, chars, _LETTERS)
        words = words.dictionary_encode()
        yield first + text, words.dictionary, words.indices.to_numpy().astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each language use a term."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        lang_of = langs.indices.to_numpy()
        for rows, terms, numbers in _terms(batch):
            once = np.unique(rows * len(terms) + numbers) if len(terms) else rows
            pairs, n = np.unique(lang_of[once // max(1, len(terms))] * len(terms) + once % max(1, len(terms)), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(pairs // max(1, len(terms)))), terms.take(pa.array(pairs % max(1, len(terms)))),
                 pa.array(n)], ["lang", "term", "n"])


def vocabulary(docs: DataFrame, min_documents: int) -> tuple[DataFrame, int]:
    """The terms that at least ``min_documents`` documents of a language use, numbered by language and UTF-8 order, and how many."""
    used = docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n long")
    kept = used.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select("lang", "term")
    numbered, size = dense_keys_with_count(kept, [F.col("lang"), F.col("term")], "number")
    return numbered.withColumn("number", F.col("number") - 1), size


def _built(terms: pa.Table) -> pa.Table:
    """One row with the transducer of a range of terms."""
    terms = terms.sort_by("number")
    machine = transducer.build([t.encode() for t in terms["term"].to_pylist()])
    return pa.table({"lang": terms["lang"][:1], "number": terms["number"][:1], "term": terms["term"][:1],
                     "machine": pa.array([pickle.dumps(machine)], pa.binary())})


def _recount(shared):
    """Count the terms of each language and source by streaming the texts through the transducers of ``shared``."""
    def numbers(lang: str, terms: pa.Array) -> np.ndarray:
        machines = shared.value.get(lang, [])
        out = np.full(len(terms), -1, np.int64)
        if len(machines) > 1:
            at = np.searchsorted([m[1] for m in machines], np.array([t.encode() for t in terms.to_pylist()], object), side="right") - 1
        else:
            at = np.zeros(len(terms), np.int64)
        for i, (first, _, machine) in enumerate(machines):
            mine = np.flatnonzero(at == i)
            places = machine.places(pa.concat_arrays([terms.take(pa.array(mine))]))
            out[mine] = np.where(places < 0, -1, first + places)
        return out

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
            lang_of, source_of = langs.indices.to_numpy().astype(np.int64), sources.indices.to_numpy().astype(np.int64)
            for rows, terms, codes in _terms(batch):
                group = (lang_of * len(sources.dictionary) + source_of)[rows]
                pairs, n = np.unique(group * max(1, len(terms)) + codes, return_counts=True)
                group, code = np.divmod(pairs, max(1, len(terms)))
                lang, source = np.divmod(group, len(sources.dictionary))
                number = np.full(len(pairs), -1, np.int64)
                for i, name in enumerate(langs.dictionary.to_pylist()):
                    mine = np.flatnonzero(lang == i)
                    used, back = np.unique(code[mine], return_inverse=True)
                    number[mine] = numbers(name, terms.take(pa.array(used)))[back]
                kept = number >= 0
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang[kept])), sources.dictionary.take(pa.array(source[kept])),
                     pa.array(number[kept]), pa.array(n[kept])], ["lang", "source", "number", "n"])
    return counts


def term_counts(docs: DataFrame, terms: DataFrame, size: int) -> DataFrame:
    """How often each language and source uses each of ``terms``: ``lang``, ``source``, ``number``, ``n``.

    The texts are read once for every :data:`PASS_TERMS` terms, so what a pass sends to the executors has a fixed bound.
    """
    spark, schema = docs.sparkSession, "lang string, source string, number long, n long"
    part = F.floor(F.col("number") / TRANSDUCER_TERMS)
    machines = written(terms.groupBy("lang", part.alias("part")).applyInArrow(
        _built, "lang string, number long, term string, machine binary"), "transducers")
    counts = spark.createDataFrame([], schema)
    for first in range(0, size, PASS_TERMS):
        mine: dict[str, list] = {}
        for row in machines.where(F.col("number").between(first, first + PASS_TERMS - 1)).orderBy("number").toLocalIterator():
            mine.setdefault(row.lang, []).append((row.number, row.term.encode(), pickle.loads(row.machine)))
        counts = counts.union(docs.mapInArrow(_recount(spark.sparkContext.broadcast(mine)), schema))
    return cut(counts.groupBy("lang", "source", "number").agg(F.sum("n").alias("n")))


def _share(count: Column) -> Column:
    """1 plus the billionths that a smoothed ``count`` has in all of ``total`` and ``terms``, rounded down exactly."""
    smooth = (count + SMOOTHING).cast("decimal(20,0)")
    return 1 + F.call_function("div", smooth * F.lit(10**9), (F.col("total") + SMOOTHING * F.col("terms")).cast("decimal(20,0)"))


def _distances(counted: pa.Table, sources: pa.Table) -> pa.Table:
    """Between any two sources, the sum of the differences in their shares over one block of terms."""
    names = sources["source"].to_pylist()
    shares = np.repeat(sources["share"].to_numpy()[:, None], sources["width"][0].as_py(), axis=1)
    row = {name: i for i, name in enumerate(names)}
    shares[[row[s] for s in counted["source"].to_pylist()], counted["at"].to_numpy()] = counted["share"].to_numpy()
    values = [np.delete(np.abs(shares - own).sum(axis=1), i) for i, own in enumerate(shares)]
    others = [names[:i] + names[i + 1:] for i in range(len(names))]
    return pa.table({"lang": pa.array([sources["lang"][0].as_py()] * (len(names) * (len(names) - 1)), pa.string()),
                     "source": pa.array(np.repeat(np.array(names, object), len(names) - 1), pa.string()),
                     "item": pa.array([s for part in others for s in part], pa.string()),
                     "value": pa.array(np.concatenate(values), pa.int64())})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language in ``docs`` (``text``, ``lang``, ``source``) by the shares of their terms.

    A term is a run of letters and non-ASCII characters, with A-Z lower-cased; a language keeps those that at least
    ``min_documents`` of its documents use.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: in part
    ``pair`` every other source of the language with the sum of all differences in share, in billionths, and in part ``term``
    the ``top_terms`` terms by how much larger their share is than in the whole language.

    Null texts, languages and sources count as empty ones.  Rows that repeat a document count each, other columns are ignored,
    ties go to the smaller item, and no documents give no rows.  All sums are exact.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms, size = vocabulary(docs, min_documents)
    counts = term_counts(docs, terms, size)

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.min("number").alias("first"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = cut(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                 .fillna(0, ["total", "terms", "first"]))

    rows = counts.join(groups, ["lang", "source"])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    pairs, marks = _pairs(rows, groups), _marks(rows, counts, groups)
    top = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    top = top.join(terms.select(F.col("number").alias("place"), "term"), "place")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
            .union(top.select("lang", "source", F.lit("term"), "term", "value", "rank")))


def _pairs(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance between any two sources of a language, summed up over blocks of terms."""
    place = F.col("number") - F.col("first")
    counted = rows.select("lang", "source", F.floor(place / BLOCK_TERMS).alias("block"), (place % BLOCK_TERMS).alias("at"),
                          _share(F.col("n")).alias("share"))
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.greatest(F.col("terms") - 1, F.lit(0)) / BLOCK_TERMS)))
    # A language without terms has one block without width, and so distances of 0.
    share = F.when(F.col("terms") > 0, _share(F.lit(0))).otherwise(0).cast("long")
    width = F.least(F.lit(BLOCK_TERMS), F.col("terms") - F.col("block") * BLOCK_TERMS)
    sources = groups.select("*", blocks.alias("block")).select("lang", "source", "block", share.alias("share"), width.alias("width"))
    found = counted.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInArrow(
        _distances, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _marks(rows: DataFrame, counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms whose share is larger in a source than in its whole language, and by how much."""
    whole = counts.groupBy("lang", "number").agg(F.sum("n").alias("n"))
    totals = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = whole.join(totals, "lang").select("number", _share(F.col("n")).alias("usual"))
    value = _share(F.col("n")) - F.col("usual")
    return rows.join(usual, "number").select("lang", "source", F.col("number").alias("place"), value.alias("value")).where("value > 0")
