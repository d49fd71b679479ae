"""Find passages of benchmark items in documents by spaced seeds, tolerating substituted words.

A seed is the hash of the words at some places of a short window; the places in between may
differ.  Documents and benchmark items that share a seed are aligned there, and the alignment is
scored word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: The places of a window that each mask keeps; all others may hold any word.
MASKS = ((0, 1, 2, 4, 5, 7, 8), (0, 1, 3, 4, 6, 7, 8))
SPAN = 9
#: A passage counts if its score reaches this, or four fifths of a shorter item's words.
LEAST_SCORE = 13
#: A word that differs costs as much as this many equal words are worth.
PENALTY = 2
#: Benchmark words whose seeds one join may broadcast (about 100 MB); more are joined in several parts.
BROADCAST_WORDS = 1_000_000


def _words(text: str) -> Column:
    """Lower-case runs of letters and digits; punctuation and layout don't matter."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), "")


def _seeds(words: str, at: Column) -> Column:
    return F.array(*[F.xxhash64(F.lit(n), *[F.get(words, at + k) for k in kept]) for n, kept in enumerate(MASKS)])


def _windows(df: DataFrame, words: str, at: str) -> DataFrame:
    """One row for each window of ``words`` (its place in ``at``) and mask, with the seed."""
    places = F.when(F.size(words) >= SPAN, F.sequence(F.lit(0), F.size(words) - SPAN))
    placed = df.withColumn(at, F.explode(places))
    return placed.select("*", F.posexplode(_seeds(words, F.col(at))).alias("mask", "seed"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """List the passages of ``benchmark`` (``item_id``, ``text``) that occur in ``docs`` (``doc_id``, ``text``).

    Returns one row per document and item with the best passage: ``score`` (equal words less two for each
    that differs), and ``first_word`` and ``last_word``, its place among the document's words.
    A passage counts from a score of 13 on, or from four fifths of the words of a shorter item.
    Items of fewer than nine words are too short to tell from chance and match nothing, as do
    null texts; repeated rows and extra columns change nothing, rows without an id are ignored.

    Documents are read once per part of the benchmark and not shuffled.  The seeds are
    broadcast, up to a fixed number of benchmark words; a larger benchmark is taken in parts.
    """
    items = (benchmark.where("item_id is not null").select("item_id", _words("text").alias("item_words"))
             .where(F.size("item_words") >= SPAN).distinct())
    n_words = items.agg(F.sum(F.size("item_words"))).first()[0] or 0
    parts = -(-n_words // BROADCAST_WORDS) or 1
    split = docs.where("doc_id is not null").select("doc_id", _words("text").alias("words"))
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        hits = _passages(split, chosen)
        found = hits if found is None else found.union(hits)
    return (found.groupBy("doc_id", "item_id").agg(F.max("passage").alias("passage"))
            .select("doc_id", "item_id", "passage.score", "passage.first_word", "passage.last_word"))


def _passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    seeds = _windows(items, "item_words", "item_at").select("seed", "mask", "item_id", "item_at", F.size("item_words").alias("n"))
    # Spark holds all hits of a document at once, so each goes on with the words that the item covers, not with the whole text.
    shift = F.col("at") - F.col("item_at")
    first = F.greatest(shift, F.lit(0))
    hits = (_windows(docs, "words", "at").join(F.broadcast(seeds), ["seed", "mask"])
            .select("doc_id", "item_id", "mask", "item_at", "n", (shift - first).alias("shift"), first.alias("first"),
                    F.slice("words", first + 1, F.col("n")).alias("covered"))
            .join(F.broadcast(items), "item_id"))
    # Of a chain of hits, each one word after the last, only the first is aligned.
    follows = F.lit(False)
    for n, kept in enumerate(MASKS):
        same = F.col("mask") == n
        for k in kept:
            at = F.col("item_at") + (k - 1)
            same = same & (F.get("covered", F.col("shift") + at) == F.get("item_words", at))
        follows = follows | F.coalesce(same, F.lit(False))
    scored = hits.where(~follows).select("doc_id", "item_id", _best_passage().alias("passage"), "n")
    return scored.where(F.col("passage.score") >= F.least(F.lit(LEAST_SCORE), F.ceil(F.col("n") * 0.8))).drop("n")


def _best_passage() -> Column:
    """The stretch with the best score when ``item_words`` are laid on ``covered`` from place ``shift`` on.

    ``covered`` begins at the text's word ``first``; ``shift`` is below 0 if the item begins before the text does.
    """
    def state(score, first, best, best_first, best_last):
        return F.struct(score.alias("score"), first.alias("first"), best.alias("best"),
                        best_first.alias("best_first"), best_last.alias("best_last"))

    def step(s: Column, k: Column) -> Column:
        equal = F.coalesce(F.get("covered", F.col("shift") + k) == F.get("item_words", k), F.lit(False))
        score = F.when(equal, s["score"] + 1).otherwise(F.greatest(s["score"] - PENALTY, F.lit(0)))
        first = F.when(s["score"] == 0, F.col("first") + F.col("shift") + k).otherwise(s["first"])
        better = score > s["best"]
        return state(score, first, F.greatest(score, s["best"]), F.when(better, first).otherwise(s["best_first"]),
                     F.when(better, F.col("first") + F.col("shift") + k).otherwise(s["best_last"]))

    zero = F.lit(0)
    return F.aggregate(
        F.sequence(zero, F.size("item_words") - 1), state(zero, zero, zero, zero, zero), step,
        lambda s: F.struct(s["best"].alias("score"), s["best_first"].alias("first_word"), s["best_last"].alias("last_word")))
