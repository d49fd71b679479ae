"""Mix sources to target weights: how often each document is taken, so that every source gives its share of words.

A source that must give more words than it has repeats its documents.  All of them get the same number of whole copies;
what is then missing is an unequal-probability sample of one more copy each.  Longer documents are more likely to get it,
since they repeat less of what a source says in every document.  The sample is drawn by Pareto order sampling: a document's
rank is the odds of a random number over the odds of its inclusion, and the documents of lowest rank are taken until
the source has its words.  So the size of the sample is fixed, unlike with independent draws.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from goldleaf.llm.storage import cut

#: No source gives more than this many times its words, and so no document more copies.
MOST_COPIES = 3
#: A document of twice the length is this much more likely to get one more copy, up to certainty.
LENGTH_FAVOUR = 2 ** 0.5

#: Ranks, as logarithms, are first counted in bins of one over this width.  Only the bin in which a source reaches its words
#: is sorted; it holds at most one in 2,000 of the source's documents, whatever their odds.
BINS = 512
SEED = 20240229


def shared_out(parts: DataFrame, within: Sequence[str], total: Column, limit: Column, weight: Column) -> DataFrame:
    """Share ``total`` out over the rows of each group ``within`` by ``weight``, none above its ``limit``; adds ``share``.

    What a row can't take goes to the others by their weights until none is above its limit.  Rows fill up in the order of
    limit over weight: those up to some row are full, and the rest share what these leave.
    """
    order = Window.partitionBy(*within).orderBy("_fills_at")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("_total") - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    level = left / F.sum("_weight").over(later)
    return (parts.withColumns({"_total": total.cast("double"), "_limit": limit.cast("double"), "_weight": weight.cast("double")})
            .withColumn("_fills_at", F.col("_limit") / F.col("_weight"))
            .withColumn("_level", F.when(F.col("_fills_at") > level, level))
            .withColumn("_level", F.max("_level").over(Window.partitionBy(*within)))
            .withColumn("share", F.coalesce(F.least("_limit", F.col("_level") * F.col("_weight")), "_limit"))
            .drop("_total", "_limit", "_weight", "_fills_at", "_level"))


def source_targets(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """The words that each source of ``sizes`` (``source``, ``size``) has and should give: ``source_size`` and ``target``.

    Sources take the ``weights`` in turn, by code point with null last, and together give as many words as they have.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sources.withColumn("_own", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    everything = F.sum("source_size").over(Window.partitionBy())
    return shared_out(weighed.withColumn("_all", everything), [], F.col("_all"), F.col("source_size") * MOST_COPIES,
                      F.col("_own")).withColumnRenamed("share", "target").drop("_own", "_all")


def mix_sources(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """How many words of each of ``docs`` (``doc_id``, ``text``, ``source``) a mix of its sources by ``weights`` takes.

    Returns ``doc_id``; ``size``, the document's words; ``source_size`` and ``target``, its source's words and how many the mix
    should take; and ``taken``, repeats counted.  A source gives its target to the word: the last document drawn may be cut.

    The same documents always give the same mix.  A null text is empty and is never drawn, a null source is a source of its
    own.  Rows that repeat a document count as documents of their own, ties go to the smaller id, and
    other columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    chance = (F.pmod(F.xxhash64("doc_id", "text", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    sized = cut(docs.select("doc_id", "source", words.alias("size"), chance.alias("chance")))

    targets = cut(source_targets(sized, weights))
    rest = F.round("target").cast("long") - F.col("copies") * F.col("source_size")
    copies = F.coalesce(F.floor((F.col("target") + 0.5) / F.nullif("source_size", F.lit(0))), F.lit(0))
    sources = targets.withColumn("copies", copies).withColumn("rest", rest)

    # Documents of a length class are equally likely; the classes share the missing words, none above what it has.
    length_class = F.floor(F.log2(F.greatest("size", F.lit(1)))).alias("length_class")
    classes = sized.groupBy("source", length_class).agg(F.sum("size").alias("words"))
    classes = _with(classes, sources.select("source", "rest")).where("words > 0")
    favour = F.pow(F.lit(LENGTH_FAVOUR), "length_class") * F.col("words")
    likely = shared_out(classes, ["source"], F.col("rest"), F.col("words"), favour).select(
        "source", "length_class", (F.col("share") / F.col("words")).alias("inclusion"))

    included = F.col("inclusion")
    odds = F.ln(F.col("chance") / (1 - F.col("chance"))) - F.ln(included / (1 - included))
    rank = F.when(included >= 1, -1000.0).when(included > 0, odds).otherwise(1000.0)
    ranked = _with(sized.select("*", length_class), likely, "length_class").withColumn("rank", rank)
    ranked = cut(ranked.select("doc_id", "source", "size", "rank", F.floor(F.col("rank") * BINS).alias("bin")))

    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    before = F.coalesce(F.sum("words").over(_earlier("source", order=["bin"])), F.lit(0))
    left = F.col("rest") - F.col("before")
    edge = _with(bins.withColumn("before", before), sources.select("source", "rest")).where(left < F.col("words")).groupBy("source").agg(
        F.min("bin").alias("last_bin"), F.min_by(left, "bin").alias("missing"))

    placed = _with(_with(ranked, sources), edge)
    # All documents of earlier bins are drawn; a source without a last bin is drawn whole.
    last = placed.where("bin = last_bin")
    sorted_before = F.coalesce(F.sum("size").over(_earlier("source", order=["rank", "doc_id", "size"])), F.lit(0))
    last = last.withColumn("drawn", F.greatest(F.lit(0), F.least("size", F.col("missing") - sorted_before)))
    others = placed.where("bin <> last_bin or last_bin is null").withColumn(
        "drawn", F.when(F.coalesce(F.col("bin") < F.col("last_bin"), F.lit(True)), F.col("size")).otherwise(0))
    return others.union(last).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size") + F.col("drawn")).alias("taken"))


def _earlier(*by: str, order: list[str]):
    return Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _with(rows: DataFrame, facts: DataFrame, *by: str) -> DataFrame:
    """Add to ``rows`` what ``facts`` says of their source (and ``by``); a null source is one like the others."""
    keys = ["source", *by]
    facts = facts.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return rows.join(facts, same, "left").drop(*(f"_{key}" for key in keys))
