"""Judge documents by simple text rules, evaluated once and kept as a ledger of failure bits.

Every rule's verdict on a document is one bit of a number that is stored with the measurements.
Policies are sets of rules: changing a policy, or asking what one rule costs, only reads the
bits and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from goldleaf.llm.words import WHITE_SPACE

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]+"
WINDOW = 5

#: When a document fails, by rule.  A rule's place is its bit: append new rules, never move one.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 5 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "duplicate_line_text": "100 * dup_line_chars > 20 * word_chars",
}

#: Policies by version; a released version never changes.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": ("too_few_words", "repeated_passages", "symbols", "duplicate_lines", "word_length"),
    # Repeated lines weigh by their text, so that a short one doesn't condemn a document of few lines.
    "v2": ("too_few_words", "repeated_passages", "symbols", "word_length", "duplicate_line_text"),
}
#: The policy in force.
CURRENT = "v2"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "dup_line_chars", "n_repeat_words")


def policy_mask(policy: str) -> int:
    """The bits of the rules of a policy."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame, carried: str = "doc_id") -> DataFrame:
    """Measure every document and note which rules it fails.

    ``docs`` needs ``text`` and the column ``carried`` and gives one row per row with that column, the
    measures and ``failures``, the sum of the bits of the failed rules.  Counted are words
    (runs of other than white space), the characters in them, symbols, lines with a word, such
    lines equal to an earlier one, the characters of the words in those, and words within runs of five that occur twice or more in the text.  A null text
    counts as empty.  Everything happens within the row: nothing is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    split = docs.select(
        carried, text.alias("text"), lines.alias("lines"),
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"))
    none = F.array().cast("array<bigint>")
    runs = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW),
                       lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    word_chars = F.length(F.array_join("words", ""))
    first_lines = F.array_distinct("lines")
    first_chars = F.length(F.translate(F.array_join(first_lines, ""), SPACES, ""))
    measured = split.select(
        carried, F.size("words").cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(first_lines)).cast("long").alias("n_dup_lines"),
        F.when(F.size(first_lines) < F.size("lines"), word_chars - first_chars).otherwise(0).cast("long").alias("dup_line_chars"),
        F.when(F.size("words") >= WINDOW, runs).otherwise(none).alias("runs"))
    measured = _repeated_words(measured).select(carried, *MEASURES)
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in enumerate(RULES.values())]
    judged = measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))
    # A filter on the ledger stays above this step; below it, Spark would put all measures into the filter again.
    return judged.select(carried, F.inline(F.array(F.struct(*MEASURES, "failures"))))


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words covered by a run whose hash in ``runs`` occurs more than once."""
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    df = df.withColumn("placed", F.when(repeats, placed))

    def repeated(item: Column, k: Column) -> Column:
        equal = [F.get("placed", k + step)["run"] == item["run"] for step in (-1, 1)]
        return F.coalesce(equal[0], F.lit(False)) | F.coalesce(equal[1], F.lit(False))

    places = F.sort_array(F.transform(F.filter("placed", repeated), lambda item: item["at"]))
    start = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(
        places, start,
        lambda state, at: F.struct((state["covered"] + F.least(F.lit(WINDOW), at - state["last"])).alias("covered"),
                                   at.alias("last")),
        lambda state: state["covered"])
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that only it rejects.

    Reads the ledger's bits in one pass; ``rejected`` is what the whole policy rejects.
    """
    mask = policy_mask(policy)
    hit = F.col("failures").bitwiseAND(F.lit(mask))
    per_rule = [F.struct(F.lit(rule).alias("rule"),
                         F.count_if(hit.bitwiseAND(F.lit(bit)) != 0).alias("failed"),
                         F.count_if(hit == bit).alias("failed_alone"))
                for rule in POLICIES[policy] for bit in (1 << list(RULES).index(rule),)]
    return (rows.agg(F.count_if(hit != 0).alias("rejected"), F.array(*per_rule).alias("rules"))
            .select("rejected", F.inline("rules")).select("rule", "failed", "failed_alone", "rejected"))
