"""One function per corpus job, taking a SparkSession and the folder of the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from goldleaf.llm import (decontamination, license_scan, main_text, near_duplicates, packing, personal_data, quality_rules,
                          source_divergence, source_mix, subword_lattice, token_counts, url_filter)
from goldleaf.llm.license_templates import TEMPLATES
from goldleaf.plans.warehouse import input_fingerprint
from goldleaf.sources.store import TableStore
from goldleaf.sources.tables import read_table, warehouse_root

#: Which pages the corpus takes: verdict, host with its subdomains, and beginning of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: How much sources count in the mix; they take these weights in turn, by name.
SOURCE_WEIGHTS = (1, 2, 3)


def tokenizer_file(name: str) -> str:
    """The path of a public vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """All personal data in every document: counts by kind and the places."""
    return personal_data.personal_data(read_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the corpus takes a page, by rules on its address and on the addresses it stands for."""
    return url_filter.judged(read_table(spark, source_dir, "pages"), URL_RULES)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probable each document is, by word frequencies and by the word-piece model."""
    return subword_lattice.score_texts(read_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(read_table(spark, source_dir, "pages"))


def line_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tokens of each line of every document."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack(read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return license_scan.scan_licenses(read_table(spark, source_dir, "documents"), TEMPLATES)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures, failed rules and the current policy's verdict for every document."""
    rows = quality_rules.ledger(read_table(spark, source_dir, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes(quality_rules.CURRENT).alias("kept"),
                       "failures")


def quality_rule_ablation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many documents each rule of the current policy rejects, and how many only it rejects."""
    return quality_rules.ablation(stored_ledger(spark, source_dir), quality_rules.CURRENT)


def stored_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality ledger of the documents, kept in the warehouse: they are measured once for any number of policies.

    It is made anew when the files of the documents have changed, by their names, sizes and times.
    """
    docs, store = read_table(spark, source_dir, "documents"), TableStore(spark, warehouse_root(spark))
    files = docs.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    version = input_fingerprint(files)
    kept = store.parts("quality_ledger", version)
    path = kept[-1] if kept else store.write("quality_ledger", quality_rules.ledger(docs), run_id=version)["path"]
    return spark.read.parquet(path)


def leaked_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that repeats a passage of a benchmark item, with the passage's place."""
    return decontamination.benchmark_passages(read_table(spark, source_dir, "documents"),
                                              read_table(spark, source_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, source_dir, "documents"))


def source_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each language's sources differ in their words, and the words that mark each source."""
    return source_divergence.source_divergence(read_table(spark, source_dir, "documents"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a mix takes each document so that its sources give words in the ratio of their weights."""
    return source_mix.mix_sources(read_table(spark, source_dir, "documents"), SOURCE_WEIGHTS)
