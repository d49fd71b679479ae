"""The steps of the corpus pipeline: each takes documents and gives those that go on, with the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from goldleaf.llm.decontamination import benchmark_passages
from goldleaf.llm.jobs import tokenizer_file
from goldleaf.llm.near_duplicates import near_duplicates
from goldleaf.llm.packing import pack
from goldleaf.llm.personal_data import mask_personal_data
from goldleaf.llm.quality_rules import CURRENT, ledger, passes
from goldleaf.llm.storage import written
from goldleaf.sources.tables import read_table

#: Documents that share this part of their shingles are near duplicates.
SIMILAR_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    whole = docs.select("text", F.struct("*").alias("document"))
    return ledger(whole, carried="document").where(passes(CURRENT)).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each document, and of each group of near duplicates the document with the smallest id."""
    docs = _one_row_each(docs)
    others = near_duplicates(docs, SIMILAR_PERCENT).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def _one_row_each(docs: DataFrame) -> DataFrame:
    """One row of each repeated doc_id, the one whose text sorts last; rows without an id all stay."""
    known = docs.where("doc_id is not null")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc_nulls_last("text")))
    single = known.select(F.struct("*").alias("document"), place.alias("place")).where("place = 1").select("document.*")
    return written(single.union(docs.where("doc_id is null")), "single_documents")


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that repeat a passage of a benchmark item."""
    leaked = benchmark_passages(docs, read_table(spark, source_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def mask_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask the personal data in every text."""
    return mask_personal_data(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; gives pieces, not documents."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))
