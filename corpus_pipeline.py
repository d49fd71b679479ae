"""Turn raw documents into packed training sequences, one stored step after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf.llm import stages
from goldleaf.llm.storage import written
from goldleaf.sources.tables import read_table

#: Each step takes (spark, docs, sf_dir) and returns the next step's documents; the last returns packed pieces.
STAGES = [
    ("quality rules", stages.keep_good_documents),
    ("near duplicates", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.drop_leaked_documents),
    ("personal data", stages.mask_documents),
    ("packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the table ``documents`` of ``sf_dir``; each step reads what the one before has stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = written(step(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return STAGES[-1][1](spark, docs, sf_dir)
