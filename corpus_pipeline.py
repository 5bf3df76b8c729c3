"""From raw documents to training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps;
the last returns where each piece of them stands in the training sequences.
Every stage's result is stored, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.boilerplate import clean_documents
from strata.llm.decontamination import without_benchmark_passages
from strata.llm.language import documents_with_language
from strata.llm.near_duplicates import without_near_duplicates
from strata.llm.packing import packed_documents
from strata.sources.tables import read_table
from strata.sources.workspace import stored

STAGES = [
    ("language", documents_with_language),
    ("boilerplate lines", clean_documents),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
