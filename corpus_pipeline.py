"""Prepares a corpus for training, from raw documents to packed token sequences.

Each stage takes ``(spark, docs, folder)`` and returns what it kept; ``run`` writes every stage's result to the shared
work folder, so that a later stage that fails or loses executors does not repeat earlier ones.

NULL and empty texts have no words and go with the first stage.  Rows are told apart by id and text: a NULL or repeated
id takes no other row with it, and of equal rows one is kept.  Columns beyond ``doc_id``, ``text`` and ``source`` pass
through; an empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm import contamination, line_spread, packing, quality_rules, simhash
from tablegate.llm.jobs import default_vocabulary
from tablegate.llm.texts import staged
from tablegate.sources.tables import read_table


def quality_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are too short or mostly repetition or symbols."""
    return quality_rules.keep_unrepetitive(docs)


def boilerplate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines out of the texts that stand on many sites."""
    cleaned = line_spread.remove_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.first_of_each_group(docs, shingle=4, bits=4)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in which a benchmark question stands."""
    return contamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places every document's tokens in training sequences."""
    return packing.packed_sequences(docs, default_vocabulary(), capacity=4096, end_id=1)


STAGES = [
    ("quality rules", quality_filter),
    ("line dedup", boilerplate_removal),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", decontamination),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
