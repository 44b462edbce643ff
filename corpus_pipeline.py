"""From raw documents to training sequences, stage by stage.

Every stage takes what the one before it kept; between stages the documents
are stored, so a lost executor repeats at most one stage. The last stage
returns the pieces of the packed sequences, all others documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowwatch.llm import decontaminate, line_dedup, ngram_join, packing, quality_rules
from flowwatch.llm.shared import read_table, stored
from flowwatch.llm.tokens import default_vocabulary


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.passing(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    return line_dedup.without_repeats(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with similar texts."""
    return ngram_join.without_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.clean(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as sequences of token ids, with sources mixed by their share."""
    return packing.packed(docs, default_vocabulary())


STAGES = [
    ("quality rules", keep_prose),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
