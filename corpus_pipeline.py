"""Cleaning a corpus of documents for language-model training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder of tables,
and returns the documents it keeps. ``run`` applies all of them to ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suara.llm.decontamination import find_contamination
from suara.llm.line_dedup import drop_repeated_lines
from suara.llm.mixing import mix_sources
from suara.llm.quality_rules import apply_quality_rules
from suara.llm.queries import SOURCE_LEVELS, read_table
from suara.llm.simhash import near_duplicate_groups
from suara.session import scratch_path

#: Words from which a test item removes the documents that hold it.
LEAST_ITEM_WORDS = 8


def document_key() -> Column:
    """``key``: id and text, so that a missing or reused id harms no other document."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")).alias("key")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_quality_rules(docs).where("kept").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those with nothing left go."""
    left = drop_repeated_lines(docs).where("n_removed < n_lines")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; of repeated rows one."""
    groups = near_duplicate_groups(docs.select(document_key(), "text"), shingle_words=4, max_bits=4, id_col="key")
    first = groups.where("key = component_id").select("key")
    rows = docs.select(document_key(), F.struct("*").alias("row"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item of ``LEAST_ITEM_WORDS`` words or more; shorter ones stand anywhere by chance."""
    items = read_table(spark, sf_dir, "benchmark")
    found = find_contamination(docs.select(document_key(), "text"), items, least_words=LEAST_ITEM_WORDS, id_col="key")
    rows = docs.select(document_key(), F.struct("*").alias("row"))
    return rows.join(found.select("key").distinct(), "key", "left_anti").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the epochs in which they are used, so that siblings weigh the same."""
    return mix_sources(docs, SOURCE_LEVELS, {})


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
