"""Each document operator applied, with its production settings, to a folder of tables.

Every function takes the session and the path of a folder that holds ``documents.parquet``
(and ``benchmark.parquet`` or ``labels.parquet`` where named) and covers all of its rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suara.llm.decontamination import find_contamination
from suara.llm.language_id import identify_languages, train_language_model, training_sample
from suara.llm.licenses import scan_licenses
from suara.llm.line_dedup import drop_repeated_lines
from suara.llm.mixing import mix_sources
from suara.llm.periodic_runs import find_periodic_runs
from suara.llm.quality_classifier import classify_quality, labelled_sample, train_quality_network
from suara.llm.quality_rules import apply_quality_rules
from suara.llm.ranked_search import search_documents
from suara.llm.secret_scan import LITERAL, PATTERNS, scan_secrets
from suara.llm.simhash import near_duplicate_groups
from suara.llm.substring_dedup import remove_repeated_passages
from suara.llm.token_counts import build_automaton, count_tokens, read_ranked_pieces

#: Training slices a language, and their length in characters.
LANGUAGE_ROWS, LANGUAGE_CHARS = 800, 2000
#: Training texts a label, and the longest one in bytes.
QUALITY_ROWS, QUALITY_BYTES = 1200, 32768
#: Score from which a text counts as good.
GOOD_SCORE = 0.3
#: A source belongs to the domain that its name starts with, up to the first digit.
SOURCE_LEVELS = {
    "domain": "regexp_extract(source, '^[^0-9]*', 0)",
    "language": "lang",
    "origin": "source",
}


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def part_of(id_col: str, parts: int) -> Column:
    """A row's part by the CRC-32 of its id as text; used to hold rows out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def dedup_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without later copies of runs of three or more lines or 50 or more words."""
    return drop_repeated_lines(read_table(spark, tables, "documents"))


def dedup_substrings(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document, those in repeated passages of 35 words or more, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, tables, "documents"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Test items that stand in documents, exactly or edited."""
    return find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def predict_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(part_of("doc_id", 4) == 2, F.lit(False))
    rows = training_sample(docs.where(~held_out), LANGUAGE_ROWS, LANGUAGE_CHARS, "text", "lang")
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    return identify_languages(docs, train_language_model(rows), keep=["doc_id", "held_out"])


def judge_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, compression ratios and verdict of the quality rules for every document."""
    return apply_quality_rules(read_table(spark, tables, "documents"), keep=["doc_id"])


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, tables, "documents"), shingle_words=4, max_bits=4)


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of good quality of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(part_of("doc_id", 5) == 0, F.lit(False))
    labels = read_table(spark, tables, "labels").where(~held_out & F.col("quality").isin(0, 1))
    good_share = labels.agg(F.avg("quality")).first()[0] or 0.0
    rows = labelled_sample(docs, labels, QUALITY_ROWS, QUALITY_BYTES, "doc_id", "text", "quality")
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    scored = classify_quality(docs, train_quality_network(rows, good_share), keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def find_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return scan_licenses(read_table(spark, tables, "documents"), keep=["doc_id"])


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources weigh the same among siblings."""
    docs = read_table(spark, tables, "documents")
    return mix_sources(docs, SOURCE_LEVELS, {}).select("doc_id", *SOURCE_LEVELS, "n_tokens", "epoch")


def count_document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Greedy word pieces of every document.

    ``vocabulary`` is a file of ranked byte pieces (default: ``byte_bpe_50k.tiktoken`` in
    the folder that the environment variable TOKENIZER_DIR names).
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    automaton = build_automaton(read_ranked_pieces(path))
    return count_tokens(read_table(spark, tables, "documents"), automaton, keep=["doc_id"])


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its longest one, and digests of runs and collapsed text."""
    found = find_periodic_runs(docs, keep=["doc_id"])
    # Longest first; of equal ones that with the smallest start, then period.
    by_length = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    longest = F.array_max(by_length)["run"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[longest[c].alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def rank_benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that share most with each test item, by rare terms."""
    return search_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), k=50)


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Number of secrets of each pattern in every document, the places of all, and a digest of the patterns' ones."""
    found = scan_secrets(read_table(spark, tables, "documents"), keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("spans", lambda s: s["kind"] != LITERAL)
    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
