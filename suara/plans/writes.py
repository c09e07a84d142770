"""Runs of the JSON Lines writer options over scored rows of a folder of tables.

Each run scores candidates with the offline presets while writing them, then
reads the written folder back, so the model is called once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from suara.plans.scoring import score_candidates
from suara.plans.selection import platform_candidates
from suara.schemas import POST_ID_TYPES, scored_schema
from suara.session import scratch_path
from suara.sinks.jsonl import write_jsonl as write
from suara.sinks.jsonl import written_files


def scored(spark: SparkSession, tables_dir: str, platform: str = "twitter") -> DataFrame:
    return score_candidates(spark, platform_candidates(spark, tables_dir, platform))


def read_back(spark: SparkSession, path: str, platform: str = "twitter") -> DataFrame:
    """A written folder parsed with the scored schema (compressed files decoded)."""
    return spark.read.schema(scored_schema(POST_ID_TYPES[platform])).json(path)


def write_jsonl(spark: SparkSession, tables_dir: str, path: str | None = None,
                suffix: str = ".json", overwrite: bool = False) -> DataFrame:
    path = path or scratch_path(spark, "jsonl")
    write(scored(spark, tables_dir), path, suffix=suffix, overwrite=overwrite)
    return read_back(spark, path)


def write_jsonl_shards(spark: SparkSession, tables_dir: str, n: int = 4, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "shards")
    write(scored(spark, tables_dir), path, num_shards=n)
    return written_files(spark, path)


def write_jsonl_max_records(spark: SparkSession, tables_dir: str, m: int = 1000, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "records")
    write(scored(spark, tables_dir), path, max_records=m)
    return written_files(spark, path)


def write_jsonl_max_bytes(spark: SparkSession, tables_dir: str, cap: int = 65536, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "bytes")
    write(scored(spark, tables_dir, "facebook"), path, max_bytes=cap)
    return written_files(spark, path, with_bytes=True)


def write_jsonl_compressed(spark: SparkSession, tables_dir: str, codec: str = "gzip",
                           suffix: str = ".json", path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "compressed")
    write(scored(spark, tables_dir), path, compression=codec, suffix=suffix)
    return read_back(spark, path)


def write_jsonl_named(spark: SparkSession, tables_dir: str, n: int = 3, root: str | None = None,
                      template: str = "-SSSSS-of-NNNNN", suffix: str = ".json") -> DataFrame:
    prefix = f"{root or scratch_path(spark, 'named')}/twitter/alt/inference"
    write(scored(spark, tables_dir), prefix, num_shards=n, shard_template=template, suffix=suffix)
    return written_files(spark, prefix)


def write_jsonl_ascii_escaped(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    path = path or scratch_path(spark, "ascii")
    write(scored(spark, tables_dir, "instagram"), path, ascii_only=True)
    return read_back(spark, path, "instagram")
