"""Scored files of an earlier pipeline, whose fields have no single type, as one typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suara.schemas import CANDIDATE_COLUMNS, INFERENCE_ERROR, PLATFORMS, SCORED_COLUMNS


def read_earlier_output(
    spark: SparkSession, root: str, platforms: Sequence[str] = PLATFORMS, other: str = "twitter"
) -> DataFrame:
    """The rows of ``<root>/<folder>/alt/inference-*.json``, once per platform and candidate.

    ``platform`` is the folder's name if it is one of ``platforms``, else ``other``, whose posts
    were scored under any unknown name. Ids may be numbers or text and become decimal text,
    exact at any length; a score may be a number or text, and is null where it is no number.
    Of candidates found more than once, one that was scored without failure comes first.
    A line that is no JSON object fails the read, so that no post gets lost unseen.
    """
    lines = spark.read.text(f"{root.rstrip('/')}/*/alt/inference-*.json")
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/alt/[^/]+$", 1)
    # Read as text, a field keeps every digit of a number.
    fields = F.from_json("value", ", ".join(f"{c} string" for c in SCORED_COLUMNS), {"mode": "FAILFAST"})
    rows = lines.select(F.when(folder.isin(*platforms), folder).otherwise(other).alias("platform"), fields.alias("row"))
    rows = rows.select("platform", "row.*").withColumn("score", F.expr("try_cast(score AS double)"))
    best = F.min(F.struct(F.col("sentiment") == INFERENCE_ERROR, "sentiment", "score")).alias("best")
    once = rows.groupBy("platform", *CANDIDATE_COLUMNS).agg(best)
    return once.select("platform", *CANDIDATE_COLUMNS, "best.sentiment", "best.score")


def import_earlier_output(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the earlier rows as a Parquet table at ``path`` and return it read back.

    The jobs in :mod:`suara.plans.incremental` can leave out what this table holds, so no post
    is paid for twice. No model is called.
    """
    rows = read_earlier_output(spark, root)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
