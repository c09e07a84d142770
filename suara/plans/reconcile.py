"""Check of a finished run: do its files hold exactly the candidates they should?"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from suara.schemas import CANDIDATE_COLUMNS, scored_schema
from suara.session import scratch_path

log = logging.getLogger(__name__)


def output_problems(candidates: DataFrame, written: DataFrame) -> DataFrame:
    """Candidates missing from ``written`` or repeated there, and rows that are no candidates.

    Rows are compared on the six candidate columns, nulls equal. ``problem`` is ``missing``,
    ``repeated`` or ``unexpected``, ``copies`` the number of rows written. Both sides are
    counted in one aggregation, so neither is joined with the other.
    """
    wanted = candidates.select(*CANDIDATE_COLUMNS, F.lit(1).alias("wanted"), F.lit(0).alias("copy"))
    found = written.select(*CANDIDATE_COLUMNS, F.lit(0).alias("wanted"), F.lit(1).alias("copy"))
    counts = wanted.unionByName(found).groupBy(*CANDIDATE_COLUMNS).agg(
        F.max("wanted").alias("wanted"), F.sum("copy").alias("copies")
    )
    problem = (
        F.when(F.col("wanted") == 0, "unexpected").when(F.col("copies") == 0, "missing").when(F.col("copies") > 1, "repeated")
    )
    return counts.select(*CANDIDATE_COLUMNS, problem.alias("problem"), "copies").where(F.col("problem").isNotNull())


@dataclass
class Reconciliation:
    """``complete`` says that no problem was found."""

    complete: bool
    problems: DataFrame


def reconcile_output(spark: SparkSession, output: str, candidates: DataFrame) -> Reconciliation:
    """Compare the JSON Lines files below ``output`` with the candidates they should hold."""
    schema = scored_schema(candidates.schema["post_id"].dataType)
    written = spark.read.schema(schema).option("recursiveFileLookup", "true").json(output)
    path = scratch_path(spark, "problems")
    output_problems(candidates, written).write.parquet(path)
    problems = spark.read.parquet(path)
    counts = {r.problem: r["count"] for r in problems.groupBy("problem").count().collect()}
    if counts:
        log.warning("%s is incomplete: %s", output, counts)
    return Reconciliation(not counts, problems)
