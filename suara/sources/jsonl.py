"""Read scored JSON Lines back with a declared schema, setting bad lines aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from suara.schemas import scored_schema

CORRUPT = "_corrupt_record"


@dataclass
class ReadResult:
    rows: DataFrame
    quarantine: DataFrame


def read_jsonl(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    recursive: bool = True,
    quarantine_path: str | None = None,
) -> ReadResult:
    """Parse every non-blank line of the files under ``path`` as one JSON object.

    Good lines become rows typed by ``schema`` (default: the scored schema); a
    missing key reads as null and unknown keys are ignored. A line that is not a JSON
    object, or has a value that does not fit its column's type, goes to
    ``quarantine`` with its raw text and file name instead. With ``quarantine_path``
    the bad lines are also written there as JSON Lines.
    """
    schema = schema or scored_schema()
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    lines = reader.text(path).select(
        F.col("value"), F.col("_metadata.file_path").alias("file_path")
    ).where(F.trim(F.col("value")) != "")
    parsed = lines.withColumn(
        "_parsed",
        F.from_json("value", with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}),
    )
    is_object = F.ltrim(F.col("value")).startswith("{")
    good = is_object & F.col("_parsed").isNotNull() & F.col(f"_parsed.{CORRUPT}").isNull()
    parsed = parsed.withColumn("_good", good)
    rows = parsed.where("_good").select(*[F.col(f"_parsed.{f.name}").alias(f.name) for f in schema.fields])
    bad = parsed.where(~F.col("_good")).select(F.col("value").alias("raw_line"), "file_path")
    if quarantine_path is not None:
        bad.write.mode("errorifexists").json(quarantine_path)
        bad = spark.read.schema(bad.schema).json(quarantine_path)
    return ReadResult(rows, bad)
