"""Scoring on executors that lack the package, under a locale with its own letter cases."""

import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.driver.extraJavaOptions", "-Duser.language=tr -Duser.region=TR").getOrCreate())

def importable(batches):
    import importlib.util
    import pyarrow as pa
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"found": [importlib.util.find_spec("suara") is not None]})

from suara.clients.digest import DigestClient
from suara.functions.text import mentions_literal
from suara.inference import score_sentiment
columns = ["post_id", "text", "entity", "keyword", "search_term", "author_id"]
rows = spark.createDataFrame([("1", "BANK INDAH ramai", "bank indah", "k", "s", "a")], columns)
print("importable", spark.range(1).mapInArrow(importable, "found boolean").first()[0])
print("scored", score_sentiment(rows, DigestClient()).count())
print("mentioned", rows.where(mentions_literal("text", "entity")).count())
"""


def test_executors_need_no_package_and_case_ignores_the_locale(spark, scratch):
    root = str(Path(__file__).resolve().parent.parent)
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=scratch, capture_output=True, text=True, env=_plain_environment())
    assert done.stdout.split("\n")[:3] == ["importable False", "scored 1", "mentioned 1"], done.stderr[-2000:]


def _plain_environment():
    import os

    return {k: v for k, v in os.environ.items() if k not in ("PYTHONPATH", "PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")}
