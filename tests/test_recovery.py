"""A scoring job whose Python worker dies mid-task still commits exactly its rows."""

import json
import os
import subprocess
import sys
import tempfile
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent

SCRIPT = """
import json, sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
spark.sparkContext.setLogLevel("OFF")
spark.sparkContext.setCheckpointDir({scratch!r} + "/checkpoints")
from suara.clients.digest import DigestClient
from suara.clients.faults import CrashOnceClient
from suara.inference.policy import InferencePolicy
from suara.plans import offline
from suara.plans.jobs import score_posts_job
from suara.sources.tables import choose_platform, read_periods, read_platform_posts
tables = {tables!r}
choice = choose_platform("twitter")

def run(root, client):
    result = score_posts_job(
        spark, read_platform_posts(spark, tables, "twitter"), read_periods(spark, tables), choice,
        root, client, InferencePolicy(partitions=4), template=offline.GENERAL,
        extraction_template=offline.EXTRACTION)
    return sorted(map(lambda r: json.dumps(list(r)), result.rows.collect()))

crashed = run({scratch!r} + "/crash", CrashOnceClient(DigestClient(), {scratch!r} + "/marker"))
clean = run({scratch!r} + "/clean", DigestClient())
import os
print(json.dumps({{"equal": crashed == clean, "rows": len(clean),
                  "crashed": os.path.exists({scratch!r} + "/marker/crashed")}}))
"""


def test_job_survives_a_lost_worker(data_dir):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    code = SCRIPT.format(root=str(ROOT), scratch=scratch, tables=str(data_dir / "odd"))
    out = subprocess.run(
        [sys.executable, "-c", code], capture_output=True, text=True, timeout=600, env=dict(os.environ)
    )
    last = out.stdout.strip().splitlines()[-1]
    result = json.loads(last)
    assert result == {"equal": True, "rows": result["rows"], "crashed": True}
    assert result["rows"] > 0
