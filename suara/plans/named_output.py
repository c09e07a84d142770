"""The scoring job with its output written by :func:`suara.sinks.jsonl.write_jsonl`."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from suara.plans.jobs import JobResult, output_folder, read_output, score_posts_job
from suara.plans.run_log import RunLog
from suara.schemas import POST_ID_TYPES
from suara.sinks.fs import Files
from suara.sinks.jsonl import DEFAULT_TEMPLATE, write_jsonl
from suara.sources.tables import PlatformChoice


def score_posts_to_files(
    spark: SparkSession,
    posts,
    periods,
    choice: PlatformChoice,
    root: str,
    client_factory,
    policy=None,
    writer: Mapping[str, Any] | None = None,
    output: str | None = None,
    **job,
) -> JobResult:
    """Score a platform and write the rows with any options of the JSON Lines writer.

    ``writer`` holds options of ``write_jsonl`` (shards, names, codec, caps, ...); files are
    named ``<prefix>-SSSSS-of-NNNNN<suffix>`` unless it says otherwise. The prefix is
    ``output``, by default ``<root>/<platform>/alt/inference``. Other arguments are those of
    :func:`~suara.plans.jobs.score_posts_job`.

    Rows are scored and committed chunk by chunk in ``<prefix>-scored`` first, then written
    from there, so no option makes the model see a row twice. Called again after a stop, the
    job goes on with its own chunks, and repeats the last step if that was cut off.
    """
    prefix = output or output_folder(root, choice.output_name)
    scored, files = f"{prefix}-scored", Files(spark)
    run = RunLog(spark, scored).latest()
    ended = run is not None and run.complete
    if files.list(prefix) and (run is None or files.exists(f"{run.folder}/written")):
        raise FileExistsError(f"{prefix} already holds output")
    if ended:
        result = JobResult(scored, read_output(spark, scored, POST_ID_TYPES.get(choice.table_platform)))
    else:
        result = score_posts_job(spark, posts, periods, choice, root, client_factory, policy, output=scored, **job)
        run = RunLog(spark, scored).latest()
    # What lies at the prefix now can only be left from a write of this run that was cut off.
    options = {"shard_template": DEFAULT_TEMPLATE} | dict(writer or {})
    write_jsonl(result.rows, prefix, overwrite=True, **options)
    files.write_text(f"{run.folder}/written", "")
    result.output = prefix
    return result
