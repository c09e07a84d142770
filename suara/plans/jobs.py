"""The scoring job: select a platform's candidates, score them, write JSON Lines.

Layout of one job's output folder ``<root>/<platform>/alt/inference``::

    chunk=0/part-....json     scored rows of chunk 0, one JSON object per line
    chunk=1/part-....json
    ...

Candidates are split into ``chunks`` by a hash of their columns. A run gets an id and a
record beside the output (``suara.plans.run_log``), stages its distinct candidates once
below the session's checkpoint folder, one folder per chunk, and then scores and writes
chunk by chunk. Called again after a stop, the job goes on from that record with the same
staged candidates and scores only the chunks not yet marked as done.

Scoring runs inside the write, so model calls happen once per chunk (plus Spark's
own task retries); the rows returned are the committed files read back.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from suara.functions.prompts import EXTRACTION_TEMPLATE, GENERAL_TEMPLATE
from suara.inference.client import ModelClient
from suara.inference.policy import InferencePolicy
from suara.inference.runner import METRICS, row_key
from suara.inference.sentiment import score_sentiment
from suara.operators.posts import candidate_posts
from suara.operators.quality import post_row_issues, quarantine_dropped
from suara.plans.run_log import Run, RunLog
from suara.schemas import CANDIDATE_COLUMNS, INFERENCE_ERROR, POST_ID_TYPES, SCORED_COLUMNS, scored_schema
from suara.sinks.fs import Files
from suara.sources.tables import PlatformChoice

log = logging.getLogger(__name__)

CHUNK = "chunk"
#: JSON options that keep all digits of a timestamp; Spark writes milliseconds by default.
MICROSECONDS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def output_folder(root: str, platform_name: str) -> str:
    """Where the job for ``platform_name`` writes: ``<root>/<name>/alt/inference``."""
    return f"{root.rstrip('/')}/{platform_name}/alt/inference"


def quarantine_folder(root: str, platform_name: str) -> str:
    """Where rows dropped by the mention rule are set aside, beside the output."""
    return f"{root.rstrip('/')}/{platform_name}/alt/quarantine"


@dataclass
class JobMetrics:
    """Counts of one run, summed over the chunks it scored."""

    rows_in: int = 0
    rows: int = 0
    classify_requests: int = 0
    extract_requests: int = 0
    failed_rows: int = 0
    error_rows: int = 0
    throttled_secs: float = 0.0
    chunks_scored: int = 0
    chunks_skipped: int = 0

    def add(self, values: dict) -> None:
        self.rows += int(values.get("rows") or 0)
        self.classify_requests += int(values.get("classify_requests") or 0)
        self.extract_requests += int(values.get("extract_requests") or 0)
        self.failed_rows += int(values.get("failed_rows") or 0)
        self.error_rows += int(values.get("error_rows") or 0)
        self.throttled_secs += float(values.get("throttled_secs") or 0.0)

    def add_requests(self, values: dict) -> None:
        self.classify_requests += int(values.get("classify_requests") or 0)
        self.extract_requests += int(values.get("extract_requests") or 0)
        self.throttled_secs += float(values.get("throttled_secs") or 0.0)


@dataclass
class JobResult:
    output: str
    rows: DataFrame
    metrics: JobMetrics = field(default_factory=JobMetrics)
    issues: dict[str, int] = field(default_factory=dict)


def _observed(scored: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Row counts of a scored frame, observed as it is written."""
    obs = Observation(name)
    m = F.col(METRICS)
    observed = scored.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(m["failed"], 1)).alias("failed_rows"),
        F.count(F.when(F.col("sentiment") == INFERENCE_ERROR, 1)).alias("error_rows"),
    )
    return observed, obs


def _committed_chunks(files: Files, output: str) -> set[int]:
    done = set()
    for name, is_dir, _ in files.visible(output):
        if is_dir and name.startswith(f"{CHUNK}="):
            done.add(int(name.split("=", 1)[1]))
    return done


def stage_candidates(candidates: DataFrame, run: Run) -> None:
    """Write the distinct candidates once, in a folder for each chunk.

    Rebalancing by chunk bounds the number of files: large chunks are split and small
    ones take one file each.
    """
    chunk = F.pmod(F.xxhash64(row_key(tuple(run.by))), F.lit(run.chunks)).cast("int")
    rows = candidates.withColumn(CHUNK, chunk)
    if run.chunks > 1:
        rows = rows.hint("rebalance", CHUNK)
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy(CHUNK).parquet(run.staging)


def _find_run(runs: RunLog, files: Files, output: str, overwrite: bool) -> Run | None:
    """The unfinished run to go on with, None for a new one; fails if output is in the way."""
    if overwrite:
        return None
    run, entries, committed = runs.latest(), files.visible(output), _committed_chunks(files, output)
    if run is None or run.complete:
        if entries:
            raise FileExistsError(f"{output} already holds output; pass overwrite to replace it")
        return None
    if run.done and not entries:
        return None
    if missing := sorted(run.done - committed):
        raise FileNotFoundError(f"{output} has lost finished chunks {missing[:5]}; pass overwrite to start afresh")
    foreign = [n for n, is_dir, _ in entries if not (is_dir and n.startswith(f"{CHUNK}="))]
    if foreign and not run.replaces:
        raise FileExistsError(f"{output} holds files this job did not write: {foreign[:3]}")
    return run


def read_output(spark: SparkSession, output: str, post_id_type=None) -> DataFrame:
    """The scored rows of a job's output folder, typed by the scored schema."""
    schema = scored_schema(post_id_type) if post_id_type is not None else scored_schema()
    files = Files(spark)
    if not _committed_chunks(files, output):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).json(output)
    return rows.select(*SCORED_COLUMNS)


def set_aside(posts: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Write the post rows that the mention rule drops to ``path``; returns them read back."""
    rows = quarantine_dropped(posts)
    rows.write.mode("overwrite").option("compression", compression).options(ignoreNullFields="false", **MICROSECONDS).json(path)
    return posts.sparkSession.read.schema(rows.schema).options(**MICROSECONDS).json(path)


def score_posts_job(
    spark: SparkSession,
    posts: DataFrame,
    periods: DataFrame,
    choice: PlatformChoice,
    root: str,
    client_factory: Callable[[], ModelClient],
    policy: InferencePolicy | None = None,
    template: str = GENERAL_TEMPLATE,
    extraction_template: str = EXTRACTION_TEMPLATE,
    target: str | None = None,
    chunks: int = 1,
    after_chunk: Callable[[int], None] | None = None,
    overwrite: bool = False,
    quarantine: bool = True,
    output: str | None = None,
    report_issues: bool = False,
    once_per_prompt: bool = False,
    writer_options: Mapping[str, str] | None = None,
) -> JobResult:
    """Select, score and write one platform; resumable by chunk (see module doc).

    ``target`` switches to the entity-targeted prompt. ``after_chunk`` is called with the
    number of each chunk once it is committed; what it raises stops the job, and the next
    call goes on with the run's own chunks. An output folder that holds a finished run, or
    files of others, is an error unless ``overwrite``, which starts a new run and replaces
    all of it. ``output`` replaces the default folder ``<root>/<name>/alt/inference``; its
    quarantine then lies beside it. ``writer_options`` go to Spark's JSON writer, such as
    ``compression``, which the quarantine has too, or ``maxRecordsPerFile``.
    ``report_issues`` counts the raw rows per data issue before scoring and logs
    them (one extra aggregation over the posts). ``once_per_prompt`` sends each
    distinct prompt once per run: chunks are then cut by the prompt's inputs (text,
    and the entity for targeted prompts), so equal prompts share a chunk.
    """
    policy = policy or InferencePolicy()
    files = Files(spark)
    aside = f"{output}-quarantine" if output else quarantine_folder(root, choice.output_name)
    output = output or output_folder(root, choice.output_name)
    if not choice.known:
        log.warning(
            "platform %r is unknown: scoring %s posts, writing under %s",
            choice.output_name, choice.table_platform, output,
        )
    runs = RunLog(spark, output)
    run = _find_run(runs, files, output, overwrite)
    resumed = run is not None
    if run is None:
        prompt_inputs = ("text",) + ((target,) if target else ())
        run = runs.begin(chunks, prompt_inputs if once_per_prompt else CANDIDATE_COLUMNS, overwrite)

    issues = {}
    if report_issues:
        counts = post_row_issues(posts, periods, choice.output_name).collect()
        issues = {r.issue: int(r.rows) for r in counts}
        log.info("data issues in %s posts before scoring: %s", choice.output_name, issues)

    staged_here = not files.exists(f"{run.staging}/_SUCCESS")
    if staged_here:
        if run.done:
            raise FileNotFoundError(f"the candidates staged in {run.staging} are gone; pass overwrite to start afresh")
        stage_candidates(candidate_posts(posts, periods, require_mention=choice.requires_mention), run)
    if quarantine and choice.requires_mention and not (resumed and files.exists(f"{aside}/_SUCCESS")):
        set_aside(posts, aside, (writer_options or {}).get("compression", "none"))

    present = sorted(int(n.split("=", 1)[1]) for n, is_dir, _ in files.visible(run.staging) if is_dir)
    pending = [k for k in present if k not in run.done]
    result = JobResult(output, spark.createDataFrame([], scored_schema()), issues=issues)
    metrics = result.metrics
    metrics.chunks_skipped = len(present) - len(pending)
    if run.replaces and not present:
        result.rows.write.mode("overwrite").json(output)
    for k in pending:
        chunk_rows = spark.read.parquet(f"{run.staging}/{CHUNK}={k}")
        metrics.rows_in += chunk_rows.count()
        requests = Observation(f"requests_{k}")
        scored = score_sentiment(
            chunk_rows,
            client_factory,
            policy,
            template=template,
            extraction_template=extraction_template,
            target=target,
            with_metrics=True,
            once_per_prompt=once_per_prompt,
            requests_observation=requests,
        )
        observed, obs = _observed(scored, f"chunk_{k}")
        # The first chunk of a replacing run clears the old output; every other chunk
        # replaces only what an unfinished write of its own may have left.
        clears = run.replaces and not run.done
        (
            observed.select(*SCORED_COLUMNS, F.lit(k).alias(CHUNK))
            .write.mode("overwrite")
            .options(**(writer_options or {}))
            .option("partitionOverwriteMode", "static" if clears else "dynamic")
            .option("ignoreNullFields", "false")
            .partitionBy(CHUNK)
            .json(output)
        )
        runs.mark_chunk(run, k)
        metrics.add(obs.get)
        metrics.add_requests(requests.get)
        metrics.chunks_scored += 1
        if after_chunk is not None:
            after_chunk(k)
    runs.mark_complete(run)
    log.info("%s is complete: %s", output, metrics)
    if staged_here:
        files.delete_own(run.staging)
    result.rows = read_output(spark, output, POST_ID_TYPES.get(choice.table_platform))
    return result
