"""Incremental scoring and merging into an existing scored output.

* :func:`score_new_candidates` scores only candidates absent from an earlier job's
  output and appends them as one more committed chunk, never rewriting old files.
* :class:`VersionedTable` keeps a scored table as numbered versions; a merge writes
  the next version in one Spark commit, and readers always see the newest complete
  version, so an update is atomic without rewriting in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from suara.functions.prompts import EXTRACTION_TEMPLATE, GENERAL_TEMPLATE
from suara.inference.client import ModelClient
from suara.inference.policy import InferencePolicy
from suara.inference.sentiment import score_sentiment
from suara.operators.joins import null_safe_on
from suara.operators.posts import candidate_posts
from suara.plans.jobs import CHUNK, JobResult, _committed_chunks, _observed, read_output
from suara.plans.run_log import RunLog
from suara.schemas import CANDIDATE_COLUMNS, POST_ID_TYPES, SCORED_COLUMNS
from suara.session import scratch_path
from suara.sinks.fs import Files
from suara.sources.tables import PlatformChoice


def unscored_candidates(candidates: DataFrame, scored: DataFrame) -> DataFrame:
    """Candidates whose six columns (nulls equal) match no row of ``scored``."""
    keys = scored.select(*CANDIDATE_COLUMNS)
    return candidates.join(keys, null_safe_on(candidates, keys, CANDIDATE_COLUMNS), "left_anti")


def score_new_candidates(
    spark: SparkSession,
    posts: DataFrame,
    periods: DataFrame,
    choice: PlatformChoice,
    output: str,
    client_factory: Callable[[], ModelClient],
    policy: InferencePolicy | None = None,
    template: str = GENERAL_TEMPLATE,
    extraction_template: str = EXTRACTION_TEMPLATE,
) -> JobResult:
    """Score the candidates not yet in ``output`` and append them as a new chunk.

    The earlier chunks are only read: the new candidates are staged below the
    checkpoint folder first, so the write never reads the folder it writes. The
    returned rows are the appended ones. Fails while the run that wrote ``output`` is
    unfinished, since its missing chunks would be scored twice.
    """
    files = Files(spark)
    run = RunLog(spark, output).latest()
    if run is not None and not run.complete:
        raise RuntimeError(f"the run that writes {output} is unfinished; let it end first")
    id_type = POST_ID_TYPES.get(choice.table_platform)
    earlier = read_output(spark, output, id_type)
    candidates = candidate_posts(posts, periods, require_mention=choice.requires_mention)
    staged = scratch_path(spark, "increment")
    unscored_candidates(candidates, earlier).write.parquet(staged)
    new = spark.read.parquet(staged)
    requests = Observation("increment_requests")
    scored = score_sentiment(
        new, client_factory, policy or InferencePolicy(),
        template=template, extraction_template=extraction_template, with_metrics=True,
        requests_observation=requests,
    )
    next_chunk = max(_committed_chunks(files, output), default=-1) + 1
    observed, obs = _observed(scored, f"increment_{next_chunk}")
    (
        observed.select(*SCORED_COLUMNS, F.lit(next_chunk).alias(CHUNK))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(CHUNK)
        .json(output)
    )
    result = JobResult(output, earlier.limit(0))
    result.metrics.add(obs.get)
    result.metrics.add_requests(requests.get)
    part = f"{output}/{CHUNK}={next_chunk}"
    if files.exists(part):
        result.rows = spark.read.schema(earlier.schema).json(part).select(*SCORED_COLUMNS)
    return result


class VersionedTable:
    """A Parquet table kept as folders ``v=<n>``; the newest committed one is current.

    ``partition_by`` names columns by whose values each version's files are laid out. Such a
    version without rows has no files, so it can be read only with a ``schema``.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: Sequence[str] = (), schema: str | None = None) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self.schema = schema
        self.files = Files(spark)

    def _numbers(self) -> list[int]:
        """Numbers of all version folders, those of crashed writes included."""
        entries = self.files.visible(self.path)
        return sorted(int(name[2:]) for name, is_dir, _ in entries if is_dir and name.startswith("v="))

    def versions(self) -> list[int]:
        return [n for n in self._numbers() if self.files.exists(f"{self.path}/v={n}/_SUCCESS")]

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no committed version")
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(f"{self.path}/v={versions[-1]}")

    def write(self, df: DataFrame, kept: DataFrame | None = None) -> int:
        """Commit ``df`` as the next version; returns its number.

        ``kept`` are further rows that come from the files of this table without a shuffle.
        They are laid out already, so they are copied by the tasks that read them.
        """
        version = (self._numbers() or [0])[-1] + 1
        if self.partition_by:
            # Few files a partition: small ones take one each, large ones are split.
            df = df.hint("rebalance", *self.partition_by)
        if kept is not None:
            df = df.unionByName(kept)
        df.write.mode("errorifexists").option("compression", "zstd").partitionBy(*self.partition_by).parquet(f"{self.path}/v={version}")
        return version

    def merge(self, source: DataFrame, keys=CANDIDATE_COLUMNS) -> int:
        """Upsert ``source`` on ``keys`` (nulls equal) and commit the result as a new version.

        A source row replaces the current row with the same key, an unmatched source
        row is inserted, and unmatched current rows stay.
        """
        current = self.read()
        source_keys = source.select(*keys)
        kept = current.join(source_keys, null_safe_on(current, source_keys, keys), "left_anti")
        return self.write(source.select(*current.columns).unionByName(kept))
