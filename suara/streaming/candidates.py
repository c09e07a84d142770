"""Distinct candidate posts from a stream of scraped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from suara.operators.posts import filter_entity_mention, filter_text_present, project_posts
from suara.schemas import CANDIDATE_COLUMNS


def new_candidates(stream: DataFrame, require_mention: bool = False) -> DataFrame:
    """Candidates not emitted before, however late their rows arrive.

    The row filters of the batch selection run per row; the period join is left
    out because it keeps every row and contributes no column. Deduplication keeps
    a digest of 32 bytes per candidate in the state store, not its text. It has no
    watermark, since a repeat may arrive at any time; use the RocksDB provider.
    """
    rows = filter_text_present(stream)
    if require_mention:
        rows = filter_entity_mention(rows)
    row = F.to_json(F.struct(*CANDIDATE_COLUMNS), {"ignoreNullFields": "false"})
    keyed = project_posts(rows).withColumn("_digest", F.unhex(F.sha2(row, 256)))
    return keyed.dropDuplicates(["_digest"]).drop("_digest")


def stream_candidates(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    require_mention: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each batch's new candidates to Parquet files at ``output``.

    The file sink commits each batch in its own log, so a restart neither loses nor
    repeats rows.
    """
    writer = (
        new_candidates(stream, require_mention)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(output)
