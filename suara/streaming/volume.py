"""Per-entity daily post counts kept up to date from a stream with late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from suara.operators.posts import filter_text_present, with_post_date
from suara.plans.incremental import VersionedTable

GROUP = ("entity", "post_date")


def daily_volume_updates(stream: DataFrame) -> DataFrame:
    """What each new row adds to the totals of its (entity, UTC day): ``rows``, ``distinct_posts``.

    Every row with text adds a row, and the first one of each (entity, day, post) key also
    gives a line that adds a distinct post. Only these keys are kept as state. No watermark,
    so a row arriving days late still counts for its own day.
    """
    rows = with_post_date(filter_text_present(stream)).select(*GROUP, "post_id")
    counted = rows.select(*GROUP, F.lit(1).alias("rows"), F.lit(0).alias("distinct_posts"))
    first_seen = rows.dropDuplicates([*GROUP, "post_id"]).select(
        *GROUP, F.lit(0).alias("rows"), F.lit(1).alias("distinct_posts")
    )
    return counted.unionByName(first_seen)


def stream_daily_volume(
    stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a versioned result table at ``table_path`` current, one version per batch.

    The table itself holds the running totals, and each batch adds its counts to them; the new
    version is committed in one Spark write named after the batch id, so a replayed batch is
    skipped and never counted twice.
    """
    spark = stream.sparkSession
    table = VersionedTable(spark, table_path)

    def merge(updates: DataFrame, batch_id: int) -> None:
        if table.files.exists(f"{table.path}/v={batch_id + 1}/_SUCCESS"):
            # Replayed after a restart: run the batch so its state still commits.
            updates.write.format("noop").mode("overwrite").save()
            return
        if table.versions():
            updates = table.read().unionByName(updates)
        totals = updates.groupBy(*GROUP).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows", "distinct_posts")])
        totals.write.mode("overwrite").parquet(f"{table.path}/v={batch_id + 1}")

    writer = (
        daily_volume_updates(stream)
        .writeStream.outputMode("append")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
