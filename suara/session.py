"""Session settings the jobs rely on, and lookup of the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings that the jobs assume. They are applied only where the session leaves them
#: unset, so a cluster's own configuration wins.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set each of :data:`RECOMMENDED_CONF` that the session has not set itself."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut lineage and stage intermediate tables below it, so it must be visible to
    every executor (HDFS, an object store or a shared mount), never a machine-local
    folder. Raises when the session names none.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no checkpoint folder is set: configure spark.checkpoint.dir "
            "or call SparkContext.setCheckpointDir with a shared folder"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/suara-{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """A frame written once as a table in the shared checkpoint folder, and read from there.

    For rounds of joins: Spark plans with the table's true size, while a checkpoint hands on
    an estimate that multiplies from join to join until planning never ends. It also forgets
    how the rows were partitioned, which would keep it from splitting frequent keys later.
    ``compression`` is the table's codec (default: the session's); zstd suits texts.
    """
    path = scratch_path(frame.sparkSession, "stored")
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
