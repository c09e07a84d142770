"""Steps of a long job that each leave a table and are never done twice."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from suara.sinks.fs import Files


class Steps:
    """Tables below ``path``, one per named step.

    A step's table gets a folder of its own, and a small file that names the folder once it
    is complete. What a stopped run left half written is therefore never read, and the step
    is done again beside it. No folder is renamed, so this holds on object stores too.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path, self.files = spark, path.rstrip("/"), Files(spark)

    def _mark(self, name: str) -> str:
        return f"{self.path}/{name}.done"

    def ended(self, name: str) -> bool:
        return self.files.exists(self._mark(name))

    def end(self, name: str, note: str = "") -> None:
        self.files.write_text(self._mark(name), note)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{self.files.read_text(self._mark(name))}")

    def once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table of step ``name``, made now unless an earlier run has."""
        if not self.ended(name):
            folder = f"{name}-{uuid.uuid4().hex[:12]}"
            make().write.option("compression", "zstd").parquet(f"{self.path}/{folder}")
            self.end(name, folder)
        return self.read(name)
