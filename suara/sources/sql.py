"""Run SQL text over named tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``sql`` with each name in ``tables`` bound to its DataFrame.

    The names are passed as query parameters, not registered as global views, so
    concurrent queries in one session cannot see each other's bindings. Refer to a
    table as ``{name}`` in the SQL text.
    """
    return spark.sql(sql, **dict(tables))
