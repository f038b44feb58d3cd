"""Parallel reads from an operational relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sql_source(spark: SparkSession, url: str, table: str,
                    filters: Mapping[str, Any] | None = None,
                    partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None,
                    properties: Mapping[str, str] | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in parallel with equality filters on bound values.

    Filter values are applied as DataFrame predicates, which Spark pushes into
    the database query with values rendered by the JDBC dialect (never by
    string formatting here). With ``partition_column`` and bounds the read is
    split into ``num_partitions`` range queries that run as separate tasks.
    A filter that matches nothing yields an empty DataFrame with the table's
    columns.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", str(fetch_size)).option("pushDownPredicate", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    df = reader.load()
    for column, value in (filters or {}).items():
        df = df.filter(F.col(column).isNull() if value is None else F.col(column) == F.lit(value))
    return df
