"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saltmarsh.session import scratch_path
from saltmarsh.sources.lake import read_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then all see the same rows (values such as partition ids do
    not change when a task runs again), and a lost executor costs a reread,
    not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of the lake at ``root``."""
    return read_table(spark, root, "documents")
