"""Frequent keys from a summary of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys the summary tracks. Its counts are then within about 0.02% of all rows.
TRACKED_KEYS = 10_000


def heavy_hitters(df: DataFrame, key: str, support_pct: float = 1.0) -> DataFrame:
    """Keys holding at least ``support_pct`` percent of all rows: ``key``, ``est_count``, ``pct``.

    One pass over ``key``; every task keeps a summary of fixed size, and Spark
    merges them. The share counts every row, NULL keys included, but NULL is
    never reported. Keys with a little less than the support may be returned
    too. ``support_pct`` is at least 0.5, far above the summary's error.
    """
    if support_pct < 0.5:
        raise ValueError("support_pct must be at least 0.5")
    floor = 0.9 * support_pct
    # NULL may take one of the places.
    most = math.ceil(100 / floor) + 1
    summary = df.select(F.col(key).alias("key")).agg(
        F.expr(f"approx_top_k(key, {most}, {TRACKED_KEYS})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    return (
        summary.select(F.explode("top").alias("top"), "total")
        .select(F.col("top.item").alias(key), F.col("top.count").alias("est_count"), (F.col("top.count") * 100.0 / F.col("total")).alias("pct"))
        .where(F.col(key).isNotNull() & (F.col("pct") >= floor))
    )
