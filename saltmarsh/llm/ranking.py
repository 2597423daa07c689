"""Positions and running totals inside groups of any size.

A plain window over a group sorts the whole group in one task. Here a group is
cut into buckets first: each task orders one bucket, and a small table of
bucket totals says where every bucket starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__bucket"


def with_running_total(
    rows: DataFrame, group: str, order: list[Column], value: Column, out: str, bucket: str = BUCKET
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in ``group``.

    Rows are ordered by ``bucket`` and then by ``order``. ``group`` and
    ``bucket`` hold no nulls, ``value`` is a whole number, and ``rows`` must be a stored table when its
    bucket came from a partition id. The bucket column is dropped.
    """
    totals = rows.groupBy(group, bucket).agg(F.sum(value).alias("__total"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(group, bucket, F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, [group, bucket])
        .withColumn(out, F.col("__start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .select(*[c for c in rows.columns if c != bucket], out)
    )
