"""Exact interpolated percentiles that never hold a large group in one task.

The result for quantile q of a group with n values is the linear
interpolation between the sorted values at positions ``floor(q * (n - 1))``
and ``ceil(q * (n - 1))`` (0-based), as pandas and Spark's ``percentile`` do.

Spark's ``percentile`` aggregate keeps every distinct value of a group in the
task that finishes the group. ``exact_percentiles`` first measures the
largest group; when it is within ``max_group_values`` that aggregate is used,
and beyond it the values are selected by rank instead:

1. all values are sorted by ``(group, value)`` with a range-partitioned
   global sort, which samples the keys and so splits a huge group over many
   tasks; the sorted table is checkpointed, so positions stay fixed;
2. each row's position inside its task comes from
   ``monotonically_increasing_id`` (task id in the upper bits, row index in
   the lower 33 bits);
3. per task and group the first position and the row count form a small
   segment table; a running sum over it gives each segment's rank offset;
4. the target ranks are mapped to positions and fetched with an equi-join on
   the unique position, then interpolated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltmarsh.session import cut_lineage

# Largest group (number of non-NULL values) handed to Spark's percentile aggregate.
DEFAULT_MAX_GROUP_VALUES = 1_000_000

_ROW_BITS = 33


def _aggregate(df: DataFrame, group: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    qs = list(quantiles.values())
    pct = F.percentile(F.col(value), F.array(*[F.lit(float(q)) for q in qs]))
    return df.groupBy(*group).agg(pct.alias("__p")).select(
        *group, *[F.col("__p")[i].alias(name) for i, name in enumerate(quantiles)]
    )


def _by_rank(df: DataFrame, group: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    group = list(group)
    values = df.where(F.col(value).isNotNull()).select(*group, value)
    ranked = cut_lineage(values.orderBy(*group, value).withColumn("__id", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("__task", F.shiftright("__id", _ROW_BITS)).withColumn(
        "__row", F.col("__id") - F.shiftleft(F.col("__task"), _ROW_BITS)
    )
    segments = ranked.groupBy(*group, "__task").agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__cnt"))
    in_group = Window.partitionBy(*group).orderBy("__task")
    segments = segments.withColumn(
        "__before", F.coalesce(F.sum("__cnt").over(in_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("__n", F.sum("__cnt").over(Window.partitionBy(*group)))
    targets = []
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("__n") - F.lit(1)).cast("double")
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            targets.append(
                segments.select(
                    *group,
                    F.lit(name).alias("__q"),
                    F.lit(side).alias("__side"),
                    (pos - F.floor(pos)).alias("__frac"),
                    rank.cast("long").alias("__rank"),
                    "__task",
                    "__first",
                    "__before",
                    "__cnt",
                )
            )
    wanted = targets[0]
    for t in targets[1:]:
        wanted = wanted.unionByName(t)
    wanted = wanted.where((F.col("__rank") >= F.col("__before")) & (F.col("__rank") < F.col("__before") + F.col("__cnt")))
    wanted = wanted.select(
        *group,
        "__q",
        "__side",
        "__frac",
        (F.shiftleft(F.col("__task"), _ROW_BITS) + F.col("__first") + F.col("__rank") - F.col("__before")).alias("__id"),
    )
    picked = wanted.join(ranked.select("__id", F.col(value).alias("__v")), "__id")
    per_q = picked.groupBy(*group, "__q").agg(
        F.max(F.when(F.col("__side") == "lo", F.col("__v"))).alias("__lo"),
        F.max(F.when(F.col("__side") == "hi", F.col("__v"))).alias("__hi"),
        F.max("__frac").alias("__frac"),
    )
    interpolated = per_q.select(
        *group, "__q", (F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col("__frac")).alias("__val")
    )
    wide = interpolated.groupBy(*group).pivot("__q", list(quantiles)).agg(F.first("__val"))
    return wide.select(*group, *list(quantiles))


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    max_group_values: int = DEFAULT_MAX_GROUP_VALUES,
) -> DataFrame:
    """Per group, each named quantile of ``value`` (NULLs ignored), exactly.

    Groups whose values are all NULL get no row; join the result to the
    group list when such groups must appear.
    """
    largest = (
        df.where(F.col(value).isNotNull()).groupBy(*group).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    )
    if largest is None or largest <= max_group_values:
        return _aggregate(df.where(F.col(value).isNotNull()), group, value, quantiles)
    return _by_rank(df, group, value, quantiles)
