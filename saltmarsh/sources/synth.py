"""Reproducible synthetic customers and skewed purchases.

Every value is a hash of the row's id, a seed and a tag, so the tables are the
same on every run and every task retry, and no value depends on the clock:
dates count back from an ``as_of`` parameter. Rows come from ``spark.range``,
so generation is spread over all tasks with no loop over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.functions.keys import customer_segment, uniform_value
from saltmarsh.functions.time import MICROS_PER_DAY, days_before
from saltmarsh.sources import schemas

# Signup dates fall 0 to 1,799 days before the as_of date.
SIGNUP_SPAN_DAYS = 1800

# Hot rows are timed in the second half of the day (12:00:00 to 23:59:59 UTC).
HOT_FIRST_SECOND = 12 * 3600


def gen_customers(spark: SparkSession, n: int, as_of: dt.date, seed: int = 42) -> DataFrame:
    """Customers ``0..n-1`` with segment (VIP when id % 10 < 2) and a signup date."""
    ids = spark.range(0, n).withColumnRenamed("id", "customer_id")
    offset = F.floor(uniform_value("customer_id", 0, SIGNUP_SPAN_DAYS, seed, "signup"))
    return ids.select(
        "customer_id",
        customer_segment("customer_id").alias("segment"),
        days_before(F.lit(as_of), offset).alias("signup_date"),
    )


def gen_transactions(
    spark: SparkSession,
    n: int,
    days: int,
    n_customers: int,
    hot_share: float = 0.2,
    as_of: dt.date | None = None,
    seed: int = 42,
    hot_key: int = 0,
) -> DataFrame:
    """A skewed purchase fact over the ``days`` UTC days before ``as_of``.

    Each day gets ``n // days`` rows, of which ``floor(per_day * hot_share)``
    belong to ``hot_key`` and are timed in the afternoon; the others get a
    uniform customer in ``1..n_customers-1`` and a uniform time of day.
    ``id`` restarts every day and for each of the hot and normal halves.
    Amounts are uniform in [0, 200) with two decimals.
    """
    as_of = as_of or dt.date.today()
    per_day = n // days
    hot_per_day = int(per_day * hot_share)
    rows = spark.range(0, per_day * days)
    day_index = (F.col("id") / F.lit(per_day)).cast("long")
    within = F.col("id") - day_index * F.lit(per_day)
    is_hot = within < F.lit(hot_per_day)
    day = F.date_sub(F.lit(as_of), (day_index + 1).cast("int"))
    second = F.when(
        is_hot, F.lit(HOT_FIRST_SECOND) + F.floor(uniform_value("id", 0, 86400 - HOT_FIRST_SECOND, seed, "hot_ts"))
    ).otherwise(F.floor(uniform_value("id", 0, 86400, seed, "ts")))
    customer = F.when(is_hot, F.lit(hot_key)).otherwise(
        F.lit(1) + F.floor(uniform_value("id", 0, n_customers - 1, seed, "customer"))
    )
    amount = F.floor(uniform_value("id", 0, 20_000, seed, "amount")) / F.lit(100.0)
    event_ts = F.timestamp_micros(
        F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY) + second.cast("long") * F.lit(1_000_000)
    )
    return rows.select(
        F.when(is_hot, within).otherwise(within - F.lit(hot_per_day)).alias("id"),
        customer.cast("long").alias("customer_id"),
        amount.alias("amount"),
        event_ts.alias("event_ts"),
        day.alias("day"),
    ).select(*schemas.PURCHASES.fieldNames())
