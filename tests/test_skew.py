"""Skew handling measured as rows per join task, not as time."""

import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import joins, sales


def skewed(spark, rows=60_000, hot_share=3):
    # Made-up fact: one customer holds a third of all rows.
    fact = spark.range(0, rows, numPartitions=8).select(
        F.col("id"),
        F.when(F.col("id") % hot_share == 0, F.lit(0)).otherwise(F.col("id") % 997 + 1).cast("long").alias("customer_id"),
        (F.col("id") % 250).cast("double").alias("amount"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    dim = spark.range(0, 1000).select(
        F.col("id").alias("customer_id"), F.when(F.col("id") % 10 < 2, "VIP").otherwise("STD").alias("segment")
    )
    return fact, dim


def largest_task(df):
    # Reading the payload keeps it in the shuffle, so partition sizes reflect real rows.
    per_task = df.groupBy(F.spark_partition_id().alias("task")).agg(
        F.count(F.lit(1)).alias("count"), F.max(F.length("payload")).alias("width")
    )
    return max(r["count"] for r in per_task.collect())


@pytest.fixture
def shuffle_joins(spark):
    """Joins shuffle both sides, and nothing is planned anew while they run."""
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def test_salting_spreads_the_hot_key(spark, shuffle_joins):
    fact, dim = skewed(spark)
    plain = joins.join_left(fact, dim, "customer_id")
    salted = joins.join_salted(fact, dim, "customer_id", hot_keys=[0], n=16)
    plain_max, salted_max = largest_task(plain), largest_task(salted)
    assert plain_max >= 20_000
    assert salted_max < plain_max / 2


def test_adaptive_join_splits_the_hot_partition(spark):
    fact, dim = skewed(spark)
    keys = ["spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2.0")
        joined = joins.join_adaptive(fact, dim, "customer_id")
        adaptive_max = largest_task(joined)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert adaptive_max < 20_000


def test_preaggregation_removes_the_hot_key_before_the_join(spark, capsys):
    fact, dim = skewed(spark)
    fact = fact.withColumn("event_ts", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 86400 * 3))
    fact = fact.withColumn("day", F.to_date(F.lit("2023-11-14")))
    out = sales.daily_sales(fact, dim, strategy="preaggregate")
    plain = sales.daily_sales(fact, dim, strategy="plain")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, plain.collect()))
    out.explain()
    plan = capsys.readouterr().out
    first_agg = plan.index("partial_count")
    join = plan.index("Join")
    assert first_agg > join  # printed bottom-up: the partial aggregate sits below the join


def test_auto_salts_follow_each_keys_share(spark, shuffle_joins):
    fact, dim = skewed(spark)
    salts = joins.salts_per_key(fact, "customer_id", 1.0, tasks=64)
    assert salts[0] == 43 and all(v <= 2 for k, v in salts.items() if k != 0)
    expected = joins.join_left(fact, dim, "customer_id")
    got = joins.join_salted(fact, dim, "customer_id", n="auto")
    from tests.helpers import assert_same_bag

    assert_same_bag(got, expected)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",)}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        auto_max = largest_task(joins.join_salted(fact, dim, "customer_id", n="auto"))
        fixed_max = largest_task(joins.join_salted(fact, dim, "customer_id", hot_keys=[0], n=4))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert auto_max < fixed_max and auto_max < 20_000 / 4


def test_null_keys_are_spread_over_the_tasks(spark, shuffle_joins):
    fact, dim = skewed(spark)
    fact = fact.withColumn("customer_id", F.when(F.col("id") % 10 > 2, F.col("id") % 997))
    for n in (16, "auto"):
        joined = joins.join_salted(fact, dim, "customer_id", n=n)
        assert largest_task(joined) < 60_000 / 8 * 1.5
        assert joined.count() == 60_000
