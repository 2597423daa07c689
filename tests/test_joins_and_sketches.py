import datetime as dt

import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import joins, profile, sketches
from saltmarsh.sources import schemas
from saltmarsh.sources.lake import read_table
from tests.helpers import assert_same_bag


def tables(spark):
    # Small hand-made rows: a hot key, NULL and unknown keys, a repeated customer id.
    customers = spark.createDataFrame(
        [(0, "VIP", dt.date(2024, 1, 1)), (1, "VIP", None), (2, "STD", None), (2, " VIP", None), (3, None, None)],
        schemas.CUSTOMERS,
    )
    day = dt.date(2024, 1, 2)
    ts = dt.datetime(2024, 1, 2, 8, tzinfo=dt.timezone.utc)
    rows = [(i, 0, float(i), ts, day) for i in range(40)]
    rows += [(100, 1, 5.0, ts, day), (101, 2, 6.0, ts, day), (102, None, 7.0, ts, day), (103, 99, None, ts, day)]
    rows += [(100, 1, 5.0, ts, day)]
    return spark.createDataFrame(rows, schemas.PURCHASES), customers


@pytest.mark.parametrize("n", [1, 2, 16])
@pytest.mark.parametrize("hot", [None, [], [0], [0, 1, 99]])
def test_salted_join_equals_left_join(spark, n, hot):
    fact, dim = tables(spark)
    expected = joins.join_left(fact, dim, "customer_id")
    got = joins.join_salted(fact, dim, "customer_id", hot_keys=hot, n=n, threshold_pct=10.0)
    assert got.columns == expected.columns
    assert_same_bag(got, expected)


def test_all_strategies_equal_and_null_never_matches(spark):
    fact, dim = tables(spark)
    expected = joins.join_left(fact, dim, "customer_id")
    for got in (
        joins.join_broadcast(fact, dim, "customer_id"),
        joins.join_broadcast(fact, dim, "customer_id", max_bytes=0),
        joins.join_broadcast(fact, dim, "customer_id", max_bytes=0, fallback="adaptive"),
        joins.join_adaptive(fact, dim, "customer_id"),
    ):
        assert_same_bag(got, expected)
    assert expected.count() == 46
    assert expected.where(F.col("customer_id").isNull() & F.col("segment").isNotNull()).count() == 0


def test_salts_are_stable_and_spread(spark):
    fact, _ = tables(spark)
    a = joins.salt_hot_keys(fact, "customer_id", [0], 16)
    b = joins.salt_hot_keys(fact, "customer_id", [0], 16)
    assert_same_bag(a, b)
    hot = {r.salt for r in a.where("customer_id = 0").collect()}
    assert hot <= set(range(16)) and len(hot) > 8
    assert {r.salt for r in a.where("customer_id <> 0 OR customer_id IS NULL").collect()} == {0}


def test_replication_row_law(spark):
    _, dim = tables(spark)
    out = joins.replicate_hot_keys(dim, "customer_id", [0, 2], 5)
    assert out.count() == dim.count() + 4 * 3
    assert sorted(r.salt for r in out.where("customer_id = 0").collect()) == [0, 1, 2, 3, 4]


def test_hot_key_candidates_bound(spark):
    fact, _ = tables(spark)
    assert [r.customer_id for r in joins.hot_key_candidates(fact, "customer_id", 50.0).collect()] == [0]
    assert joins.find_hot_keys(fact, "customer_id", 99.0) == {}


def test_broadcast_bound_counts_strings(spark):
    _, dim = tables(spark)
    assert joins.broadcast_size_bound(dim) >= 5 * 8
    assert joins.broadcast_size_bound(dim.limit(0)) == 0


def test_heavy_hitters_guarantees(spark, sf_small):
    purchases = read_table(spark, sf_small, "purchases")
    total = purchases.count()
    exact = {r.customer_id: r["count"] for r in profile.key_counts(purchases, "customer_id").collect()}
    got = {r.customer_id: r.est_count for r in sketches.heavy_hitters(purchases, "customer_id").collect()}
    must = {k for k, c in exact.items() if k is not None and c * 100 >= total}
    assert must <= set(got)
    for key, est in got.items():
        assert key is not None and exact[key] * 200 >= total
        assert abs(est - exact[key]) <= 0.001 * total


def test_heavy_hitters_on_many_partitions(spark):
    # Skewed made-up keys spread over many tasks, so summaries must merge.
    df = spark.range(0, 200_000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 5000).alias("k")
    )
    got = {r.k: r.est_count for r in sketches.heavy_hitters(df, "k", 1.0).collect()}
    exact = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    assert set(got) == {k for k, c in exact.items() if c * 100 >= 200_000}
    assert abs(got[7] - exact[7]) <= 200


def test_approx_distinct_within_five_percent(spark, sf_small):
    purchases = read_table(spark, sf_small, "purchases")
    approx = {r.day: r for r in profile.approx_distinct_per_partition(purchases, "customer_id").collect()}
    exact = purchases.groupBy("day").agg(F.count_distinct("customer_id").alias("d"), F.count(F.lit(1)).alias("n"))
    for r in exact.collect():
        assert approx[r.day].rows == r.n
        assert abs(approx[r.day].distinct_customers - r.d) <= 0.05 * r.d


def test_top_keys_keep_ties_in_order(spark):
    # Made-up keys: 7 leads, NULL counts as a key, and ties go to the smaller key.
    keys = [7] * 5 + [None] * 3 + [4, 2] * 2 + [9]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    assert [tuple(r) for r in profile.top_keys(df, "k", 4).collect()] == [(7, 5), (None, 3), (2, 2), (4, 2)]
    assert [tuple(r) for r in profile.top_keys_pct(df, "k", 2).collect()] == [(7, 5, 38.46), (None, 3, 23.08)]
    assert [tuple(r) for r in profile.hottest_key(df, "k").collect()] == [(7, 5, 38.46, 13)]


def test_unmatched_keys_both_plans(spark, sf_small):
    purchases = read_table(spark, sf_small, "purchases")
    customers = read_table(spark, sf_small, "customers")
    assert_same_bag(
        joins.unmatched_keys(purchases, customers, "customer_id"),
        joins.unmatched_keys(purchases, customers, "customer_id", max_broadcast_bytes=0),
    )


def test_salt_query_on_purchases(spark, sf_small):
    from saltmarsh.plans import jobs

    out = jobs.salt_hot_keys(spark, sf_small)
    purchases = read_table(spark, sf_small, "purchases")
    assert out.count() == purchases.count()
    hot = out.where(F.col("customer_id") == 0)
    assert sorted(r.salt for r in hot.select("salt").distinct().collect()) == list(range(16))
    cold = out.where((F.col("customer_id") != 0) | F.col("customer_id").isNull())
    assert cold.where(F.col("salt") != 0).count() == 0
    assert_same_bag(out.drop("salt"), purchases)
    assert_same_bag(out, jobs.salt_hot_keys(spark, sf_small))
