"""Plan shapes of the join strategies, and strategy equality on generated tables."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from saltmarsh.operators import joins, quality, sales
from saltmarsh.plans import cleaning
from saltmarsh.session import broadcast_limit
from saltmarsh.sources import schemas
from saltmarsh.sources.lake import read_table
from tests.helpers import assert_same_bag


def plan_of(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_salted_join_shuffles_on_key_and_salt(spark, sf_small, capsys):
    p, c = read_table(spark, sf_small, "purchases"), read_table(spark, sf_small, "customers")
    plan = plan_of(joins.join_salted(p, c, "customer_id", hot_keys=[0], n=8), capsys)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert plan.count("Exchange hashpartitioning(customer_id") == 2
    assert all("__salt" in line for line in plan.splitlines() if "Exchange hashpartitioning" in line)


def test_adaptive_join_is_a_sort_merge_join(spark, sf_small, capsys):
    p, c = read_table(spark, sf_small, "purchases"), read_table(spark, sf_small, "customers")
    plan = plan_of(joins.join_adaptive(p, c, "customer_id"), capsys)
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning(customer_id" in plan


def test_a_large_dimension_is_hashed_and_the_fact_not_sorted(spark, sf_tiny, capsys, monkeypatch):
    p, c = read_table(spark, sf_tiny, "purchases"), read_table(spark, sf_tiny, "customers")
    expected = joins.join_left(p, c, "customer_id")
    monkeypatch.setattr(joins, "broadcast_size_bound", lambda df: joins.DEFAULT_MAX_BROADCAST_BYTES + 1)
    joined = joins.join_left(p, c, "customer_id")
    for df in (joined, joins.join_broadcast(p, c, "customer_id")):
        plan = plan_of(df, capsys)
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
        assert_same_bag(df, expected)


def test_the_naive_daily_job_does_not_sort_purchases(spark, sf_tiny, capsys, monkeypatch):
    p, c = read_table(spark, sf_tiny, "purchases"), read_table(spark, sf_tiny, "customers")
    monkeypatch.setattr(joins, "broadcast_size_bound", lambda df: joins.DEFAULT_MAX_BROADCAST_BYTES + 1)
    plan = plan_of(sales.daily_sales_plain(p, c), capsys)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_a_dimension_above_the_sessions_broadcast_limit_is_hashed(spark, sf_tiny, capsys):
    p, c = read_table(spark, sf_tiny, "purchases"), read_table(spark, sf_tiny, "customers")
    expected = sales.daily_sales_plain(p, c)
    assert "BroadcastHashJoin" in plan_of(expected, capsys)
    rows = expected.collect()
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit in ("-1", "1k"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            hashed = sales.daily_sales_plain(p, c)
            plan = plan_of(hashed, capsys)
            assert "ShuffledHashJoin" in plan and "Sort" not in plan
            assert_same_bag(hashed, spark.createDataFrame(rows, expected.schema))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


@pytest.mark.parametrize(
    "setting, limit", [("-1", -1), ("0", 0), ("10485760b", 10 << 20), ("256k", 256 << 10), ("10MB", 10 << 20), ("2g", 2 << 30)]
)
def test_broadcast_limit_reads_every_unit(spark, setting, limit):
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", setting)
        assert broadcast_limit(spark) == limit
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


def test_purchases_are_shuffled_with_their_date_only(spark, sf_tiny, capsys):
    p, c = read_table(spark, sf_tiny, "purchases"), read_table(spark, sf_tiny, "customers")
    for df in (sales.daily_sales(p, c, strategy="salted", hot_keys=[0]), sales.daily_sales_plain(p, c)):
        plan = plan_of(df, capsys)
        assert plan.index("AS event_date") > plan.index("Join")  # printed bottom-up


def test_distinct_rows_are_dealt_before_they_are_grouped(spark, sf_tiny, capsys):
    p, c = read_table(spark, sf_tiny, "purchases"), read_table(spark, sf_tiny, "customers")
    plan = plan_of(cleaning.judged_purchases(p, c), capsys)
    (shuffle,) = [line for line in plan.splitlines() if "Exchange hashpartitioning(id" in line]
    assert "REPARTITION_BY_NUM" in shuffle


def test_daily_quality_groups_dealt_rows(spark, sf_tiny, capsys):
    p, c = read_table(spark, sf_tiny, "purchases"), read_table(spark, sf_tiny, "customers")
    plan = plan_of(quality.quality_by_day(p, c), capsys)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(id" in line or "Exchange hashpartitioning(day" in line and "customer_id" in line]
    assert len(shuffles) == 2 and all("REPARTITION_BY_NUM" in line for line in shuffles)


def test_scans_read_only_needed_columns(spark, sf_small, capsys):
    p, c = read_table(spark, sf_small, "purchases"), read_table(spark, sf_small, "customers")
    plan = plan_of(sales.daily_sales(p, c, strategy="broadcast"), capsys)
    assert "ReadSchema: struct<customer_id:bigint,amount:double,event_ts:timestamp>" in plan
    assert "ReadSchema: struct<customer_id:bigint,segment:string>" in plan


keys = st.one_of(st.none(), st.integers(min_value=-1, max_value=4))
amounts = st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 19.99, 20.0, 99.99, 100.0, 1234.5]))
fact_rows = st.lists(st.tuples(keys, amounts, st.integers(min_value=0, max_value=72)), min_size=0, max_size=40)
dim_rows = st.lists(
    st.tuples(st.integers(min_value=0, max_value=4), st.sampled_from(["VIP", "STD", " VIP", None])), max_size=8
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fact=fact_rows, dim=dim_rows, n=st.integers(min_value=1, max_value=6), hot=st.lists(keys, max_size=3))
def test_strategies_agree_on_generated_tables(spark, fact, dim, n, hot):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    purchases = spark.createDataFrame(
        [(i, k, a, base + dt.timedelta(hours=h), dt.date(2024, 1, 4)) for i, (k, a, h) in enumerate(fact)],
        schemas.PURCHASES,
    )
    customers = spark.createDataFrame([(k, s, None) for k, s in dim], schemas.CUSTOMERS)
    expected = joins.join_left(purchases, customers, "customer_id")
    hot_keys = [h for h in hot if h is not None]
    assert_same_bag(joins.join_salted(purchases, customers, "customer_id", hot_keys=hot_keys, n=n), expected)
    assert_same_bag(joins.join_broadcast(purchases, customers, "customer_id"), expected)
    plain = sales.daily_sales(purchases, customers, strategy="plain")
    for strategy in ("broadcast", "preaggregate", "salted"):
        assert_same_bag(sales.daily_sales(purchases, customers, strategy=strategy, n_salts=n, hot_keys=hot_keys), plain)
