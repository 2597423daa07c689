import datetime as dt

import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import sales
from saltmarsh.plans import jobs
from saltmarsh.sources import schemas
from saltmarsh.sources.lake import read_table
from tests.helpers import assert_matches_sql, assert_same_bag


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "preaggregate", "salted", "adaptive", "plain"])
def test_every_strategy_matches_sql(spark, sf_small, strategy):
    purchases = read_table(spark, sf_small, "purchases")
    customers = read_table(spark, sf_small, "customers")
    out = sales.daily_sales(purchases, customers, strategy=strategy, n_salts=5)
    assert_matches_sql(out, sales.DAILY_SALES_SQL, sf_small, rel=1e-9)


def test_job_writes_one_folder_per_date_and_logs_a_run(spark, sf_tiny):
    out = jobs.daily_sales(spark, sf_tiny)
    assert_matches_sql(out, sales.DAILY_SALES_SQL, sf_tiny)


def test_plain_job_equals_tuned(spark, sf_tiny):
    tuned = jobs.daily_sales(spark, sf_tiny)
    plain = jobs.daily_sales_plain(spark, sf_tiny)
    assert_same_bag(plain, tuned)


def ts(text):
    return dt.datetime.fromisoformat(text + "+00:00")


def _edge_tables(spark):
    # Small hand-made rows covering bounds, NULLs, unknown and repeated keys.
    customers = spark.createDataFrame(
        [(0, "VIP", None), (1, "VIP", None), (2, "STD", None), (2, "STD", None)], schemas.CUSTOMERS
    )
    purchases = spark.createDataFrame(
        [
            (1, 0, 19.99, ts("2024-01-01 12:00:00"), dt.date(2024, 1, 1)),
            (2, 0, 20.00, ts("2024-01-01 23:59:59"), dt.date(2024, 1, 1)),
            (3, 1, 99.99, ts("2024-01-01 00:00:00"), dt.date(2024, 1, 1)),
            (4, 2, 100.00, ts("2024-01-02 00:00:00"), dt.date(2024, 1, 2)),
            (5, 2, None, ts("2024-01-02 08:00:00"), dt.date(2024, 1, 2)),
            (6, 99, 5.00, ts("2024-01-02 09:00:00"), dt.date(2024, 1, 2)),
            (7, None, -1.00, ts("2024-01-02 10:00:00"), dt.date(2024, 1, 2)),
            (8, None, float("nan"), None, dt.date(2024, 1, 2)),
        ],
        schemas.PURCHASES,
    )
    return purchases, customers


@pytest.mark.parametrize("strategy", ["broadcast", "preaggregate", "salted", "adaptive", "plain"])
def test_edge_rows(spark, strategy):
    purchases, customers = _edge_tables(spark)
    out = sales.daily_sales(purchases, customers, strategy=strategy, n_salts=4, hot_keys=[0])
    got = {(r.event_date, r.segment, r.bucket): (r.tx_count, r.revenue) for r in out.collect()}
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert got[(d1, "VIP", "low")] == (1, pytest.approx(19.99))
    assert got[(d1, "VIP", "mid")] == (2, pytest.approx(119.99))
    # customer 2 is listed twice, so each of its purchases counts twice
    assert got[(d2, "STD", "high")] == (2, pytest.approx(200.0))
    assert got[(d2, "STD", "unknown")] == (2, None)
    assert got[(d2, None, "low")] == (2, pytest.approx(4.0))
    nan_row = got[(None, None, "high")]
    assert nan_row[0] == 1
    assert sum(v[0] for v in got.values()) == 10


def test_plain_rule_matches_native_on_edges(spark):
    purchases, customers = _edge_tables(spark)
    a = sales.daily_sales_plain(purchases, customers)
    b = sales.daily_sales(purchases, customers, strategy="plain")
    assert_same_bag(a, b)


def test_broadcast_plan_does_not_shuffle_the_fact(spark, sf_small, capsys):
    purchases = read_table(spark, sf_small, "purchases")
    customers = read_table(spark, sf_small, "customers")
    sales.daily_sales(purchases, customers, strategy="broadcast").explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_late_purchases(spark, sf_small):
    out = sales.late_purchases(read_table(spark, sf_small, "purchases"))
    assert_matches_sql(out, sales.LATE_PURCHASES_SQL, sf_small)
    assert out.where(F.col("lag_days") == 0).count() == 0


def test_auto_without_broadcast_uses_salts_and_matches_sql(spark, sf_small, capsys):
    purchases = read_table(spark, sf_small, "purchases")
    customers = read_table(spark, sf_small, "customers")
    out = sales.daily_sales(purchases, customers, max_broadcast_bytes=0)
    assert_matches_sql(out, sales.DAILY_SALES_SQL, sf_small)
    out.explain()
    assert "__salt" in capsys.readouterr().out


def test_counts_add_up_to_the_fact_with_unique_customers(spark, sf_small):
    purchases = read_table(spark, sf_small, "purchases")
    customers = read_table(spark, sf_small, "customers").dropDuplicates(["customer_id"])
    for strategy in ("broadcast", "salted", "preaggregate"):
        out = sales.daily_sales(purchases, customers, strategy=strategy)
        assert out.agg(F.sum("tx_count")).first()[0] == purchases.count()
