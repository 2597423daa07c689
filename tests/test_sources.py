import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import profile, runs
from saltmarsh.plans.runlog import recorded_run
from saltmarsh.sources import lake, sinks, synth
from saltmarsh.sources.inventory import scan_file_inventory
from tests.helpers import assert_same_bag

AS_OF = dt.date(2025, 10, 8)


@pytest.fixture
def folder():
    path = tempfile.mkdtemp(prefix="saltmarsh-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def test_generated_tables_are_reproducible(spark):
    tx = synth.gen_transactions(spark, 120_000, 14, 10_000, 0.2, AS_OF, seed=7)
    again = synth.gen_transactions(spark, 120_000, 14, 10_000, 0.2, AS_OF, seed=7).repartition(5)
    assert tx.count() == 119_994
    assert tx.where("customer_id = 0").count() == 23_996
    assert_same_bag(tx.where("id < 50"), again.where("id < 50"))
    days = tx.agg(F.min("day"), F.max("day"), F.count_distinct("day")).first()
    assert (days[0], days[1], days[2]) == (dt.date(2025, 9, 24), dt.date(2025, 10, 7), 14)
    hot_hours = tx.where("customer_id = 0").select(F.hour("event_ts").alias("h")).agg(F.min("h")).first()[0]
    assert hot_hours >= 12
    assert tx.where("amount < 0 OR amount >= 200").count() == 0
    customers = synth.gen_customers(spark, 10_000, AS_OF)
    assert customers.where("segment = 'VIP'").count() == 2_000
    span = customers.agg(F.min("signup_date"), F.max("signup_date")).first()
    assert span[0] >= AS_OF - dt.timedelta(days=1799) and span[1] <= AS_OF


def test_partition_pruning_reaches_the_scan(spark, sf_small, folder, capsys):
    purchases = lake.read_table(spark, sf_small, "purchases")
    sinks.write_partitioned(purchases, f"{folder}/p", ["day"], layout="rebalance")
    pruned = lake.scan_pruned(spark, f"{folder}/p", "day", "2025-09-30", "2025-10-02", lake.schemas.PURCHASES)
    pruned.explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(day" in plan
    assert pruned.count() == purchases.where(F.col("day").between("2025-09-30", "2025-10-02")).count()


def test_file_inventory_lists_parquet_without_reading(spark, sf_small, folder):
    purchases = lake.read_table(spark, sf_small, "purchases")
    sinks.write_partitioned(purchases, f"{folder}/p", ["day"], layout="cluster")
    inv = scan_file_inventory(spark, f"{folder}/p")
    assert inv.count() == 14
    assert inv.where(~F.col("path").endswith(".parquet")).count() == 0
    for row in inv.collect():
        local = row.path.replace("file://", "").replace("file:", "")
        assert row.length == os.stat(local).st_size


def test_run_log_round_trip(spark, folder):
    log_path = f"{folder}/job_runs"
    with recorded_run(spark, log_path, "demo_optimized") as outcome:
        spark.range(10).count()
    with pytest.raises(ZeroDivisionError):
        with recorded_run(spark, log_path, "demo_optimized"):
            1 / 0
    rows = lake.scan_run_log(spark, log_path).collect()
    assert sorted(r.status for r in rows) == ["FAIL:ZeroDivisionError", "SUCCESS"]
    assert outcome.status == "SUCCESS"
    ok = [r for r in rows if r.status == "SUCCESS"][0]
    assert ok.cost_eur == pytest.approx(ok.duration_seconds / 3600 * 2.5)
    assert ok.start_ts.endswith("+00:00")


def test_run_records(spark):
    df = spark.createDataFrame(
        [("a_baseline", 1_759_881_600.0, 1_759_881_626.5218, None), ("a_optimized", 1_759_881_600.0, 1_759_881_606.0, "ValueError")],
        "model_name string, start_epoch double, end_epoch double, error_class string",
    )
    got = {r.model_name: r for r in runs.run_records(df).collect()}
    assert got["a_baseline"].status == "SUCCESS"
    assert got["a_optimized"].status == "FAIL:ValueError"
    assert got["a_baseline"].start_ts == "2025-10-08T00:00:00.000000+00:00"
    assert got["a_baseline"].cost_eur == pytest.approx(26.5218 / 3600 * 2.5, abs=1e-6)
    assert len(got["a_baseline"].run_id) == 36


def test_preview_orders_and_limits(spark):
    df = spark.createDataFrame([(2, "b"), (None, "a"), (1, None), (1, "a")], "k long, s string")
    got = [tuple(r) for r in profile.preview(df, 3, ["k", "s"]).collect()]
    assert got == [(1, "a"), (1, None), (2, "b")]


def test_missing_tables_fail_clearly(spark, folder):
    with pytest.raises(FileNotFoundError):
        lake.read_table(spark, folder, "purchases")
    with pytest.raises(FileNotFoundError):
        lake.stream_table(spark, folder, "purchases")
