import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import quality, sales
from saltmarsh.plans import datasets
from saltmarsh.sources import schemas
from saltmarsh.sources.lake import read_table, stream_table
from saltmarsh.streaming import hot_keys, ingest, monitor
from saltmarsh.streaming import sales as stream_sales
from saltmarsh.streaming.common import run_until_caught_up
from tests.helpers import assert_same_bag


@pytest.fixture
def folder():
    path = tempfile.mkdtemp(prefix="saltmarsh-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def day_folders(path):
    return sorted(d for d in os.listdir(path) if d.startswith("day="))


def data_files(folder_path):
    return [f for f in os.listdir(folder_path) if f.endswith(".parquet")]


def test_write_by_day_round_trip_and_rerun(spark, sf_small, folder):
    purchases = read_table(spark, sf_small, "purchases")
    target = f"{folder}/purchases"
    datasets.write_purchases_by_day(purchases, target)
    datasets.write_purchases_by_day(purchases, target)
    assert_same_bag(datasets.read_purchases(spark, target), purchases)
    assert len(day_folders(target)) == purchases.select("day").distinct().count()


def test_restatement_replaces_only_its_days(spark, sf_small, folder):
    purchases = read_table(spark, sf_small, "purchases")
    batch = read_table(spark, sf_small, "purchases_restated")
    target = f"{folder}/purchases"
    datasets.write_purchases_by_day(purchases, target)
    untouched = f"{target}/day=2025-09-24"
    before = sorted(data_files(untouched))
    expected = datasets.restated(purchases, batch)
    first = datasets.restate_days(spark, batch, target)
    assert_same_bag(first, expected)
    days = batch.select("day").distinct()
    assert first.count() == purchases.join(days, "day", "left_anti").count() + batch.count()
    second = datasets.restate_days(spark, batch, target)
    assert_same_bag(second, expected)
    assert sorted(data_files(untouched)) == before


def test_compaction_keeps_rows_and_layout_law(spark, sf_small, folder):
    purchases = read_table(spark, sf_small, "purchases")
    src, dst = f"{folder}/fragmented", f"{folder}/compacted"
    datasets.write_purchases_by_day(purchases.repartition(16), src)
    src_files = {d: sorted(data_files(f"{src}/{d}")) for d in day_folders(src)}
    out = datasets.compact_dataset(spark, src, dst, target_bytes=40_000)
    assert_same_bag(out, purchases)
    assert {d: sorted(data_files(f"{src}/{d}")) for d in day_folders(src)} == src_files
    target = 40_000
    for d in day_folders(dst):
        sizes = sorted(os.path.getsize(f"{dst}/{d}/{f}") for f in data_files(f"{dst}/{d}"))
        assert sum(s < target / 2 for s in sizes) <= 1, (d, sizes)
    with pytest.raises(ValueError):
        datasets.compact_dataset(spark, src, src)


def test_parity_check_flags_an_inflated_side(spark, sf_tiny):
    purchases = read_table(spark, sf_tiny, "purchases")
    customers = read_table(spark, sf_tiny, "customers")
    a = sales.daily_sales(purchases, customers)
    inflated = a.withColumn("tx_count", F.when(F.col("segment") == "STD", F.col("tx_count") * 16).otherwise(F.col("tx_count")))
    same = quality.parity_check(a, a)
    assert same.where(~F.col("count_match") | ~F.col("revenue_match")).count() == 0
    diff = quality.parity_check(a, inflated)
    assert diff.where(~F.col("count_match")).count() > 0


def test_reprocess_publishes_only_the_range(spark, sf_tiny, folder):
    purchases = read_table(spark, sf_tiny, "purchases")
    customers = read_table(spark, sf_tiny, "customers")
    out = f"{folder}/daily"
    stale = sales.daily_sales(purchases, customers).where(F.col("event_date") < F.lit("2025-10-01").cast("date"))
    stale.write.partitionBy("event_date").parquet(out)
    kept_before = {d for d in os.listdir(out) if d.startswith("event_date=")}
    got = datasets.reprocess_range(spark, purchases, customers, out, "2025-10-03", "2025-10-06")
    expected = sales.daily_sales(purchases, customers).where(
        F.col("event_date").between(F.lit("2025-10-03").cast("date"), F.lit("2025-10-06").cast("date"))
    )
    assert_same_bag(got, expected)
    after = {d for d in os.listdir(out) if d.startswith("event_date=")}
    assert kept_before <= after


def test_stream_ingest_restart_adds_nothing_twice(spark, sf_tiny, folder):
    out, ckpt = f"{folder}/ingested", f"{folder}/ckpt"
    for _ in range(2):
        run_until_caught_up(ingest.ingest_purchases(stream_table(spark, sf_tiny, "purchases"), out, ckpt))
    assert_same_bag(ingest.read_ingested(spark, out), read_table(spark, sf_tiny, "purchases"))


def test_stream_daily_sales_over_several_batches(spark, sf_tiny, folder):
    purchases = read_table(spark, sf_tiny, "purchases")
    customers = read_table(spark, sf_tiny, "customers")
    src = f"{folder}/arrivals"
    datasets.write_purchases_by_day(purchases, src)
    stream = spark.readStream.schema(schemas.PURCHASES).option("maxFilesPerTrigger", 3).parquet(src)
    out, ckpt = f"{folder}/live", f"{folder}/ckpt"
    run_until_caught_up(stream_sales.publish_daily_sales(stream, customers, out, ckpt))
    run_until_caught_up(stream_sales.publish_daily_sales(stream, customers, out, ckpt))
    got = spark.read.parquet(out).select(*sales.SALES_COLUMNS)
    assert_same_bag(got, sales.daily_sales(purchases, customers))


def test_stream_run_monitor_and_hot_windows(spark, sf_tiny, folder):
    runs = read_table(spark, sf_tiny, "job_runs")
    out, ckpt = f"{folder}/monitor", f"{folder}/ckpt1"
    run_until_caught_up(monitor.publish_run_monitor(stream_table(spark, sf_tiny, "job_runs"), out, ckpt))
    from saltmarsh.operators.runs import success_rate

    assert_same_bag(spark.read.parquet(out).select("model_name", "runs", "successes", "success_rate"), success_rate(runs))
    purchases = read_table(spark, sf_tiny, "purchases")
    src = f"{folder}/arrivals"
    datasets.write_purchases_by_day(purchases, src)
    stream = spark.readStream.schema(schemas.PURCHASES).option("maxFilesPerTrigger", 2).parquet(src)
    counts, summary, ckpt2 = f"{folder}/counts", f"{folder}/summary", f"{folder}/ckpt2"
    run_until_caught_up(hot_keys.publish_hot_key_windows(stream, counts, summary, ckpt2))
    got = hot_keys.read_hot_key_windows(spark, summary)
    expected = hot_keys.summarize_windows(hot_keys.hourly_key_counts(purchases))
    assert_same_bag(got, expected)
    assert got.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count() == 0


def test_late_row_audit_counts_rows_not_groups(spark, folder):
    from saltmarsh.streaming import late_audit

    customers = spark.createDataFrame([(1, "VIP", None)], schemas.CUSTOMERS)
    src, out, audit = f"{folder}/arrivals", f"{folder}/final", f"{folder}/audit"
    base = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    later = base + dt.timedelta(days=3)
    day = dt.date(2024, 1, 10)
    # Made-up arrivals: the third file brings 100 rows of one closed day and one row of an open day.
    batches = [
        [(1, 1, 5.0, base, day)],
        [(2, 1, 5.0, later, day), (3, 1, 5.0, None, day)],
        [(i, 1, 5.0, base - dt.timedelta(days=2), day) for i in range(10, 110)] + [(4, 1, 5.0, later, day)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schemas.PURCHASES).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schemas.PURCHASES).option("maxFilesPerTrigger", 1).parquet(src)
        # A restart for each file: the watermark is carried over.
        run_until_caught_up(late_audit.publish_watermarked_sales(stream, customers, out, audit, f"{folder}/ckpt"))
    got = [tuple(r) for r in late_audit.read_late_row_audit(spark, audit).orderBy("batch_id").collect()]
    assert [(b, n, late) for b, _, n, late in got] == [(0, 1, 0), (1, 2, 0), (2, 101, 100)]
    final = sorted(tuple(r) for r in late_audit.read_watermarked_sales(spark, out).collect())
    assert final == [(day, "VIP", "low", 1, 5.0), (dt.date(2024, 1, 13), "VIP", "low", 2, 10.0)]


def test_hot_key_windows_of_an_empty_table(spark, folder):
    spark.createDataFrame([], schemas.PURCHASES).write.parquet(f"{folder}/purchases")
    stream = spark.readStream.schema(schemas.PURCHASES).parquet(f"{folder}/purchases")
    run_until_caught_up(hot_keys.publish_hot_key_windows(stream, f"{folder}/counts", f"{folder}/out", f"{folder}/ckpt"))
    assert hot_keys.read_hot_key_windows(spark, f"{folder}/out").collect() == []


def test_reprocessing_empties_a_date_without_sales(spark, folder):
    customers = spark.createDataFrame([(1, "VIP", None)], schemas.CUSTOMERS)
    dates = [dt.date(2024, 1, d) for d in (9, 10, 11)]
    rows = [(i, 1, 5.0, dt.datetime(d.year, d.month, d.day, 8, tzinfo=dt.timezone.utc), d) for i, d in enumerate(dates)]
    facts = spark.createDataFrame(rows, schemas.PURCHASES)
    out = f"{folder}/sales"
    datasets.reprocess_range(spark, facts, customers, out, "2024-01-09", "2024-01-11")
    left = datasets.reprocess_range(spark, facts.where("id != 1"), customers, out, "2024-01-10", "2024-01-11")
    assert [r.event_date for r in left.collect()] == dates[2:]
    assert sorted(r.event_date for r in datasets.read_daily_sales(spark, out).collect()) == [dates[0], dates[2]]


@pytest.mark.parametrize("target", [30_000, 10_000_000])
def test_compaction_of_tiny_fragments(spark, folder, target):
    # Made-up purchases: 14 days of 120 tiny files.
    facts = spark.range(0, 84_000, numPartitions=120).selectExpr(
        "id", "id % 977 AS customer_id", "CAST(id % 2500 AS DOUBLE) AS amount",
        "timestamp_seconds(1704067200 + id * 13) AS event_ts", "date_add(DATE '2024-01-01', CAST(id % 14 AS INT)) AS day",
    )
    src, dst = f"{folder}/src", f"{folder}/dst"
    facts.write.partitionBy("day").parquet(src)
    out = datasets.compact_dataset(spark, src, dst, target_bytes=target)
    assert_same_bag(out, facts)
    assert len(day_folders(dst)) == 14
    for d in day_folders(dst):
        sizes = [os.path.getsize(f"{dst}/{d}/{f}") for f in data_files(f"{dst}/{d}")]
        assert sum(s < target / 2 for s in sizes) <= 1 and max(sizes) < 1.6 * target
        assert len(sizes) == 1 or sum(sizes) >= target


def test_compact_files_with_two_partition_columns(spark, sf_tiny, folder):
    purchases = read_table(spark, sf_tiny, "purchases").withColumn("hot", (F.col("customer_id") == 0).cast("string"))
    src, dst = f"{folder}/src", f"{folder}/dst"
    purchases.repartition(8).write.partitionBy("day", "hot").parquet(src)
    out = datasets.compact_files(spark, src, dst, ["day", "hot"], target_bytes=1 << 30)
    assert_same_bag(out.select(*purchases.columns), purchases)
    for d in day_folders(dst):
        for h in os.listdir(f"{dst}/{d}"):
            if h.startswith("hot="):
                assert len(data_files(f"{dst}/{d}/{h}")) == 1


def test_streams_resume_when_more_files_arrive(spark, sf_tiny, folder):
    purchases = read_table(spark, sf_tiny, "purchases")
    customers = read_table(spark, sf_tiny, "customers")
    src = f"{folder}/arrivals"
    early = purchases.where(F.col("day") < F.lit("2025-10-01").cast("date"))
    late = purchases.where(F.col("day") >= F.lit("2025-10-01").cast("date"))
    early.write.mode("append").parquet(src)
    stream = spark.readStream.schema(schemas.PURCHASES).parquet(src)
    out, ckpt = f"{folder}/ingested", f"{folder}/ckpt"
    live, live_ckpt = f"{folder}/live", f"{folder}/live_ckpt"
    run_until_caught_up(ingest.ingest_purchases(stream, out, ckpt))
    run_until_caught_up(stream_sales.publish_daily_sales(stream, customers, live, live_ckpt))
    assert_same_bag(ingest.read_ingested(spark, out), early)
    late.write.mode("append").parquet(src)
    run_until_caught_up(ingest.ingest_purchases(stream, out, ckpt))
    run_until_caught_up(stream_sales.publish_daily_sales(stream, customers, live, live_ckpt))
    assert_same_bag(ingest.read_ingested(spark, out), purchases)
    got = spark.read.parquet(live).select(*sales.SALES_COLUMNS)
    assert_same_bag(got, sales.daily_sales(purchases, customers))


def test_stream_daily_sales_with_a_partitioned_dimension(spark, sf_tiny, folder):
    purchases = read_table(spark, sf_tiny, "purchases")
    customers = read_table(spark, sf_tiny, "customers")
    stream = stream_table(spark, sf_tiny, "purchases")
    out, ckpt = f"{folder}/live", f"{folder}/ckpt"
    query = (
        stream_sales.running_daily_sales(stream, customers, max_broadcast_bytes=0)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, _: df.write.mode("overwrite").parquet(out))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    assert_same_bag(spark.read.parquet(out).select(*sales.SALES_COLUMNS), sales.daily_sales(purchases, customers))


def test_stream_jobs_leave_no_query_running(spark, sf_tiny):
    from saltmarsh.plans import jobs

    for job in (jobs.stream_ingest_purchases, jobs.stream_run_monitor):
        job(spark, sf_tiny).count()
    assert spark.streams.active == []


def test_scratch_space_sits_under_the_checkpoint_folder(spark):
    from saltmarsh.session import checkpoint_root, scratch_path

    root = checkpoint_root(spark)
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first.startswith(root + "/") and second.startswith(root + "/") and first != second
