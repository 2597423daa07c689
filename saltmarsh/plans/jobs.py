"""Entry points over a lake root: ``fn(spark, root) -> DataFrame``.

Each function reads the tables it needs from ``root`` (see
``sources.lake.read_table``), runs one job or operator with its standard
parameters and returns the result. Jobs that publish data write under a new
folder in the session's shared checkpoint space and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saltmarsh.operators import (
    catalog,
    incidents,
    joins,
    layout,
    lineage,
    overlap,
    profile,
    quality,
    reliability,
    runs,
    sales,
    sketches,
)
from saltmarsh.plans import benchmark, cleaning, daily, datasets, reports
from saltmarsh.session import scratch_path
from saltmarsh.sources import schemas
from saltmarsh.sources.lake import read_table, scan_pruned, stream_table, table_path
from saltmarsh.sources.sinks import write_partitioned
from saltmarsh.streaming import hot_keys, ingest, late_audit, monitor
from saltmarsh.streaming import sales as stream_sales
from saltmarsh.streaming.common import run_until_caught_up


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Flagship daily job: bucket, attach segment, count and sum per date, segment, bucket."""
    work = scratch_path(spark, "daily_sales")
    return daily.run_daily_sales(
        spark,
        table_path(spark, root, "purchases"),
        table_path(spark, root, "customers"),
        f"{work}/silver/daily_sales",
        f"{work}/ops/job_runs",
    )


def daily_sales_plain(spark: SparkSession, root: str) -> DataFrame:
    """Naive daily job with a per-row Python bucket rule; defines the correct rows."""
    work = scratch_path(spark, "daily_sales_plain")
    return daily.run_daily_sales_plain(
        spark,
        table_path(spark, root, "purchases"),
        table_path(spark, root, "customers"),
        f"{work}/bronze/daily_sales_plain",
        f"{work}/ops/job_runs",
    )


# --- purchases profile -------------------------------------------------------

HOT_CUSTOMER = 0
TOP_K = 10
HOT_THRESHOLD_PCT = 1.0
SALTS = 16
# Files per day that a load without any clustering leaves behind.
FRAGMENTS = 24
RANGE_LO, RANGE_HI = "2025-09-30", "2025-10-02"
REPROCESS_LO, REPROCESS_HI = "2025-10-03", "2025-10-06"
RAW_PURCHASES_ROOT = "file:/lake/raw/purchases"


def _purchases(spark, root):
    return read_table(spark, root, "purchases")


def _customers(spark, root):
    return read_table(spark, root, "customers")


def purchase_count(spark: SparkSession, root: str) -> DataFrame:
    """Total number of purchase rows."""
    return profile.row_count(_purchases(spark, root))


def rows_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows per arrival day, ascending."""
    return profile.rows_per_partition(_purchases(spark, root), "day")


def top_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent purchase customer ids."""
    return profile.top_keys(_purchases(spark, root), "customer_id", TOP_K)


def top_keys_pct(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent customer ids with their share of all rows."""
    return profile.top_keys_pct(_purchases(spark, root), "customer_id", TOP_K)


def hottest_key(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent customer id with its share and the table total."""
    return profile.hottest_key(_purchases(spark, root), "customer_id")


def hot_key_share(spark: SparkSession, root: str) -> DataFrame:
    """Rows and unrounded share of the hot customer."""
    return profile.hot_key_share(_purchases(spark, root), "customer_id", HOT_CUSTOMER)


def hot_key_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day, the hot customer's rows and share."""
    return profile.hot_key_share_by_day(_purchases(spark, root), "customer_id", HOT_CUSTOMER)


def hot_key_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids holding at least 1% of purchase rows."""
    return joins.hot_key_candidates(_purchases(spark, root), "customer_id", HOT_THRESHOLD_PCT)


def hot_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase row of the hot customer."""
    return profile.filter_key(_purchases(spark, root), "customer_id", HOT_CUSTOMER)


def fact_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row inspection of the purchase fact."""
    return profile.fact_profile(_purchases(spark, root), "customer_id", HOT_CUSTOMER, "day")


def customer_preview(spark: SparkSession, root: str) -> DataFrame:
    """First five customers in key order, saved with the dimension's schema."""
    work = scratch_path(spark, "customer_preview")
    return reports.customer_preview(_customers(spark, root), 5, f"{work}/diagnostics")


def purchases_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Purchases whose arrival day lies in the configured range."""
    path = table_path(spark, root, "purchases")
    return scan_pruned(spark, path, "day", RANGE_LO, RANGE_HI, schemas.PURCHASES).select(
        *schemas.PURCHASES.fieldNames()
    )


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Key report: top ten customer ids with shares, saved as CSV."""
    work = scratch_path(spark, "hot_key_report")
    return reports.hot_key_report(_purchases(spark, root), f"{work}/diagnostics", "customer_id", TOP_K)


def approx_distinct_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: exact rows and an estimate of distinct customers."""
    return profile.approx_distinct_per_partition(_purchases(spark, root), "customer_id", "day").select(
        "day", "rows", "distinct_customers"
    )


def approx_top_keys(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter customer ids from one bounded-memory pass."""
    return sketches.heavy_hitters(_purchases(spark, root), "customer_id").select("customer_id", "est_count")


def late_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered on a day other than their UTC event date, per day and lag."""
    return sales.late_purchases(_purchases(spark, root))


# --- joins and salting ---------------------------------------------------------


def bucket_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with its amount bucket."""
    return sales.with_bucket(_purchases(spark, root))


def salt_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with a salt spreading the hot customer over 16 values."""
    return joins.salt_hot_keys(_purchases(spark, root), "customer_id", [HOT_CUSTOMER], SALTS)


def replicate_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """The customer dimension with the hot customer repeated once per salt."""
    return joins.replicate_hot_keys(_customers(spark, root), "customer_id", [HOT_CUSTOMER], SALTS)


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Purchases enriched with segment and signup date by a plain join."""
    return joins.join_left(_purchases(spark, root), _customers(spark, root), "customer_id")


def join_broadcast(spark: SparkSession, root: str) -> DataFrame:
    """The same enrichment with the size-checked dimension broadcast."""
    return joins.join_broadcast(_purchases(spark, root), _customers(spark, root), "customer_id")


def join_salted(spark: SparkSession, root: str) -> DataFrame:
    """The same enrichment as a salted shuffle join; hot keys found from the data."""
    return joins.join_salted(_purchases(spark, root), _customers(spark, root), "customer_id", None, SALTS)


def join_adaptive(spark: SparkSession, root: str) -> DataFrame:
    """The same enrichment as a sort-merge join with adaptive skew splitting."""
    return joins.join_adaptive(_purchases(spark, root), _customers(spark, root), "customer_id")


def unmatched_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Purchase customer ids with no customer row, with their rows and revenue."""
    return joins.unmatched_keys(_purchases(spark, root), _customers(spark, root), "customer_id")


# --- files ---------------------------------------------------------------------


def _raw_files(spark, root):
    return layout.data_files(read_table(spark, root, "file_listing"), RAW_PURCHASES_ROOT)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Parquet data files under the raw purchases folder, with size and day."""
    return _raw_files(spark, root)


def files_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Data files per day partition of the raw purchases folder."""
    return layout.files_per_partition(_raw_files(spark, root))


def file_size_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day partition: files, total and mean bytes."""
    return layout.file_size_summary(_raw_files(spark, root))


def small_file_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Day partitions whose mean data file is below 8 MiB."""
    return layout.small_file_partitions(_raw_files(spark, root))


def small_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Small-file report per day, saved with the list of small partitions."""
    work = scratch_path(spark, "small_file_report")
    return reports.small_file_report(_raw_files(spark, root), f"{work}/diagnostics")


def compaction_plan(spark: SparkSession, root: str) -> DataFrame:
    """Small data files grouped into rewrite batches of about 128 MB per day."""
    return layout.compaction_plan(_raw_files(spark, root))


# --- lineage -------------------------------------------------------------------


def lineage_edges(spark: SparkSession, root: str) -> DataFrame:
    """Source-to-target dataset edges per job."""
    return lineage.lineage_edges(read_table(spark, root, "lineage_log"))


def lineage_reach(spark: SparkSession, root: str) -> DataFrame:
    """Every downstream dataset of each dataset, with the fewest hops."""
    return lineage.lineage_reach(read_table(spark, root, "lineage_log"))


def lineage_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Datasets only read (sources) or only written (sinks)."""
    return lineage.lineage_orphans(read_table(spark, root, "lineage_log"))


# --- data quality --------------------------------------------------------------


def quality_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality snapshot of purchases, appended to a quality log."""
    work = scratch_path(spark, "quality_snapshot")
    return reports.quality_snapshot(_purchases(spark, root), f"{work}/ops/quality_log")


def quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Quality snapshot per day partition, with unmatched ids and repeats."""
    return quality.quality_by_day(_purchases(spark, root), _customers(spark, root))


def duplicate_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids listed more than once in the dimension."""
    return quality.duplicate_keys(_customers(spark, root), ["customer_id"])


def duplicate_purchase_rows(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows delivered more than once, identical in every column."""
    return quality.duplicate_rows(_purchases(spark, root))


# --- run log and reliability ---------------------------------------------------


def _runs(spark, root):
    return read_table(spark, root, "job_runs")


def successful_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run-log rows whose status marks success."""
    return runs.successful_runs(_runs(spark, root))


def runtime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per job: count, mean, median and p95 of successful run durations."""
    return runs.runtime_summary(_runs(spark, root))


def runtime_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per job runtime summary with bounded-memory quantiles."""
    return runs.runtime_summary_approx(_runs(spark, root))


def runtime_report(spark: SparkSession, root: str) -> DataFrame:
    """Runtime report by job with family and type; before/after table saved beside it."""
    work = scratch_path(spark, "runtime_report")
    return reports.runtime_report(_runs(spark, root), f"{work}/ops")


def before_after(spark: SparkSession, root: str) -> DataFrame:
    """Per family, p95 of baseline and optimized variants side by side."""
    return runs.before_after(runs.runtime_summary(_runs(spark, root)))


def improvement_pct(spark: SparkSession, root: str) -> DataFrame:
    """Per family, the clamped and signed p95 reduction."""
    return runs.improvement_pct(runs.before_after(runs.runtime_summary(_runs(spark, root))))


def model_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each job name's family and variant."""
    return runs.model_variants(_runs(spark, root))


def run_costs(spark: SparkSession, root: str) -> DataFrame:
    """Estimated cost of each run beside its logged cost."""
    return runs.run_costs(_runs(spark, root))


def cost_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean estimated cost per run for each job."""
    return runs.cost_summary(_runs(spark, root))


def runtime_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Median and p95 of successful runs per job and UTC start date."""
    return runs.runtime_by_day(_runs(spark, root))


def failure_causes(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs per job and exception class."""
    return runs.failure_causes(_runs(spark, root))


def family_cost_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per family, mean run cost of each variant and the saving."""
    return runs.family_cost_comparison(_runs(spark, root))


def success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per job, the share of logged runs that succeeded."""
    return runs.success_rate(_runs(spark, root))


def mttr(spark: SparkSession, root: str) -> DataFrame:
    """Per job, mean time to recover from failure streaks."""
    return reliability.mttr(_runs(spark, root))


def freshness(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of each job output partition against D+1 01:00 UTC."""
    return reliability.freshness(read_table(spark, root, "table_loads"))


def freshness_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per job, the share of output partitions ready by the deadline."""
    return reliability.freshness_rate(read_table(spark, root, "table_loads"))


def slo_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Per job, service measures against targets with breach flags."""
    return reliability.slo_breaches(
        _runs(spark, root), read_table(spark, root, "table_loads"), read_table(spark, root, "slo_targets")
    )


def ingest_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Load the text run log into a typed run table, quarantining unreadable rows."""
    work = scratch_path(spark, "ingest_run_log")
    return reports.ingest_run_log(spark, _runs(spark, root), f"{work}/ops/job_runs_typed", f"{work}/ops/job_runs_quarantine")


# --- dataset maintenance -------------------------------------------------------


def write_purchases_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Write purchases as day folders (dynamic overwrite) and read them back."""
    work = scratch_path(spark, "write_purchases_by_day")
    target = f"{work}/raw/purchases"
    datasets.write_purchases_by_day(_purchases(spark, root), target)
    return datasets.read_purchases(spark, target)


def restate_days(spark: SparkSession, root: str) -> DataFrame:
    """Replace the re-delivered days of purchases in full; keep every other day."""
    work = scratch_path(spark, "restate_days")
    target = f"{work}/raw/purchases"
    datasets.write_purchases_by_day(_purchases(spark, root), target)
    return datasets.restate_days(spark, read_table(spark, root, "purchases_restated"), target)


def reprocess_range(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and publish daily sales for an event-date range after a restatement."""
    work = scratch_path(spark, "reprocess_range")
    facts = datasets.restated(_purchases(spark, root), read_table(spark, root, "purchases_restated"))
    return datasets.reprocess_range(
        spark, facts, _customers(spark, root), f"{work}/silver/daily_sales", REPROCESS_LO, REPROCESS_HI
    )


def parity_check(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales before and after the restatement, compared per date and segment."""
    a, b = datasets.side_by_side_daily_sales(
        _purchases(spark, root), read_table(spark, root, "purchases_restated"), _customers(spark, root)
    )
    return quality.parity_check(a, b)


def compact_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the day-partitioned purchases into about-128 MB files at a new path."""
    work = scratch_path(spark, "compact_dataset")
    fragmented = f"{work}/raw/purchases"
    write_partitioned(_purchases(spark, root).repartition(FRAGMENTS), fragmented, ["day"], layout="as_is")
    return datasets.compact_dataset(spark, fragmented, f"{work}/raw/purchases_compacted")


# --- streaming -----------------------------------------------------------------


def stream_ingest_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the purchase files as a stream into day folders, exactly once."""
    work = scratch_path(spark, "stream_ingest_purchases")
    out, ckpt = f"{work}/raw/purchases", f"{work}/checkpoints/ingest"
    run_until_caught_up(ingest.ingest_purchases(stream_table(spark, root, "purchases"), out, ckpt))
    return ingest.read_ingested(spark, out)


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales kept current as purchase files stream in; published per batch."""
    work = scratch_path(spark, "stream_daily_sales")
    out, ckpt = f"{work}/silver/daily_sales_live", f"{work}/checkpoints/daily_sales"
    query = stream_sales.publish_daily_sales(stream_table(spark, root, "purchases"), _customers(spark, root), out, ckpt)
    run_until_caught_up(query)
    return daily.read_daily_sales(spark, out)


def stream_run_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Running run counts and success rate per job over the streamed run log."""
    work = scratch_path(spark, "stream_run_monitor")
    out, ckpt = f"{work}/ops/run_monitor", f"{work}/checkpoints/run_monitor"
    run_until_caught_up(monitor.publish_run_monitor(stream_table(spark, root, "job_runs"), out, ckpt))
    return spark.read.parquet(out).select("model_name", "runs", "successes", "success_rate")


def stream_hot_key_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per event-time hour, the most frequent customer id and its share."""
    work = scratch_path(spark, "stream_hot_key_windows")
    counts, out, ckpt = f"{work}/ops/hourly_key_counts", f"{work}/ops/hot_key_windows", f"{work}/checkpoints/hot"
    run_until_caught_up(hot_keys.publish_hot_key_windows(stream_table(spark, root, "purchases"), counts, out, ckpt))
    return hot_keys.read_hot_key_windows(spark, out)


def stream_late_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of streamed purchase files: rows read, and rows dropped because their day was closed."""
    work = scratch_path(spark, "stream_late_row_audit")
    out, audit, ckpt = f"{work}/silver/daily_sales_closed", f"{work}/ops/late_rows", f"{work}/checkpoints/late"
    stream = stream_table(spark, root, "purchases", max_files_per_trigger=1)
    run_until_caught_up(late_audit.publish_watermarked_sales(stream, _customers(spark, root), out, audit, ckpt))
    return late_audit.read_late_row_audit(spark, audit)


# --- further reports -----------------------------------------------------------


def daily_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    """Estimated run spend per job family, variant and UTC start date."""
    return runs.daily_cost_trend(_runs(spark, root))


def restatement_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed and added by the re-delivery, per replaced day."""
    return quality.restatement_diff(_purchases(spark, root), read_table(spark, root, "purchases_restated"))


def slow_runs(spark: SparkSession, root: str) -> DataFrame:
    """Successful runs at least five times slower than their job's median."""
    return runs.slow_runs(_runs(spark, root))


def cost_rate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per job, logged costs priced at a rate other than 2.50 EUR per hour."""
    return runs.cost_rate_audit(_runs(spark, root))


# --- cleaning, benchmarks and reports across logs ------------------------------


def clean_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Publish purchases that pass the basic checks, once each; quarantine the others with their reasons."""
    work = scratch_path(spark, "clean_purchases")
    return cleaning.clean_purchases(
        spark, _purchases(spark, root), _customers(spark, root), f"{work}/silver/purchases", f"{work}/ops/cleaning_log"
    )


def conform_customers(spark: SparkSession, root: str) -> DataFrame:
    """One customer row per id with a uniform segment; contradicting labels saved apart."""
    work = scratch_path(spark, "conform_customers")
    return cleaning.conform_customers(_customers(spark, root), f"{work}/diagnostics/customer_conflicts")


def tuning_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Run the naive and the tuned daily job three times each; runtimes and costs from the log they wrote."""
    return benchmark.tuning_benchmark(
        spark, table_path(spark, root, "purchases"), table_path(spark, root, "customers"), scratch_path(spark, "tuning_benchmark")
    )


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Every failure streak of every job, with its recovery and the datasets it put at risk."""
    return incidents.incident_report(_runs(spark, root), read_table(spark, root, "lineage_log"))


def late_load_causes(spark: SparkSession, root: str) -> DataFrame:
    """Late output partitions, with the late upstream job that held each one up."""
    return catalog.late_load_causes(read_table(spark, root, "table_loads"), read_table(spark, root, "lineage_log"))


def pareto_offenders(spark: SparkSession, root: str) -> DataFrame:
    """Jobs ranked by total run cost, marking the few that cause 80% of it."""
    return catalog.pareto_offenders(_runs(spark, root))


def model_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every known job with its datasets, runtime, cost, failure rate and service targets."""
    tables = [read_table(spark, root, name) for name in ("job_runs", "lineage_log", "table_loads", "slo_targets")]
    return catalog.model_catalog(*tables)


def run_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, the peak number of overlapping job runs and the time with any run at all."""
    return overlap.run_overlap(_runs(spark, root))
