"""Before-and-after benchmark of jobs, reported from the run log they write."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.operators import quality, runs
from saltmarsh.operators.sales import SALES_COLUMNS
from saltmarsh.plans import daily
from saltmarsh.sources.lake import scan_run_log

log = logging.getLogger(__name__)


def run_repeatedly(jobs: Mapping[str, Callable[[int], DataFrame]], times: int) -> dict[str, DataFrame]:
    """Run every job ``times`` times, in turn, and return the output of its last run that succeeded.

    A job takes the number of the turn and keeps its own run log. One that fails
    is tried again in the next turn, so a single failure does not end the
    benchmark.
    """
    outputs = {}
    for turn in range(times):
        for name, job in jobs.items():
            try:
                outputs[name] = job(turn)
            except Exception:
                log.exception("%s failed", name)
    return outputs


def run_report(run_log: DataFrame) -> DataFrame:
    """Per job: ``family``, ``type``, successful ``runs``, their runtimes and ``avg_cost_eur``.

    A job whose runs all failed has 0 runs and NULL figures.
    """
    names = run_log.select("model_name").distinct()
    costs = runs.successful_runs(run_log).groupBy("model_name").agg(F.avg("cost_eur").alias("avg_cost_eur"))
    report = names.join(runs.runtime_summary(run_log), "model_name", "left").join(costs, "model_name", "left")
    columns = ["avg_s", "p50_s", "p95_s", "avg_cost_eur"]
    return runs.with_variant(report).select("model_name", "family", "type", F.coalesce("runs", F.lit(0)).alias("runs"), *columns)


def check_outputs(plain: DataFrame, tuned: DataFrame) -> None:
    """Raise a ValueError unless both daily sales outputs hold each key once and agree."""
    for output in (plain, tuned):
        if quality.duplicate_keys(output, SALES_COLUMNS[:3]).limit(1).count():
            raise ValueError("daily sales hold a date, segment and bucket twice")
    if quality.parity_check(plain, tuned).where("NOT count_match OR NOT revenue_match").limit(1).count():
        raise ValueError("naive and tuned daily sales disagree")


def tuning_benchmark(
    spark: SparkSession, purchases_path: str, customers_path: str, work_path: str, times: int = 3
) -> DataFrame:
    """Run the naive and the tuned daily sales job ``times`` times each and compare them.

    Every run writes its output and appends its record, also when it fails, to a
    CSV log below ``work_path`` that belongs to this benchmark. Runtimes and costs
    are computed from that log as read back. The last outputs must agree;
    ``output_rows`` and ``tx_count`` are their number of rows and of purchases.
    """
    run_log = f"{work_path}/ops/job_runs"
    variants = {
        daily.PLAIN_MODEL: (daily.run_daily_sales_plain, f"{work_path}/bronze/daily_sales_plain"),
        daily.TUNED_MODEL: (daily.run_daily_sales, f"{work_path}/silver/daily_sales"),
    }
    outputs = run_repeatedly(
        {
            name: lambda turn, job=job, out=out: job(spark, purchases_path, customers_path, f"{out}/turn-{turn}", run_log)
            for name, (job, out) in variants.items()
        },
        times,
    )
    if len(outputs) == len(variants):
        check_outputs(*(outputs[name] for name in variants))
    report = run_report(scan_run_log(spark, run_log))
    sizes = None
    for name, output in outputs.items():
        size = output.agg(F.count(F.lit(1)).alias("output_rows"), F.sum("tx_count").alias("tx_count"))
        size = size.withColumn("model_name", F.lit(name))
        sizes = size if sizes is None else sizes.unionByName(size)
    if sizes is None:
        return report.withColumns({"output_rows": F.lit(None).cast("long"), "tx_count": F.lit(None).cast("long")})
    return report.join(sizes, "model_name", "left").select(*report.columns, "output_rows", "tx_count")
