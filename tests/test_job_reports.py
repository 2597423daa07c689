"""Incidents, benchmarks and reports across logs, on small made-up logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import catalog
from saltmarsh.plans import benchmark, daily
from saltmarsh.plans.runlog import recorded_run
from saltmarsh.sources import schemas
from saltmarsh.sources.lake import scan_run_log, table_path


def run_log(spark, runs):
    """Runs as (job, minute of its end, status); some end times are not readable."""
    def text(minute):
        return minute if isinstance(minute, str) else (dt.datetime(2025, 10, 1) + dt.timedelta(minutes=minute)).isoformat() + ".000000+00:00"

    rows = [(job, f"r{i}", text(end), text(end), 60.0, status, None) for i, (job, end, status) in enumerate(runs)]
    return spark.createDataFrame(rows, schemas.RUN_LOG_TEXT)


def lineage(spark, events):
    now = dt.datetime(2025, 10, 1)
    return spark.createDataFrame([(now, a, j, p, None) for j, a, p in events], "event_ts timestamp, action string, model_name string, path string, version string")


def test_jobs_without_cost_are_no_offenders(spark):
    runs = run_log(spark, [("b", 0, "SUCCESS"), ("a", 0, "SUCCESS")]).withColumn("duration_seconds", F.lit(0.0))
    found = catalog.pareto_offenders(runs).orderBy("rank").collect()
    assert [(r["model_name"], r["share_pct"], r["cum_pct"], r["offender"]) for r in found] == [("a", None, None, False), ("b", None, None, False)]


def test_the_job_that_crosses_the_line_is_an_offender(spark):
    runs = run_log(spark, [("a", i, "SUCCESS") for i in range(5)] + [("b", i, "FAIL:X") for i in range(4)] + [("c", 0, "SUCCESS")])
    found = catalog.pareto_offenders(runs).orderBy("rank").collect()
    assert [(r["model_name"], r["offender"]) for r in found] == [("a", True), ("b", True), ("c", False)]
    assert found[1]["failed_cost_eur"] == pytest.approx(4 * 2.5 / 60) and found[2]["cum_pct"] == pytest.approx(100)


def test_never_landing_upstream_blocks_before_all_others(spark):
    day, at = dt.date(2025, 10, 1), lambda h: dt.datetime(2025, 10, 2, h)
    loads = [("m", day, at(9)), ("u1", day, at(8)), ("u2", day, at(8)), ("u3", day, at(10)), ("ok", day, at(0)), ("n", day, None), ("gone", day, None)]
    log = lineage(spark, [("m", "read", "/p"), ("n", "read", "/p"), *[(u, "write", "/p") for u in ("u1", "u2", "u3", "ok", "gone", "m")]])
    found = catalog.late_load_causes(spark.createDataFrame(loads, "model_name string, data_date date, ready_ts timestamp"), log)
    rows = {r["model_name"]: (r["late_upstreams"], r["blocking_model"]) for r in found.collect()}
    assert rows == {"m": (2, "u1"), "n": (5, "gone"), "u1": (0, None), "u2": (0, None), "u3": (0, None), "gone": (0, None)}


def test_failed_runs_are_logged_and_left_out_of_the_figures(spark, tmp_path):
    log = str(tmp_path / "log")

    def job(turn):
        with recorded_run(spark, log, "sales_optimized"):
            if turn == 1:
                raise RuntimeError("made up for the test")
            return spark.range(turn + 1)

    outputs = benchmark.run_repeatedly({"sales_optimized": job}, 3)
    assert outputs["sales_optimized"].count() == 3
    assert sorted(r["status"] for r in scan_run_log(spark, log).collect()) == ["FAIL:RuntimeError", "SUCCESS", "SUCCESS"]
    (row,) = benchmark.run_report(scan_run_log(spark, log)).collect()
    assert (row["family"], row["type"], row["runs"]) == ("sales", "optimized", 2)


def test_benchmark_reports_both_jobs_from_their_log(spark, sf_tiny, tmp_path):
    tables = [table_path(spark, sf_tiny, name) for name in ("purchases", "customers")]
    report = {r["model_name"]: r for r in benchmark.tuning_benchmark(spark, *tables, str(tmp_path), times=2).collect()}
    assert set(report) == {daily.PLAIN_MODEL, daily.TUNED_MODEL}
    plain, tuned = report[daily.PLAIN_MODEL], report[daily.TUNED_MODEL]
    assert (plain["type"], tuned["type"], plain["runs"], tuned["runs"]) == ("baseline", "optimized", 2, 2)
    assert plain["output_rows"] == tuned["output_rows"] > 0 and plain["tx_count"] == tuned["tx_count"]
    for row in report.values():
        assert 0 < row["p50_s"] <= row["p95_s"] and row["avg_cost_eur"] == pytest.approx(row["avg_s"] / 3600 * 2.5)


def test_outputs_that_differ_stop_the_benchmark(spark):
    schema = "event_date date, segment string, bucket string, tx_count long, revenue double"
    day = dt.date(2025, 10, 1)
    a = spark.createDataFrame([(day, "VIP", "low", 2, 3.0)], schema)
    benchmark.check_outputs(a, a)
    with pytest.raises(ValueError, match="disagree"):
        benchmark.check_outputs(a, a.withColumn("tx_count", F.lit(3).cast("long")))
    with pytest.raises(ValueError, match="twice"):
        benchmark.check_outputs(a, a.unionAll(a))
