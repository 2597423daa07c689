import datetime as dt

import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import reliability, runs
from saltmarsh.sources import schemas


def run_log(spark, rows):
    return spark.createDataFrame(rows, schemas.RUN_LOG_TEXT)


def iso(minute):
    return (dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)).isoformat(
        timespec="microseconds"
    )


def test_published_runtime_summary(spark):
    durations = {"transactions_baseline": [26.5218, 26.8266, 26.9560], "transactions_optimized": [6.0700, 5.8797, 5.6461]}
    rows = [
        (name, f"{name}-{i}", iso(i), iso(i + 1), d, "SUCCESS", None)
        for name, ds in durations.items()
        for i, d in enumerate(ds)
    ]
    rows.append(("transactions_baseline", "failed", iso(9), iso(10), 1.0, "FAIL:RuntimeError", None))
    summary = {r.model_name: r for r in runs.runtime_summary(run_log(spark, rows)).collect()}
    base, opt = summary["transactions_baseline"], summary["transactions_optimized"]
    assert base.runs == 3 and base.avg_s == pytest.approx(26.7681, abs=1e-4)
    assert base.p50_s == pytest.approx(26.8266, abs=1e-4) and base.p95_s == pytest.approx(26.9431, abs=1e-4)
    assert opt.avg_s == pytest.approx(5.86527, abs=1e-4) and opt.p95_s == pytest.approx(6.051, abs=1e-4)
    pivot = runs.improvement_pct(runs.before_after(runs.runtime_summary(run_log(spark, rows)))).first()
    assert pivot.model == "transactions" and pivot.improvement_pct == pytest.approx(77.54, abs=1e-2)


def test_success_prefix_is_case_sensitive(spark):
    statuses = ["SUCCESS", "SUCCESS_RETRY", "success", "FAIL:X", None]
    rows = [("m", str(i), iso(i), iso(i + 1), 1.0, s, None) for i, s in enumerate(statuses)]
    kept = [r.status for r in runs.successful_runs(run_log(spark, rows)).collect()]
    assert sorted(kept) == ["SUCCESS", "SUCCESS_RETRY"]


@pytest.mark.parametrize(
    "baseline,optimized,clamped,signed",
    [(10.0, 12.0, 0.0, -20.0), (0.0, 1.0, None, None), (10.0, None, None, None), (10.0, 5.0, 50.0, 50.0)],
)
def test_improvement_edges(spark, baseline, optimized, clamped, signed):
    df = spark.createDataFrame([("f", baseline, optimized)], "model string, baseline double, optimized double")
    row = runs.improvement_pct(df).first()
    assert row.improvement_pct == (pytest.approx(clamped) if clamped is not None else None)
    assert row.signed_pct == (pytest.approx(signed) if signed is not None else None)


def test_mttr_example(spark):
    # ok at 0, fail at 10, fail at 20, ok at 40, fail at 50
    seq = [(0, "SUCCESS"), (10, "FAIL:E"), (20, "FAIL:E"), (40, "SUCCESS"), (50, "FAIL:E")]
    rows = [("m", f"r{i}", iso(t - 1), iso(t), 60.0, s, None) for i, (t, s) in enumerate(seq)]
    rows.append(rows[1])  # an exact repeat counts once
    rows.append(("m", "bad", "garbage", "garbage", 1.0, "SUCCESS", None))
    out = reliability.mttr(run_log(spark, rows)).first()
    assert (out.incidents, out.open_incidents) == (1, 1)
    assert out.mttr_minutes == pytest.approx(30.0)


def test_mttr_without_recovery(spark):
    rows = [("m", "a", iso(0), iso(1), 1.0, "FAIL:E", None), ("n", "b", iso(0), iso(1), 1.0, "SUCCESS", None)]
    got = {r.model_name: r for r in reliability.mttr(run_log(spark, rows)).collect()}
    assert (got["m"].incidents, got["m"].mttr_minutes, got["m"].open_incidents) == (0, None, 1)
    assert (got["n"].incidents, got["n"].mttr_minutes, got["n"].open_incidents) == (0, None, 0)


def test_freshness_deadline_is_inclusive(spark):
    loads = spark.createDataFrame(
        [
            ("j", dt.date(2025, 10, 1), dt.datetime(2025, 10, 2, 1, 0, tzinfo=dt.timezone.utc)),
            ("j", dt.date(2025, 10, 2), dt.datetime(2025, 10, 3, 1, 0, 1, tzinfo=dt.timezone.utc)),
            ("j", dt.date(2025, 10, 2), dt.datetime(2025, 10, 4, 0, 0, tzinfo=dt.timezone.utc)),
            ("j", dt.date(2025, 10, 3), None),
        ],
        schemas.TABLE_LOADS,
    )
    got = {r.data_date: r for r in reliability.freshness(loads).collect()}
    assert got[dt.date(2025, 10, 1)].on_time is True and got[dt.date(2025, 10, 1)].late_seconds == 0.0
    assert got[dt.date(2025, 10, 2)].on_time is False and got[dt.date(2025, 10, 2)].late_seconds == 1.0
    assert got[dt.date(2025, 10, 3)].on_time is False and got[dt.date(2025, 10, 3)].late_seconds is None
    rate = reliability.freshness_rate(loads).first()
    assert (rate.partitions, rate.on_time) == (3, 1)


def test_runtime_summary_approx_rank_error(spark, sf_small):
    from saltmarsh.sources.lake import read_table

    log = read_table(spark, sf_small, "job_runs")
    ok = runs.successful_runs(log).where("duration_seconds IS NOT NULL")
    durations = {}
    for r in ok.select("model_name", "duration_seconds").collect():
        durations.setdefault(r.model_name, []).append(r.duration_seconds)
    for row in runs.runtime_summary_approx(log).collect():
        values = sorted(durations[row.model_name])
        n = len(values)
        assert row.runs == n
        for q, got in ((0.5, row.p50_s), (0.95, row.p95_s)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_mttr_slices_do_not_change_results(spark, sf_small):
    from saltmarsh.sources.lake import read_table
    from tests.helpers import assert_same_bag

    log = read_table(spark, sf_small, "job_runs")
    hourly = reliability.mttr(log)
    for width in (60_000_000, 86_400_000_000, 10**15):
        assert_same_bag(reliability.mttr(log, segment_micros=width), hourly)


@pytest.mark.parametrize("group_limit", [0, 10**9])
def test_percentiles_by_rank_equal_aggregate(spark, sf_small, group_limit):
    from saltmarsh.operators.quantiles import exact_percentiles
    from saltmarsh.sources.lake import read_table
    from tests.helpers import assert_same_bag

    log = runs.successful_runs(read_table(spark, sf_small, "job_runs"))
    qs = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    got = exact_percentiles(log, ["model_name"], "duration_seconds", qs, max_group_values=group_limit)
    expected = log.groupBy("model_name").agg(
        *[F.percentile("duration_seconds", q).alias(name) for name, q in qs.items()]
    )
    assert_same_bag(got, expected)


def test_percentiles_by_rank_with_one_huge_group(spark):
    from saltmarsh.operators.quantiles import exact_percentiles
    from tests.helpers import assert_same_bag

    # Made-up values: one group holds most rows, spread over many sorted tasks.
    df = spark.range(0, 50_000, numPartitions=8).select(
        F.when(F.col("id") % 10 == 0, F.lit("small")).otherwise(F.lit("big")).alias("g"),
        (F.pmod(F.col("id") * 7919, F.lit(10007)) / 10.0).alias("v"),
    )
    got = exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, max_group_values=0)
    expected = df.groupBy("g").agg(F.percentile("v", 0.5).alias("p50"), F.percentile("v", 0.95).alias("p95"))
    assert_same_bag(got, expected)
