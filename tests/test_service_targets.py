"""Service targets on a small made-up run log, checked by hand."""

import datetime as dt

from saltmarsh.operators import reliability
from saltmarsh.sources import schemas


def run(job, number, hour, minute, seconds, status):
    end = f"2024-01-02T{hour:02d}:{minute:02d}:00+00:00"
    return (job, f"{job}-{number}", end, end, float(seconds), status, None)


def test_breaches_by_hand(spark):
    runs = [
        # Fails at 08:00 and recovers at 09:00: exactly 60 minutes, which must not be reached.
        run("a", 1, 7, 0, 100, "SUCCESS"),
        run("a", 2, 8, 0, 9000, "FAILED: X"),
        run("a", 3, 9, 0, 300, "SUCCESS"),
        # Never fails, has no loads and no target row; its 95th percentile is 2405 + 0.95 * 10.
        run("b", 1, 7, 0, 2405, "SUCCESS"),
        run("b", 2, 8, 0, 2415, "SUCCESS"),
    ]
    columns = {f.name: f for f in schemas.BY_NAME["job_runs"].fields}
    order = ["model_name", "run_id", "start_ts", "end_ts", "duration_seconds", "status", "cost_eur"]
    log = spark.createDataFrame(runs, schemas.StructType([columns[c] for c in order]))
    ready = dt.datetime(2024, 1, 3, 1, tzinfo=dt.timezone.utc)
    loads = spark.createDataFrame(
        [("a", dt.date(2024, 1, 2), ready)], "model_name string, data_date date, ready_ts timestamp"
    )
    targets = spark.createDataFrame(
        [("a", 290.0, 0.5, None, None)],
        "model_name string, max_p95_seconds double, min_success_rate double, min_on_time_rate double, max_mttr_minutes double",
    )
    got = {r.model_name: r for r in reliability.slo_breaches(log, loads, targets).collect()}
    ranked = reliability.slo_breaches(log, loads, targets, max_group_values=1).collect()
    assert {r.model_name: r for r in ranked} == got
    a, b = got["a"], got["b"]
    assert (round(a.p95_s, 6), round(a.success_rate, 6), a.on_time_rate, a.mttr_minutes) == (290.0, 0.666667, 1.0, 60.0)
    assert (a.p95_breach, a.success_breach, a.freshness_breach, a.mttr_breach, a.any_breach) == (False, False, False, True, True)
    assert (round(b.p95_s, 6), b.success_rate, b.on_time_rate, b.mttr_minutes) == (2414.5, 1.0, None, None)
    assert (b.p95_breach, b.success_breach, b.freshness_breach, b.mttr_breach, b.any_breach) == (True, False, False, False, True)
