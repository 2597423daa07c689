"""Hours with overlapping runs, on runs made up for the test."""

from saltmarsh.operators.overlap import run_overlap

SCHEMA = "run_id string, start_ts string, end_ts string"


def by_hour(spark, rows):
    found = run_overlap(spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], SCHEMA))
    return {r.hour_start.strftime("%H"): (r.run_seconds, r.busy_seconds, r.peak_runs) for r in found.collect()}


def test_runs_count_in_every_hour_they_touch(spark):
    day = "2025-01-01"
    rows = [
        (f"{day}T01:10:00+00:00", f"{day}T03:00:00+00:00"),
        (f"{day} 01:20:00.000000", f"{day} 01:30:00.500000"),
        # Starts as another ends, so the two do not overlap.
        (f"{day}T01:30:00.500000+00:00", f"{day}T01:40:00+00:00"),
        (f"{day}T05:00:00+00:00", f"{day}T05:00:01+00:00"),
        (f"{day}T05:59:59+00:00", f"{day}T06:00:01+00:00"),
        (f"{day}T08:00:00+00:00", f"{day}T08:00:00+00:00"),
        (f"{day}T09:00:00+00:00", f"{day}T08:00:00+00:00"),
        ("soon", f"{day}T08:00:00+00:00"),
        (f"{day}T08:00:00+00:00", None),
    ]
    got = by_hour(spark, rows)
    assert got == {"01": (4200, 3000, 2), "02": (3600, 3600, 1), "05": (2, 2, 1), "06": (1, 1, 1)}


def test_repeated_rows_count_once(spark):
    row = ("a", "2025-01-01T01:00:00+00:00", "2025-01-01T01:01:00+00:00")
    found = run_overlap(spark.createDataFrame([row, row], SCHEMA)).first()
    assert (found.run_seconds, found.busy_seconds, found.peak_runs) == (60, 60, 1)
    assert run_overlap(spark.createDataFrame([], SCHEMA)).count() == 0
