"""Recording each job run in the append-only run log.

Every job appends one row: job name, a random run id, UTC start and end as
ISO text, duration, ``SUCCESS`` or ``FAIL:<exception class>`` and the run's
cost at an hourly rate. The record is written also when the job fails, and
the failure is re-raised.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from saltmarsh.functions.numbers import DEFAULT_EUR_PER_HOUR
from saltmarsh.sources import schemas
from saltmarsh.sources.sinks import append_runs


def run_record(model_name: str, start: float, end: float, status: str, eur_per_hour: float | None) -> tuple:
    """One run-log row from epoch seconds, in the log's column order."""
    duration = float(end - start)
    cost = None if eur_per_hour is None else duration / 3600.0 * eur_per_hour
    return (
        model_name,
        str(uuid.uuid4()),
        datetime.fromtimestamp(start, tz=timezone.utc).isoformat(timespec="microseconds"),
        datetime.fromtimestamp(end, tz=timezone.utc).isoformat(timespec="microseconds"),
        duration,
        status,
        cost,
    )


class RunOutcome:
    """Filled in when the recorded block ends: status and the written row."""

    status: str | None = None
    record: tuple | None = None


@contextmanager
def recorded_run(
    spark: SparkSession,
    log_path: str,
    model_name: str,
    eur_per_hour: float | None = DEFAULT_EUR_PER_HOUR,
):
    """Time the enclosed block and append its run record to ``log_path``."""
    outcome = RunOutcome()
    start = time.time()
    status = "SUCCESS"
    try:
        yield outcome
    except BaseException as err:
        status = f"FAIL:{type(err).__name__}"
        raise
    finally:
        record = run_record(model_name, start, time.time(), status, eur_per_hour)
        outcome.status, outcome.record = status, record
        append_runs(spark.createDataFrame([record], schemas.RUN_LOG_TEXT), log_path)
