"""Reliability analytics: recovery time, freshness and service-target breaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltmarsh.functions.numbers import safe_ratio
from saltmarsh.functions.time import MICROS_PER_HOUR, due_at, parse_utc_text, seconds_between
from saltmarsh.operators.quantiles import DEFAULT_MAX_GROUP_VALUES, exact_percentiles
from saltmarsh.operators.runs import succeeded, successful_runs

# Service targets used when a job has no target row or a NULL target:
# p95 runtime of successful runs in seconds, success share, on-time share,
# and the mean time to recover in minutes that must not be reached.
DEFAULT_TARGETS = {
    "max_p95_seconds": 2400.0,
    "min_success_rate": 0.99,
    "min_on_time_rate": 0.99,
    "max_mttr_minutes": 60.0,
}


def mttr(runs: DataFrame, segment_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Mean time to recover per job.

    Runs with a readable ``end_ts`` are taken once each (exact repeats
    dropped) and ordered by ``end_ts`` then ``run_id``. An incident is a
    maximal streak of failed runs; it closes at the next success, and its
    recovery runs from the end of its first failure to the end of that
    success. Columns: ``incidents`` (closed), ``mttr_minutes`` (their mean,
    NULL if none), ``open_incidents`` (1 when the latest runs are failures).

    Each run is labelled g = the number of the job's successes up to and
    including it; the failures of one incident share g, and the success that
    closes it is labelled g + 1, so incidents meet their closing runs in an
    equi-join. The running count is computed in two levels, so no task orders
    a whole job's history: within each job and ``segment_micros`` slice of
    end time, and then across the slices' totals, a table with one row per
    job and slice.
    """
    parsed = runs.dropDuplicates().withColumn("__end", parse_utc_text("end_ts")).where(F.col("__end").isNotNull())
    micros = F.unix_micros(F.col("__end"))
    rows = parsed.select(
        "model_name",
        "run_id",
        "__end",
        succeeded().cast("long").alias("__ok"),
        ((micros - F.pmod(micros, F.lit(segment_micros))) / F.lit(segment_micros)).cast("long").alias("__seg"),
    )
    within = Window.partitionBy("model_name", "__seg").orderBy("__end", "run_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = rows.withColumn("__local", F.sum("__ok").over(within))
    slices = rows.groupBy("model_name", "__seg").agg(F.sum("__ok").alias("__slice_ok"))
    earlier = Window.partitionBy("model_name").orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "model_name", "__seg", F.coalesce(F.sum("__slice_ok").over(earlier), F.lit(0)).alias("__before")
    )
    labelled = local.join(slices, ["model_name", "__seg"]).select(
        "model_name", "__end", (F.col("__ok") == 1).alias("__ok"), (F.col("__before") + F.col("__local")).alias("__g")
    )
    incidents = labelled.where(~F.col("__ok")).groupBy("model_name", "__g").agg(F.min("__end").alias("__first_fail"))
    closers = labelled.where(F.col("__ok")).select(
        "model_name", (F.col("__g") - 1).alias("__g"), F.col("__end").alias("__fixed")
    )
    matched = incidents.join(closers, ["model_name", "__g"], "left")
    per_model = matched.groupBy("model_name").agg(
        F.count(F.col("__fixed")).alias("incidents"),
        (F.avg(seconds_between("__first_fail", "__fixed")) / F.lit(60.0)).alias("mttr_minutes"),
        F.count_if(F.col("__fixed").isNull()).alias("open_incidents"),
    )
    models = rows.select("model_name").distinct()
    return models.join(per_model, "model_name", "left").select(
        "model_name",
        F.coalesce(F.col("incidents"), F.lit(0)).cast("long").alias("incidents"),
        "mttr_minutes",
        F.coalesce(F.col("open_incidents"), F.lit(0)).cast("long").alias("open_incidents"),
    )


def freshness(loads: DataFrame, days_after: int = 1, hour: int = 1) -> DataFrame:
    """Per ``(model_name, data_date)``: the earliest non-NULL ``ready_ts``, the
    deadline ``due_ts`` (``data_date + days_after`` at ``hour``:00 UTC),
    ``late_seconds`` (negative when early, NULL when never ready) and ``on_time``
    (ready at or before the deadline; false when never ready)."""
    first = loads.groupBy("model_name", "data_date").agg(F.min("ready_ts").alias("ready_ts"))
    due = due_at("data_date", days_after, hour)
    return first.select(
        "model_name",
        "data_date",
        "ready_ts",
        due.alias("due_ts"),
        seconds_between(due, F.col("ready_ts")).alias("late_seconds"),
        F.coalesce(F.col("ready_ts") <= due, F.lit(False)).alias("on_time"),
    )


def freshness_rate(loads: DataFrame) -> DataFrame:
    """Per job: output partitions, those on time and the on-time share."""
    return (
        freshness(loads)
        .groupBy("model_name")
        .agg(F.count(F.lit(1)).alias("partitions"), F.count_if(F.col("on_time")).alias("on_time"))
        .withColumn("on_time_rate", safe_ratio("on_time", "partitions"))
    )


def slo_breaches(
    runs: DataFrame, loads: DataFrame, targets: DataFrame, max_group_values: int = DEFAULT_MAX_GROUP_VALUES
) -> DataFrame:
    """Per job in the run log: p95 runtime, success rate, on-time rate and MTTR
    against its targets (defaults where missing), with one flag per breach.

    A flag whose measure is NULL is false; ``any_breach`` is their OR. All
    inputs are first reduced to one row per job, so the joins are small. A job
    with more than ``max_group_values`` runs gets its p95 by distributed rank
    selection (see ``operators.quantiles``).
    """
    jobs = runs.groupBy("model_name").agg(
        safe_ratio(F.count_if(succeeded()), F.count(F.lit(1))).alias("success_rate")
    )
    p95 = exact_percentiles(successful_runs(runs), ["model_name"], "duration_seconds", {"p95_s": 0.95}, max_group_values)
    p95 = p95.withColumnRenamed("model_name", "__job")
    jobs = jobs.join(p95, F.col("model_name").eqNullSafe(F.col("__job")), "left").drop("__job")
    fresh = freshness_rate(loads).select("model_name", "on_time_rate")
    recover = mttr(runs).select("model_name", "mttr_minutes")
    tgt = targets.select("model_name", *DEFAULT_TARGETS)
    joined = (
        jobs.join(fresh, "model_name", "left")
        .join(recover, "model_name", "left")
        .join(tgt, "model_name", "left")
    )
    t = {name: F.coalesce(F.col(name), F.lit(value)) for name, value in DEFAULT_TARGETS.items()}
    flags = {
        "p95_breach": F.coalesce(F.col("p95_s") > t["max_p95_seconds"], F.lit(False)),
        "success_breach": F.coalesce(F.col("success_rate") < t["min_success_rate"], F.lit(False)),
        "freshness_breach": F.coalesce(F.col("on_time_rate") < t["min_on_time_rate"], F.lit(False)),
        "mttr_breach": F.coalesce(F.col("mttr_minutes") >= t["max_mttr_minutes"], F.lit(False)),
    }
    any_breach = flags["p95_breach"] | flags["success_breach"] | flags["freshness_breach"] | flags["mttr_breach"]
    return joined.select(
        "model_name",
        "p95_s",
        "success_rate",
        "on_time_rate",
        "mttr_minutes",
        *[expr.alias(name) for name, expr in flags.items()],
        any_breach.alias("any_breach"),
    )


# Reliability measures in SQL over ``job_runs`` and ``table_loads``.
FRESHNESS_SQL = """
SELECT model_name, data_date, MIN(ready_ts) AS ready_ts,
       CAST(data_date AS TIMESTAMP) + INTERVAL 25 HOUR AS due_ts,
       (epoch_us(MIN(ready_ts)) - epoch_us(CAST(data_date AS TIMESTAMP) + INTERVAL 25 HOUR)) / 1e6 AS late_seconds,
       COALESCE(MIN(ready_ts) <= (CAST(data_date AS TIMESTAMP) + INTERVAL 25 HOUR)::TIMESTAMPTZ, false) AS on_time
FROM table_loads GROUP BY model_name, data_date
"""

FRESHNESS_RATE_SQL = f"""
SELECT model_name, COUNT(*) AS partitions, COUNT(*) FILTER (WHERE on_time) AS on_time,
       COUNT(*) FILTER (WHERE on_time) * 1.0 / COUNT(*) AS on_time_rate
FROM ({FRESHNESS_SQL}) f GROUP BY model_name
"""

# Mean time to recover: runs with a readable end time, repeats once, ordered by end then run id.
MTTR_SQL = """
WITH parsed AS (
  SELECT DISTINCT model_name, run_id, start_ts, end_ts, duration_seconds, status, cost_eur,
    COALESCE(try_strptime(end_ts, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(end_ts, '%Y-%m-%dT%H:%M:%S%z'),
             try_strptime(end_ts || '+00:00', '%Y-%m-%d %H:%M:%S.%f%z'),
             try_strptime(end_ts || '+00:00', '%Y-%m-%d %H:%M:%S%z')) AS end_parsed
  FROM job_runs
), labelled AS (
  SELECT model_name, end_parsed, COALESCE(starts_with(status, 'SUCCESS'), false) AS ok,
         SUM(CASE WHEN COALESCE(starts_with(status, 'SUCCESS'), false) THEN 1 ELSE 0 END)
           OVER (PARTITION BY model_name ORDER BY end_parsed, run_id ROWS UNBOUNDED PRECEDING) AS g
  FROM parsed WHERE end_parsed IS NOT NULL
), incidents AS (
  SELECT model_name, g, MIN(end_parsed) AS first_fail FROM labelled WHERE NOT ok GROUP BY 1, 2
), closers AS (
  SELECT model_name, g - 1 AS g, end_parsed AS fixed FROM labelled WHERE ok
), matched AS (
  SELECT i.model_name, i.first_fail, c.fixed FROM incidents i
  LEFT JOIN closers c ON i.model_name = c.model_name AND i.g = c.g
)
SELECT m.model_name, COALESCE(COUNT(x.fixed), 0) AS incidents,
       AVG((epoch_us(x.fixed) - epoch_us(x.first_fail)) / 1e6) / 60.0 AS mttr_minutes,
       COUNT(x.model_name) - COUNT(x.fixed) AS open_incidents
FROM (SELECT DISTINCT model_name FROM labelled) m
LEFT JOIN matched x ON m.model_name = x.model_name
GROUP BY m.model_name
"""

# Service measures of every job in the run log against its targets.
SLO_BREACHES_SQL = f"""
WITH jobs AS (SELECT DISTINCT model_name FROM job_runs),
p95 AS (
  SELECT model_name, quantile_cont(duration_seconds, 0.95) AS p95_s
  FROM job_runs WHERE starts_with(status, 'SUCCESS') GROUP BY model_name
),
rate AS (
  SELECT model_name, COUNT(*) FILTER (WHERE starts_with(status, 'SUCCESS')) * 1.0 / COUNT(*) AS success_rate
  FROM job_runs GROUP BY model_name
),
fresh AS (
  SELECT model_name, COUNT(*) FILTER (WHERE on_time) * 1.0 / COUNT(*) AS on_time_rate
  FROM ({FRESHNESS_SQL}) f GROUP BY model_name
),
rec AS ({MTTR_SQL}),
m AS (
  SELECT j.model_name, p95.p95_s, rate.success_rate, fresh.on_time_rate, rec.mttr_minutes,
         COALESCE(t.max_p95_seconds, 2400) AS max_p95, COALESCE(t.min_success_rate, 0.99) AS min_rate,
         COALESCE(t.min_on_time_rate, 0.99) AS min_on_time, COALESCE(t.max_mttr_minutes, 60) AS max_mttr
  FROM jobs j
  LEFT JOIN p95 USING (model_name) LEFT JOIN rate USING (model_name)
  LEFT JOIN fresh USING (model_name) LEFT JOIN rec USING (model_name)
  LEFT JOIN slo_targets t USING (model_name)
)
SELECT model_name, p95_s, success_rate, on_time_rate, mttr_minutes,
       COALESCE(p95_s > max_p95, false) AS p95_breach,
       COALESCE(success_rate < min_rate, false) AS success_breach,
       COALESCE(on_time_rate < min_on_time, false) AS freshness_breach,
       COALESCE(mttr_minutes >= max_mttr, false) AS mttr_breach,
       COALESCE(p95_s > max_p95, false) OR COALESCE(success_rate < min_rate, false)
         OR COALESCE(on_time_rate < min_on_time, false) OR COALESCE(mttr_minutes >= max_mttr, false) AS any_breach
FROM m
"""
