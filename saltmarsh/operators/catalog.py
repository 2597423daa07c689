"""Tables about jobs that combine several logs: a catalog, the costliest jobs and causes of late loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltmarsh.functions.numbers import DEFAULT_EUR_PER_HOUR, run_cost, safe_ratio
from saltmarsh.operators.lineage import normalized_events
from saltmarsh.operators.quantiles import DEFAULT_MAX_GROUP_VALUES, exact_percentiles
from saltmarsh.operators.reliability import DEFAULT_TARGETS, freshness
from saltmarsh.operators.running import with_running_total
from saltmarsh.operators.runs import succeeded, successful_runs
from saltmarsh.session import cut_lineage


def model_catalog(
    runs: DataFrame,
    lineage_log: DataFrame,
    loads: DataFrame,
    targets: DataFrame,
    eur_per_hour: float = DEFAULT_EUR_PER_HOUR,
    max_group_values: int = DEFAULT_MAX_GROUP_VALUES,
) -> DataFrame:
    """One row per job found in any of the four logs, with what each of them knows about it.

    ``inputs`` and ``outputs`` are the sorted paths it reads and writes, ``runs``
    counts all its logged runs, and missing targets have their defaults. Each
    log is first reduced to few rows per job; these are stacked and grouped
    once, so a job need not be in any particular log.
    """
    stats = runs.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"),
        safe_ratio(F.count_if(~succeeded()), F.count(F.lit(1))).alias("fail_rate"),
        F.avg(run_cost("duration_seconds", eur_per_hour)).alias("avg_cost_eur"),
    )
    p95 = exact_percentiles(successful_runs(runs), ["model_name"], "duration_seconds", {"p95_s": 0.95}, max_group_values)
    paths = normalized_events(lineage_log).distinct().groupBy("model_name").agg(
        *[
            F.array_sort(F.collect_list(F.when(F.col("action") == action, F.col("path")))).alias(name)
            for action, name in (("read", "inputs"), ("write", "outputs"))
        ]
    )
    landed = loads.groupBy("model_name").agg(F.max(F.when(F.col("ready_ts").isNotNull(), F.col("data_date"))).alias("last_data_date"))
    stacked = stats
    for more in (p95, paths, landed, targets.select("model_name", *DEFAULT_TARGETS)):
        stacked = stacked.unionByName(more, allowMissingColumns=True)
    # Every log gives at most one value per job and column.
    values = [c for c in stacked.columns if c != "model_name"]
    merged = stacked.groupBy("model_name").agg(*[F.max(c).alias(c) for c in values])
    none = F.array().cast("array<string>")
    return merged.select(
        "model_name",
        F.coalesce("inputs", none).alias("inputs"),
        F.coalesce("outputs", none).alias("outputs"),
        F.coalesce("runs", F.lit(0)).alias("runs"),
        "p95_s",
        "avg_cost_eur",
        "fail_rate",
        "last_data_date",
        *[F.coalesce(name, F.lit(default)).alias(name) for name, default in DEFAULT_TARGETS.items()],
    )


def pareto_offenders(runs: DataFrame, share_pct: float = 80.0, eur_per_hour: float = DEFAULT_EUR_PER_HOUR) -> DataFrame:
    """Jobs ranked by the total cost of their runs; ``offender`` marks the few that cause ``share_pct`` of it.

    Exact repeats of a run cost nothing extra, and failed runs count. Ties are
    ranked by name. The offenders are the shortest list of top ranks that reaches
    the share. Without any cost the percentages are NULL and no job is marked.

    Jobs are ordered in slices of similar cost, by tasks of their own, so the
    ranking does not depend on one task that sorts every job.
    """
    cost = run_cost("duration_seconds", eur_per_hour)
    jobs = runs.distinct().groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum(cost), F.lit(0.0)).alias("cost_eur"),
        F.coalesce(F.sum(F.when(~succeeded(), cost)), F.lit(0.0)).alias("failed_cost_eur"),
    )
    # Slices get more expensive by about 1%; free jobs come last.
    part = F.when(F.col("cost_eur") > 0, -F.floor(F.log2("cost_eur") * 64)).otherwise(F.lit(1 << 40))
    jobs = cut_lineage(jobs.withColumn("part", part))
    order = [F.col("cost_eur").desc(), "model_name"]
    ranked = with_running_total(jobs, [], "part", order, F.lit(1), "rank")
    summed = with_running_total(ranked, [], "part", ["rank"], F.col("cost_eur"), "reached")
    total = jobs.agg(F.sum("cost_eur")).scalar()
    pct = lambda value: F.try_divide(value * 100.0, total)
    return summed.select(
        "model_name",
        "rank",
        "runs",
        "cost_eur",
        "failed_cost_eur",
        pct(F.col("cost_eur")).alias("share_pct"),
        pct(F.col("reached")).alias("cum_pct"),
        F.coalesce(pct(F.col("reached") - F.col("cost_eur")) < share_pct, F.lit(False)).alias("offender"),
    )


def late_load_causes(loads: DataFrame, lineage_log: DataFrame) -> DataFrame:
    """Output partitions that missed their deadline, with the upstream job that held each one up.

    A job is upstream of another if it wrote a path that the other read.
    ``late_upstreams`` counts the directly upstream jobs whose partition of the
    same date was late too and landed no later than this one. ``blocking_model``
    is the one of them that landed last, where never landing comes last of all
    and ties go to the first name; it is NULL when the delay began in this job.
    """
    late = cut_lineage(freshness(loads).where("NOT on_time").select("model_name", "data_date", "ready_ts"))
    events = normalized_events(lineage_log).distinct()
    wrote = events.where("action = 'write'").select(F.col("model_name").alias("upstream"), "path")
    read = events.where("action = 'read'").select("model_name", "path")
    feeds = read.join(wrote, "path").where("upstream != model_name").select("model_name", "upstream").distinct()
    # Late jobs are few, so both sides shrink to them before they meet.
    names = late.select("model_name").distinct()
    feeds = feeds.join(names, "model_name", "left_semi").join(
        names.withColumnRenamed("model_name", "upstream"), "upstream", "left_semi"
    )
    causes = late.select(F.col("model_name").alias("upstream"), "data_date", F.col("ready_ts").alias("upstream_ts"))
    held = (
        late.join(feeds, "model_name")
        .join(causes, ["upstream", "data_date"])
        .where("ready_ts IS NULL OR upstream_ts <= ready_ts")
        .groupBy("model_name", "data_date")
        .agg(
            F.count(F.lit(1)).alias("late_upstreams"),
            F.min(F.struct(F.col("upstream_ts").isNotNull(), -F.unix_micros("upstream_ts"), "upstream"))["upstream"].alias("blocking_model"),
        )
    )
    return late.join(held, ["model_name", "data_date"], "left").select(
        "model_name", "data_date", "ready_ts", F.coalesce("late_upstreams", F.lit(0)).alias("late_upstreams"), "blocking_model"
    )


# Jobs of all four logs with their datasets, runs, last landed date and targets.
MODEL_CATALOG_SQL = """
WITH e AS (
  SELECT DISTINCT model_name, lower(trim(action)) AS action, regexp_replace(path, '/$', '') AS path FROM lineage_log
), names AS (
  SELECT model_name FROM job_runs UNION SELECT model_name FROM lineage_log
  UNION SELECT model_name FROM table_loads UNION SELECT model_name FROM slo_targets
), r AS (
  SELECT model_name, COUNT(*) AS runs,
         quantile_cont(duration_seconds, 0.95) FILTER (WHERE starts_with(status, 'SUCCESS')) AS p95_s,
         AVG(duration_seconds / 3600 * 2.5) AS avg_cost_eur,
         COUNT(*) FILTER (WHERE NOT starts_with(status, 'SUCCESS')) * 1.0 / COUNT(*) AS fail_rate
  FROM job_runs GROUP BY model_name
), io AS (
  SELECT model_name, list(path ORDER BY path) FILTER (WHERE action = 'read') AS inputs,
         list(path ORDER BY path) FILTER (WHERE action = 'write') AS outputs
  FROM e GROUP BY model_name
), l AS (SELECT model_name, MAX(data_date) AS last_data_date FROM table_loads WHERE ready_ts IS NOT NULL GROUP BY model_name)
SELECT n.model_name, COALESCE(inputs, []) AS inputs, COALESCE(outputs, []) AS outputs, COALESCE(runs, 0) AS runs,
       p95_s, avg_cost_eur, fail_rate, last_data_date, COALESCE(max_p95_seconds, 2400) AS max_p95_seconds,
       COALESCE(min_success_rate, 0.99) AS min_success_rate, COALESCE(min_on_time_rate, 0.99) AS min_on_time_rate,
       COALESCE(max_mttr_minutes, 60) AS max_mttr_minutes
FROM names n LEFT JOIN r USING (model_name) LEFT JOIN io USING (model_name) LEFT JOIN l USING (model_name)
LEFT JOIN slo_targets t USING (model_name)
"""

# Jobs ranked by total run cost, with running shares of it.
PARETO_OFFENDERS_SQL = """
WITH j AS (
  SELECT model_name, COUNT(*) AS runs, SUM(duration_seconds / 3600 * 2.5) AS cost_eur,
         COALESCE(SUM(duration_seconds / 3600 * 2.5) FILTER (WHERE NOT starts_with(status, 'SUCCESS')), 0) AS failed_cost_eur
  FROM (SELECT DISTINCT * FROM job_runs) d GROUP BY model_name
), r AS (
  SELECT *, row_number() OVER (ORDER BY cost_eur DESC, model_name) AS rank,
         SUM(cost_eur) OVER (ORDER BY cost_eur DESC, model_name) AS reached, SUM(cost_eur) OVER () AS total FROM j
)
SELECT model_name, rank, runs, cost_eur, failed_cost_eur, cost_eur * 100 / total AS share_pct,
       reached * 100 / total AS cum_pct, (reached - cost_eur) * 100 / total < 80 AS offender
FROM r
"""

# Late output partitions with the late upstream job that landed last before them.
LATE_LOAD_CAUSES_SQL = """
WITH late AS (
  SELECT model_name, data_date, MIN(ready_ts) AS ready_ts FROM table_loads GROUP BY model_name, data_date
  HAVING MIN(ready_ts) IS NULL OR epoch_us(MIN(ready_ts)) > epoch_us(CAST(data_date AS TIMESTAMP) + INTERVAL 25 HOUR)
), e AS (
  SELECT DISTINCT model_name, lower(trim(action)) AS action, regexp_replace(path, '/$', '') AS path FROM lineage_log
), feeds AS (
  SELECT DISTINCT r.model_name, w.model_name AS upstream FROM e r JOIN e w ON r.path = w.path
  WHERE r.action = 'read' AND w.action = 'write' AND r.model_name <> w.model_name
), held AS (
  SELECT l.model_name, l.data_date, f.upstream,
         row_number() OVER (PARTITION BY l.model_name, l.data_date ORDER BY u.ready_ts DESC NULLS FIRST, f.upstream) AS place,
         COUNT(*) OVER (PARTITION BY l.model_name, l.data_date) AS n
  FROM late l JOIN feeds f ON f.model_name = l.model_name JOIN late u ON u.model_name = f.upstream AND u.data_date = l.data_date
  WHERE l.ready_ts IS NULL OR u.ready_ts <= l.ready_ts
)
SELECT l.model_name, l.data_date, l.ready_ts, COALESCE(h.n, 0) AS late_upstreams, h.upstream AS blocking_model
FROM late l LEFT JOIN held h ON h.place = 1 AND h.model_name = l.model_name AND h.data_date = l.data_date
"""
