"""Run-log analytics: runtimes, percentiles, variants, costs and failures.

A run log has one row per job run: ``model_name``, ``run_id``, ``start_ts``,
``end_ts`` (ISO text), ``duration_seconds``, ``status`` (``SUCCESS...`` or
``FAIL:<class>``) and ``cost_eur``. A run succeeded when its status starts with
``SUCCESS`` (case-sensitive, so ``SUCCESS_RETRY`` counts and ``success`` does
not). Every logged row counts, repeats included, unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltmarsh.functions.numbers import DEFAULT_EUR_PER_HOUR, run_cost, safe_ratio
from saltmarsh.functions.text import model_family, model_type
from saltmarsh.functions.time import parse_utc_text, utc_date
from saltmarsh.operators.quantiles import DEFAULT_MAX_GROUP_VALUES, exact_percentiles

SUCCESS_PREFIX = "SUCCESS"
FAIL_PREFIX = "FAIL:"


def succeeded(status: Column | str = "status") -> Column:
    """True when the status starts with 'SUCCESS' (case-sensitive); NULL is not a success."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.startswith(SUCCESS_PREFIX), F.lit(False))


def successful_runs(runs: DataFrame) -> DataFrame:
    """Rows whose status marks success, unchanged, repeats kept."""
    return runs.where(succeeded())


def _duration_stats(
    df: DataFrame, keys: list[str], value: str, with_mean: bool, max_group_values: int = DEFAULT_MAX_GROUP_VALUES
) -> DataFrame:
    aggs = [F.count(F.col(value)).alias("runs")]
    if with_mean:
        aggs.append(F.avg(F.col(value)).alias("avg_s"))
    counts = df.groupBy(*keys).agg(*aggs)
    pcts = exact_percentiles(df, keys, value, {"p50_s": 0.5, "p95_s": 0.95}, max_group_values)
    return counts.join(pcts, keys, "left").select(*keys, "runs", *(["avg_s"] if with_mean else []), "p50_s", "p95_s")


def runtime_summary(runs: DataFrame, max_group_values: int = DEFAULT_MAX_GROUP_VALUES) -> DataFrame:
    """Per job over successful runs: ``runs`` (non-NULL durations), ``avg_s``, and
    ``p50_s``/``p95_s`` interpolated linearly at position ``q * (runs - 1)``.

    Percentiles are exact; a job with more than ``max_group_values`` runs is
    handled by distributed rank selection (see ``operators.quantiles``).
    """
    return _duration_stats(successful_runs(runs), ["model_name"], "duration_seconds", True, max_group_values)


def runtime_summary_approx(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``runtime_summary`` with bounded-memory quantiles for very large logs.

    ``runs`` and ``avg_s`` are exact; ``p50_s`` and ``p95_s`` are values of the
    job's durations whose rank is within ``runs / accuracy`` of the exact one.
    """
    ok = successful_runs(runs)
    return ok.groupBy("model_name").agg(
        F.count(F.col("duration_seconds")).alias("runs"),
        F.avg("duration_seconds").alias("avg_s"),
        F.percentile_approx("duration_seconds", [0.5, 0.95], accuracy).alias("__p"),
    ).select("model_name", "runs", "avg_s", F.col("__p")[0].alias("p50_s"), F.col("__p")[1].alias("p95_s"))


def with_variant(df: DataFrame, name: str = "model_name") -> DataFrame:
    """Add ``family`` and ``type`` derived from the job name."""
    return df.withColumn("family", model_family(name)).withColumn("type", model_type(name))


def model_variants(runs: DataFrame) -> DataFrame:
    """One row per distinct job name with its ``family`` and ``type``."""
    return with_variant(runs.select("model_name").distinct())


def runtime_report(runs: DataFrame) -> DataFrame:
    """``runtime_summary`` classified by ``family`` and ``type``."""
    return with_variant(runtime_summary(runs))


def before_after(summary: DataFrame) -> DataFrame:
    """One row per family: p95 of its baseline and optimized variants side by side.

    When several job names share a family and type, the first by name wins; a
    missing variant is NULL. Columns: ``model`` (the family), ``baseline``,
    ``optimized``.
    """
    classified = with_variant(summary.select("model_name", "p95_s"))
    return (
        classified.groupBy(F.col("family").alias("model"))
        .pivot("type", ["baseline", "optimized"])
        .agg(F.min_by("p95_s", "model_name"))
        .select("model", "baseline", "optimized")
    )


def improvement_pct(pivot: DataFrame, base: str = "baseline", new: str = "optimized") -> DataFrame:
    """Add ``signed_pct = (1 - new / base) * 100`` and ``improvement_pct = max(0, signed)``,
    both NULL unless both values exist and ``base > 0``."""
    valid = F.col(base).isNotNull() & F.col(new).isNotNull() & (F.col(base) > 0)
    signed = F.when(valid, (F.lit(1.0) - F.col(new) / F.col(base)) * F.lit(100.0))
    return pivot.withColumn("signed_pct", signed).select(
        *pivot.columns, F.when(valid, F.greatest(F.lit(0.0), F.col("signed_pct"))).alias("improvement_pct"), "signed_pct"
    )


def run_costs(runs: DataFrame, eur_per_hour: float = DEFAULT_EUR_PER_HOUR) -> DataFrame:
    """Each run's estimated cost beside the cost it logged."""
    return runs.select(
        "model_name",
        "run_id",
        "duration_seconds",
        F.col("cost_eur").alias("logged_cost_eur"),
        run_cost("duration_seconds", eur_per_hour).alias("est_cost_eur"),
    )


def cost_summary(runs: DataFrame, eur_per_hour: float = DEFAULT_EUR_PER_HOUR) -> DataFrame:
    """Per job: ``runs`` (all rows) and the mean estimated cost per run."""
    return runs.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(run_cost("duration_seconds", eur_per_hour)).alias("avg_cost_eur")
    )


def family_cost_comparison(runs: DataFrame, eur_per_hour: float = DEFAULT_EUR_PER_HOUR) -> DataFrame:
    """Per family: mean estimated cost of all baseline and all optimized rows, and
    ``saving_pct = (1 - optimized / baseline) * 100`` when both exist and baseline > 0."""
    costed = with_variant(runs.select("model_name", run_cost("duration_seconds", eur_per_hour).alias("cost")))
    pivot = (
        costed.groupBy("family")
        .pivot("type", ["baseline", "optimized"])
        .agg(F.avg("cost"))
        .select("family", F.col("baseline").alias("baseline_cost"), F.col("optimized").alias("optimized_cost"))
    )
    valid = F.col("baseline_cost").isNotNull() & F.col("optimized_cost").isNotNull() & (F.col("baseline_cost") > 0)
    saving = F.when(valid, (F.lit(1.0) - F.col("optimized_cost") / F.col("baseline_cost")) * F.lit(100.0))
    return pivot.withColumn("saving_pct", saving)


def runtime_by_day(runs: DataFrame, max_group_values: int = DEFAULT_MAX_GROUP_VALUES) -> DataFrame:
    """Per job and UTC start date, over successful runs with a readable ``start_ts``:
    ``runs``, ``p50_s`` and ``p95_s`` (linear interpolation)."""
    ok = successful_runs(runs).withColumn("__start", parse_utc_text("start_ts")).where(F.col("__start").isNotNull())
    dated = ok.withColumn("run_date", utc_date("__start"))
    return _duration_stats(dated, ["model_name", "run_date"], "duration_seconds", False, max_group_values)


def failure_causes(runs: DataFrame) -> DataFrame:
    """Failed runs (status starting 'FAIL:') per job and exception class."""
    failed = runs.where(F.col("status").startswith(FAIL_PREFIX))
    return failed.groupBy("model_name", F.substring(F.col("status"), len(FAIL_PREFIX) + 1, 1 << 30).alias("error_class")).agg(
        F.count(F.lit(1)).alias("failures")
    )


def success_rate(runs: DataFrame) -> DataFrame:
    """Per job: all runs, successful runs and their share."""
    return runs.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(succeeded()).alias("successes")
    ).withColumn("success_rate", safe_ratio("successes", "runs"))


def typed_runs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a text run log into typed rows and quarantined rows.

    Typed rows have ``start_ts``/``end_ts`` parsed as UTC instants; a row where
    either fails to parse goes to the quarantine with its raw text and a
    ``reason``. Other columns are unchanged, and columns beyond the log's
    own (such as a row digest) are carried along on both sides.
    """
    parsed = raw.withColumn("__start", parse_utc_text("start_ts")).withColumn("__end", parse_utc_text("end_ts"))
    ok = F.col("__start").isNotNull() & F.col("__end").isNotNull()
    log_cols = ["model_name", "run_id", "start_ts", "end_ts", "duration_seconds", "status", "cost_eur"]
    extra = [c for c in raw.columns if c not in log_cols]
    typed = parsed.where(ok).select(
        "model_name",
        "run_id",
        F.col("__start").alias("start_ts"),
        F.col("__end").alias("end_ts"),
        "duration_seconds",
        "status",
        "cost_eur",
        *extra,
    )
    quarantine = parsed.where(~ok).select(
        *raw.columns,
        F.when(F.col("__start").isNull(), F.lit("start_ts")).otherwise(F.lit("end_ts")).alias("reason"),
    )
    return typed, quarantine


# Run-log analytics in SQL over ``job_runs``.
SUCCESSFUL_RUNS_SQL = "SELECT * FROM job_runs WHERE starts_with(status, 'SUCCESS')"

RUNTIME_SUMMARY_SQL = """
SELECT model_name, COUNT(duration_seconds) AS runs, AVG(duration_seconds) AS avg_s,
       quantile_cont(duration_seconds, 0.5) AS p50_s, quantile_cont(duration_seconds, 0.95) AS p95_s
FROM job_runs WHERE starts_with(status, 'SUCCESS') GROUP BY model_name
"""

MODEL_VARIANTS_SQL = """
SELECT model_name, replace(replace(model_name, '_optimized', ''), '_baseline', '') AS family,
       CASE WHEN ends_with(model_name, '_optimized') THEN 'optimized' ELSE 'baseline' END AS type
FROM (SELECT DISTINCT model_name FROM job_runs) m
"""

RUNTIME_REPORT_SQL = f"""
SELECT s.*, replace(replace(model_name, '_optimized', ''), '_baseline', '') AS family,
       CASE WHEN ends_with(model_name, '_optimized') THEN 'optimized' ELSE 'baseline' END AS type
FROM ({RUNTIME_SUMMARY_SQL}) s
"""

BEFORE_AFTER_SQL = f"""
SELECT family AS model,
       arg_min(p95_s, model_name) FILTER (WHERE type = 'baseline') AS baseline,
       arg_min(p95_s, model_name) FILTER (WHERE type = 'optimized') AS optimized
FROM ({RUNTIME_REPORT_SQL}) r GROUP BY family
"""

IMPROVEMENT_PCT_SQL = f"""
SELECT model, baseline, optimized,
       CASE WHEN baseline > 0 AND optimized IS NOT NULL THEN GREATEST(0, (1 - optimized / baseline) * 100) END
           AS improvement_pct,
       CASE WHEN baseline > 0 AND optimized IS NOT NULL THEN (1 - optimized / baseline) * 100 END AS signed_pct
FROM ({BEFORE_AFTER_SQL}) b
"""

RUN_COSTS_SQL = """
SELECT model_name, run_id, duration_seconds, cost_eur AS logged_cost_eur,
       duration_seconds / 3600.0 * 2.5 AS est_cost_eur
FROM job_runs
"""

COST_SUMMARY_SQL = """
SELECT model_name, COUNT(*) AS runs, AVG(duration_seconds / 3600.0 * 2.5) AS avg_cost_eur
FROM job_runs GROUP BY model_name
"""

FAMILY_COST_COMPARISON_SQL = """
WITH c AS (
  SELECT replace(replace(model_name, '_optimized', ''), '_baseline', '') AS family,
         CASE WHEN ends_with(model_name, '_optimized') THEN 'optimized' ELSE 'baseline' END AS type,
         duration_seconds / 3600.0 * 2.5 AS cost
  FROM job_runs
), p AS (
  SELECT family, AVG(cost) FILTER (WHERE type = 'baseline') AS baseline_cost,
         AVG(cost) FILTER (WHERE type = 'optimized') AS optimized_cost
  FROM c GROUP BY family
)
SELECT family, baseline_cost, optimized_cost,
       CASE WHEN baseline_cost > 0 AND optimized_cost IS NOT NULL
            THEN (1 - optimized_cost / baseline_cost) * 100 END AS saving_pct
FROM p
"""

FAILURE_CAUSES_SQL = """
SELECT model_name, substr(status, 6) AS error_class, COUNT(*) AS failures
FROM job_runs WHERE starts_with(status, 'FAIL:') GROUP BY 1, 2
"""

SUCCESS_RATE_SQL = """
SELECT model_name, COUNT(*) AS runs, COUNT(*) FILTER (WHERE starts_with(status, 'SUCCESS')) AS successes,
       COUNT(*) FILTER (WHERE starts_with(status, 'SUCCESS')) * 1.0 / COUNT(*) AS success_rate
FROM job_runs GROUP BY model_name
"""

# Timestamp text of the run log read as UTC: ISO with '+00:00', or space-separated with no offset.
PARSED_RUNS_SQL = """
SELECT *,
  COALESCE(try_strptime(start_ts, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(start_ts, '%Y-%m-%dT%H:%M:%S%z'),
           try_strptime(start_ts || '+00:00', '%Y-%m-%d %H:%M:%S.%f%z'),
           try_strptime(start_ts || '+00:00', '%Y-%m-%d %H:%M:%S%z')) AS start_parsed,
  COALESCE(try_strptime(end_ts, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(end_ts, '%Y-%m-%dT%H:%M:%S%z'),
           try_strptime(end_ts || '+00:00', '%Y-%m-%d %H:%M:%S.%f%z'),
           try_strptime(end_ts || '+00:00', '%Y-%m-%d %H:%M:%S%z')) AS end_parsed
FROM job_runs
"""

RUNTIME_BY_DAY_SQL = f"""
SELECT model_name, CAST(timezone('UTC', start_parsed) AS DATE) AS run_date, COUNT(duration_seconds) AS runs,
       quantile_cont(duration_seconds, 0.5) AS p50_s, quantile_cont(duration_seconds, 0.95) AS p95_s
FROM ({PARSED_RUNS_SQL}) r
WHERE starts_with(status, 'SUCCESS') AND start_parsed IS NOT NULL
GROUP BY 1, 2
"""

INGEST_RUN_LOG_SQL = f"""
SELECT model_name, run_id, start_parsed AS start_ts, end_parsed AS end_ts, duration_seconds, status, cost_eur
FROM (SELECT DISTINCT * FROM ({PARSED_RUNS_SQL}) r) d
WHERE start_parsed IS NOT NULL AND end_parsed IS NOT NULL
"""


def run_records(
    df: DataFrame,
    start: str = "start_epoch",
    end: str = "end_epoch",
    error: str = "error_class",
    eur_per_hour: float | None = DEFAULT_EUR_PER_HOUR,
) -> DataFrame:
    """Turn ``(model_name, start, end, error)`` rows of epoch seconds into run-log rows.

    Each row gets a random ``run_id``, UTC ISO start and end text, the
    duration, ``SUCCESS`` when ``error`` is NULL or ``FAIL:<error>`` otherwise,
    and the cost at ``eur_per_hour`` (NULL when no rate is given).
    """
    from saltmarsh.functions.time import iso_utc_text

    s = F.timestamp_micros((F.col(start) * F.lit(1_000_000)).cast("long"))
    e = F.timestamp_micros((F.col(end) * F.lit(1_000_000)).cast("long"))
    duration = (F.col(end) - F.col(start)).cast("double")
    status = F.when(F.col(error).isNull(), F.lit(SUCCESS_PREFIX)).otherwise(F.concat(F.lit(FAIL_PREFIX), F.col(error)))
    cost = run_cost(duration, eur_per_hour) if eur_per_hour is not None else F.lit(None).cast("double")
    return df.select(
        "model_name",
        F.expr("uuid()").alias("run_id"),
        iso_utc_text(s).alias("start_ts"),
        iso_utc_text(e).alias("end_ts"),
        duration.alias("duration_seconds"),
        status.alias("status"),
        cost.alias("cost_eur"),
    )


def daily_cost_trend(runs: DataFrame, eur_per_hour: float = DEFAULT_EUR_PER_HOUR) -> DataFrame:
    """Estimated spend per job family, variant and UTC start date.

    Every logged row counts, whatever its status; rows whose ``start_ts``
    cannot be read are left out. Columns: ``family``, ``type``, ``run_date``,
    ``runs``, ``total_cost_eur`` and ``avg_cost_eur``.
    """
    dated = with_variant(runs).withColumn("__start", parse_utc_text("start_ts")).where(F.col("__start").isNotNull())
    cost = run_cost("duration_seconds", eur_per_hour)
    return dated.groupBy("family", "type", utc_date("__start").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum(cost).alias("total_cost_eur"), F.avg(cost).alias("avg_cost_eur")
    )


DAILY_COST_TREND_SQL = f"""
SELECT replace(replace(model_name, '_optimized', ''), '_baseline', '') AS family,
       CASE WHEN ends_with(model_name, '_optimized') THEN 'optimized' ELSE 'baseline' END AS type,
       CAST(timezone('UTC', start_parsed) AS DATE) AS run_date, COUNT(*) AS runs,
       SUM(duration_seconds / 3600.0 * 2.5) AS total_cost_eur, AVG(duration_seconds / 3600.0 * 2.5) AS avg_cost_eur
FROM ({PARSED_RUNS_SQL}) r WHERE start_parsed IS NOT NULL GROUP BY 1, 2, 3
"""


def slow_runs(runs: DataFrame, factor: float = 5.0, max_group_values: int = DEFAULT_MAX_GROUP_VALUES) -> DataFrame:
    """Successful runs at least ``factor`` times slower than their job's median.

    The median is the exact interpolated median of the job's successful
    durations (as in ``runtime_summary``); it is one row per job, joined back
    to the runs. Columns: ``model_name``, ``run_id``, ``end_ts``,
    ``duration_seconds``, ``median_s``, ``slowdown``.
    """
    ok = successful_runs(runs).where(F.col("duration_seconds").isNotNull())
    medians = exact_percentiles(ok, ["model_name"], "duration_seconds", {"median_s": 0.5}, max_group_values)
    return (
        ok.join(medians, "model_name")
        .where((F.col("median_s") > 0) & (F.col("duration_seconds") >= F.lit(float(factor)) * F.col("median_s")))
        .select(
            "model_name",
            "run_id",
            "end_ts",
            "duration_seconds",
            "median_s",
            (F.col("duration_seconds") / F.col("median_s")).alias("slowdown"),
        )
    )


def cost_rate_audit(runs: DataFrame, eur_per_hour: float = DEFAULT_EUR_PER_HOUR, tolerance: float = 0.005) -> DataFrame:
    """Per job: logged costs that do not match the standard hourly rate.

    A run's implied rate is ``cost_eur / duration_seconds * 3600``; it matches
    when within ``tolerance`` EUR per hour of ``eur_per_hour``. Rows without a
    logged cost or with a zero duration are not costed. Columns:
    ``model_name``, ``costed_runs``, ``off_rate_runs``, ``off_rate_share``,
    ``max_rate``.
    """
    implied = F.try_divide(F.col("cost_eur") * F.lit(3600.0), F.col("duration_seconds"))
    costed = runs.select("model_name", implied.alias("rate")).where(F.col("rate").isNotNull())
    off = F.abs(F.col("rate") - F.lit(float(eur_per_hour))) > F.lit(float(tolerance))
    return (
        costed.groupBy("model_name")
        .agg(F.count(F.lit(1)).alias("costed_runs"), F.count_if(off).alias("off_rate_runs"), F.max("rate").alias("max_rate"))
        .select(
            "model_name",
            "costed_runs",
            "off_rate_runs",
            safe_ratio("off_rate_runs", "costed_runs").alias("off_rate_share"),
            "max_rate",
        )
    )


SLOW_RUNS_SQL = """
WITH ok AS (SELECT * FROM job_runs WHERE starts_with(status, 'SUCCESS') AND duration_seconds IS NOT NULL),
m AS (SELECT model_name, quantile_cont(duration_seconds, 0.5) AS median_s FROM ok GROUP BY model_name)
SELECT ok.model_name, run_id, end_ts, duration_seconds, median_s, duration_seconds / median_s AS slowdown
FROM ok JOIN m USING (model_name)
WHERE median_s > 0 AND duration_seconds >= 5.0 * median_s
"""

COST_RATE_AUDIT_SQL = """
WITH c AS (
  SELECT model_name, cost_eur * 3600.0 / NULLIF(duration_seconds, 0) AS rate FROM job_runs
)
SELECT model_name, COUNT(*) AS costed_runs, COUNT(*) FILTER (WHERE abs(rate - 2.5) > 0.005) AS off_rate_runs,
       COUNT(*) FILTER (WHERE abs(rate - 2.5) > 0.005) * 1.0 / COUNT(*) AS off_rate_share, MAX(rate) AS max_rate
FROM c WHERE rate IS NOT NULL GROUP BY model_name
"""
