"""How many job runs are active at once, by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltmarsh.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, parse_utc_text
from saltmarsh.operators.running import with_running_total

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def run_overlap(runs: DataFrame) -> DataFrame:
    """One row per UTC hour in which any run is active, to spread schedules.

    ``run_seconds`` adds up the active time of all runs within the hour,
    ``busy_seconds`` is the time during which at least one is active, and
    ``peak_runs`` the most that are active at one moment. A run is active from
    its start up to, but not including, its end. Runs of any status count,
    exact repeats once; runs with unreadable times, or that do not end after
    they start, are ignored.

    Starts and ends at one instant are added up before they are ordered, and
    each task orders one minute of one hour.
    """
    parsed = runs.dropDuplicates().select(
        F.unix_micros(parse_utc_text("start_ts")).alias("start"), F.unix_micros(parse_utc_text("end_ts")).alias("end")
    )
    hour_of = lambda micros: F.floor(micros / MICROS_PER_HOUR)
    hours = F.sequence(hour_of(F.col("start")), hour_of(F.col("end") - 1))
    pieces = parsed.where("end > start").select("start", "end", F.explode(hours).alias("hour"))
    opens = F.col("hour") * MICROS_PER_HOUR
    begin, stop = F.greatest("start", opens) - opens, F.least("end", opens + MICROS_PER_HOUR) - opens
    turn = lambda at, change: F.struct(at.alias("at"), F.lit(change).cast("long").alias("change"))
    turns = pieces.select("hour", F.inline(F.array(turn(begin, 1), turn(stop, -1))))
    turns = turns.groupBy("hour", "at").agg(F.sum("change").alias("change"))
    turns = turns.withColumn("minute", F.floor(F.col("at") / MICROS_PER_MINUTE))
    active = with_running_total(turns, ["hour"], "minute", ["at"], F.col("change"), "active")
    # A busy stretch begins where nothing was active before, and ends where nothing is left.
    edge = F.when(F.col("active") == 0, F.col("at")).when(F.col("active") == F.col("change"), -F.col("at")).otherwise(0)
    seconds = lambda micros: micros / float(MICROS_PER_SECOND)
    return active.groupBy("hour").agg(
        seconds(F.sum(-F.col("at") * F.col("change"))).alias("run_seconds"),
        seconds(F.sum(edge)).alias("busy_seconds"),
        F.max("active").alias("peak_runs"),
    ).select(F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"), "run_seconds", "busy_seconds", "peak_runs")


# Active, busy and peak figures per hour, from the moments at which the number of active runs can change.
RUN_OVERLAP_SQL = """
WITH parsed AS (
  SELECT epoch_us(COALESCE(try_strptime(start_ts, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(start_ts, '%Y-%m-%dT%H:%M:%S%z'),
                           try_strptime(start_ts || '+00:00', '%Y-%m-%d %H:%M:%S.%f%z'))) AS s,
         epoch_us(COALESCE(try_strptime(end_ts, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(end_ts, '%Y-%m-%dT%H:%M:%S%z'),
                           try_strptime(end_ts || '+00:00', '%Y-%m-%d %H:%M:%S.%f%z'))) AS e
  FROM (SELECT DISTINCT * FROM job_runs) d
), hours AS (
  SELECT s, e, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM parsed WHERE e > s
), pieces AS (
  SELECT h, greatest(s, h * 3600000000) AS a, least(e, (h + 1) * 3600000000) AS b FROM hours
), moments AS (
  SELECT h, t, lead(t) OVER (PARTITION BY h ORDER BY t) AS until
  FROM (SELECT h, a AS t FROM pieces UNION SELECT h, b FROM pieces) m
), counted AS (
  SELECT m.h, m.t, m.until, COUNT(*) AS n FROM moments m JOIN pieces p ON p.h = m.h AND p.a <= m.t AND m.t < p.b
  GROUP BY m.h, m.t, m.until
)
SELECT make_timestamptz(h * 3600000000) AS hour_start, SUM(n * (until - t)) / 1e6 AS run_seconds,
       SUM(until - t) / 1e6 AS busy_seconds, MAX(n) AS peak_runs
FROM counted GROUP BY h
"""
