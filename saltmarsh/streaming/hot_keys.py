"""Per hour of event time, the most frequent customer id, as purchases stream in.

Each micro-batch is reduced to counts per ``(hour, customer_id)`` and stored
under its own ``window_day``/``batch_id`` folders (overwritten if the batch is
replayed, so each batch counts once). The hourly summary of every day the
batch touched is then recomputed from those days' stored counts and replaces
only those days' folders.
Late rows simply add counts to old hours, so the result covers all input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltmarsh.functions.numbers import percent_of
from saltmarsh.functions.time import utc_date
from saltmarsh.sources.lake import try_scan_parquet
from saltmarsh.streaming.common import start

HOT_KEY_WINDOW_SCHEMA = (
    "window_start timestamp, window_end timestamp, rows long, top_customer_id long, top_rows long, top_pct double"
)
HOT_KEY_WINDOW_COLUMNS = [column.split()[0] for column in HOT_KEY_WINDOW_SCHEMA.split(", ")]


def hourly_key_counts(rows: DataFrame, key: str = "customer_id", ts: str = "event_ts") -> DataFrame:
    """Rows per ``(window_start, key)`` over tumbling UTC hours; NULL keys kept."""
    hour = F.window(F.col(ts), "1 hour").start
    return (
        rows.where(F.col(ts).isNotNull())
        .groupBy(hour.alias("window_start"), F.col(key).alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def summarize_windows(counts: DataFrame) -> DataFrame:
    """Per hour: all rows, the non-NULL id with most rows (ties to the smallest id),
    its rows and unrounded share."""
    per_key = counts.groupBy("window_start", "customer_id").agg(F.sum("rows").alias("rows"))
    known = F.col("customer_id").isNotNull()
    rank = F.when(known, F.struct(F.col("rows"), (-F.col("customer_id")).alias("neg_id")))
    return (
        per_key.groupBy("window_start")
        .agg(
            F.sum("rows").alias("rows"),
            F.max_by("customer_id", rank).alias("top_customer_id"),
            F.max(F.when(known, F.col("rows"))).alias("top_rows"),
        )
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            F.col("rows").cast("long").alias("rows"),
            "top_customer_id",
            F.col("top_rows").cast("long").alias("top_rows"),
            percent_of("top_rows", "rows").alias("top_pct"),
        )
    )


def publish_hot_key_windows(
    stream: DataFrame, counts_path: str, summary_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the hourly hot-key summary at ``summary_path`` (one folder per UTC day).

    Stored counts are partitioned by ``window_day`` and then ``batch_id``, so
    each batch reads back only the days it touched (a calendar-bounded list)
    and a replayed batch overwrites exactly its own folders.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deltas = (
            hourly_key_counts(batch)
            .withColumn("window_day", utc_date("window_start"))
            .withColumn("batch_id", F.lit(batch_id))
            .persist()
        )
        try:
            (
                deltas.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("window_day", "batch_id")
                .parquet(counts_path)
            )
            days = [r["window_day"] for r in deltas.select("window_day").distinct().collect()]
        finally:
            deltas.unpersist()
        if not days:
            return
        touched = [f"{counts_path}/window_day={day}" for day in days]
        stored = spark.read.option("basePath", counts_path).parquet(*touched)
        summary = summarize_windows(stored).withColumn("window_day", utc_date("window_start"))
        (
            summary.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("window_day")
            .parquet(summary_path)
        )

    writer = stream.select("customer_id", "event_ts").writeStream.foreachBatch(process)
    return start(writer, checkpoint, available_now)


def read_hot_key_windows(spark, summary_path: str) -> DataFrame:
    """The published hourly summary, one row per hour with data; empty when nothing was published."""
    found = try_scan_parquet(spark, summary_path)
    if found is None:
        return spark.createDataFrame([], HOT_KEY_WINDOW_SCHEMA)
    return found.select(*HOT_KEY_WINDOW_COLUMNS)


# The hourly hot-key summary over the whole purchases table, in SQL.
HOT_KEY_WINDOWS_SQL = """
WITH c AS (
  SELECT date_trunc('hour', timezone('UTC', event_ts)) AS window_start, customer_id, COUNT(*) AS n
  FROM purchases WHERE event_ts IS NOT NULL GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, SUM(n) AS rows,
       arg_max(customer_id, (n, -customer_id)) FILTER (WHERE customer_id IS NOT NULL) AS top_customer_id,
       MAX(n) FILTER (WHERE customer_id IS NOT NULL) AS top_rows,
       MAX(n) FILTER (WHERE customer_id IS NOT NULL) * 100.0 / SUM(n) AS top_pct
FROM c GROUP BY window_start
"""
