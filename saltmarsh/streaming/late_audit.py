"""Streaming daily sales with an event-time watermark, auditing rows that come too late.

A UTC day is closed once the watermark (the latest event time of all earlier
batches, minus ``delay``) has passed its end. Rows of closed days are dropped,
so published totals of closed days never change. Every batch leaves one audit
row that counts the purchases it read and those it dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltmarsh.functions.time import MICROS_PER_DAY
from saltmarsh.operators import sales
from saltmarsh.sources.lake import try_scan_parquet
from saltmarsh.streaming.common import start


def publish_watermarked_sales(
    stream: DataFrame,
    customers: DataFrame,
    out_path: str,
    audit_path: str,
    checkpoint: str,
    delay: dt.timedelta = dt.timedelta(days=1),
    available_now: bool = True,
) -> StreamingQuery:
    """Write each batch's daily sales and audit row under its own batch folder.

    A batch that is replayed after a failure rewrites its folders and sees the
    same watermark again. Rows without an event time count as read only.
    """
    margin = delay // dt.timedelta(microseconds=1)

    def process(batch: DataFrame, batch_id: int) -> None:
        before = try_scan_parquet(batch.sparkSession, f"{audit_path}/batch_id={batch_id - 1}") if batch_id else None
        latest = before.first()["latest"] if before is not None else None
        at = F.unix_micros("event_ts")
        day_end = at - F.pmod(at, F.lit(MICROS_PER_DAY)) + MICROS_PER_DAY
        watermark = F.lit(None if latest is None else latest - margin).cast("long")
        late = F.coalesce(day_end <= watermark, F.lit(False))
        rows = batch.persist()
        try:
            on_time = rows.where(~late & F.col("event_ts").isNotNull())
            sales.daily_sales(on_time, customers).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
            audit = rows.agg(
                F.timestamp_micros(watermark).alias("watermark"),
                F.count(F.lit(1)).alias("input_rows"),
                F.count_if(late).alias("rows_dropped"),
                F.greatest(F.max(at), F.lit(latest).cast("long")).alias("latest"),
            )
            audit.write.mode("overwrite").parquet(f"{audit_path}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    return start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


def read_late_row_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """Per batch: ``batch_id``, ``watermark``, ``input_rows`` and ``rows_dropped``; empty before the first batch."""
    found = try_scan_parquet(spark, audit_path)
    if found is None:
        return spark.createDataFrame([], "batch_id long, watermark timestamp, input_rows long, rows_dropped long")
    return found.select(F.col("batch_id").cast("long").alias("batch_id"), "watermark", "input_rows", "rows_dropped")


def read_watermarked_sales(spark: SparkSession, out_path: str) -> DataFrame:
    """Daily sales of all batches so far, without the dropped rows."""
    return (
        spark.read.parquet(out_path)
        .groupBy("event_date", "segment", "bucket")
        .agg(F.sum("tx_count").alias("tx_count"), F.sum("revenue").alias("revenue"))
    )
