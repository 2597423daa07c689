"""Daily sales kept up to date as purchase files arrive, late rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltmarsh.functions.amounts import bucket_amount
from saltmarsh.functions.time import utc_date
from saltmarsh.operators import joins
from saltmarsh.operators.sales import SALES_COLUMNS
from saltmarsh.streaming.common import overwrite_each_batch, start, static_side


def running_daily_sales(
    stream: DataFrame,
    customers: DataFrame,
    max_broadcast_bytes: int = joins.DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Streaming daily sales per ``(event_date, segment, bucket)``, with no watermark.

    Each purchase is joined to the static customer table (left outer, so an
    unknown customer gives a NULL segment). The dimension is broadcast when
    its size bound fits, else kept hash-partitioned by customer so micro-batches
    shuffle only their own rows (``static_side``). The state is one row per
    output group, so it stays small however long the stream runs.
    """
    dim = static_side(customers.select("customer_id", "segment"), "customer_id", max_broadcast_bytes)
    rows = stream.select(
        "customer_id",
        utc_date("event_ts").alias("event_date"),
        bucket_amount("amount").alias("bucket"),
        "amount",
    ).join(dim, "customer_id", "left")
    return (
        rows.groupBy("event_date", "segment", "bucket")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("revenue"))
        .select(*SALES_COLUMNS)
    )


def publish_daily_sales(
    stream: DataFrame, customers: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run ``running_daily_sales`` and publish the whole result table after each batch."""
    writer = (
        running_daily_sales(stream, customers)
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_each_batch(out_path))
    )
    return start(writer, checkpoint, available_now)
