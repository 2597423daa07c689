"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything present, then stop.

    Raises the query's own error if it failed.
    """
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def start(writer, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` with a checkpoint and a trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def overwrite_each_batch(path: str):
    """``foreachBatch`` function publishing each batch's full result table at ``path``.

    Used with complete-mode aggregations: every batch carries the whole
    current result, and replaying a batch rewrites the same table.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return publish


def static_side(dim: DataFrame, key: str, max_broadcast_bytes: int) -> DataFrame:
    """Prepare a static table for joining to every micro-batch of a stream.

    Within the proven size bound it is broadcast. Above it, it is persisted
    hash-partitioned by ``key`` into ``spark.sql.shuffle.partitions`` parts,
    the layout a shuffle join of each micro-batch needs, so each batch
    shuffles only its own rows and never the table again.
    """
    from pyspark import StorageLevel
    from pyspark.sql import functions as F

    from saltmarsh.operators.joins import broadcast_size_bound

    if broadcast_size_bound(dim) <= max_broadcast_bytes:
        return F.broadcast(dim)
    parts = int(dim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dim.repartition(parts, key).persist(StorageLevel.MEMORY_AND_DISK)
