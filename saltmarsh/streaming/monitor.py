"""Running per-job run counts and success rate over the run log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltmarsh.functions.numbers import safe_ratio
from saltmarsh.operators.runs import succeeded
from saltmarsh.streaming.common import overwrite_each_batch, start


def running_success_rate(stream: DataFrame) -> DataFrame:
    """Streaming ``runs``, ``successes`` and ``success_rate`` per job name."""
    return (
        stream.groupBy("model_name")
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if(succeeded()).alias("successes"))
        .withColumn("success_rate", safe_ratio("successes", "runs"))
    )


def publish_run_monitor(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``running_success_rate`` and publish the full table after each batch."""
    writer = running_success_rate(stream).writeStream.outputMode("complete").foreachBatch(
        overwrite_each_batch(out_path)
    )
    return start(writer, checkpoint, available_now)
