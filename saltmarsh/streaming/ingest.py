"""Continuous, exactly-once ingest of arriving purchase files into day folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saltmarsh.sources import schemas
from saltmarsh.streaming.common import start


def ingest_purchases(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append streamed purchase rows to a ``day=``-partitioned Parquet dataset.

    The file sink records each committed batch in its metadata log, and the
    checkpoint records which source files each batch consumed; together a
    restart at any point neither loses nor doubles a row. Readers of
    ``out_path`` see only committed batches.
    """
    writer = (
        stream.select(*schemas.PURCHASES.fieldNames())
        .writeStream.format("parquet")
        .option("path", out_path)
        .partitionBy("day")
        .outputMode("append")
    )
    return start(writer, checkpoint, available_now)


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """The ingested dataset as committed by the file sink, in column order."""
    return spark.read.schema(schemas.PURCHASES).parquet(out_path).select(*schemas.PURCHASES.fieldNames())
