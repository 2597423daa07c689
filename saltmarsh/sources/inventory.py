"""File inventories: which files a dataset holds and how large they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_file_inventory(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """List files under ``path`` (recursively) matching ``glob``: ``path``, ``length``,
    ``modification_time``.

    Uses the ``binaryFile`` source and selects only metadata columns, so file
    contents are never read. The listing itself is parallelised by Spark for
    large folder trees. Zero-byte files are not listed by this source.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )
