"""Dataset layout diagnostics over a file inventory.

A file inventory is a DataFrame with one row per file and at least ``path``
and ``length``; it can come from a logged listing table or from
``sources.inventory.scan_file_inventory``. Data files are the ``*.parquet``
files under a dataset root; the day partition is the value of the first
``day=`` segment of the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltmarsh.functions.text import human_bytes, partition_value

# A partition whose mean data file is below this many bytes (8 MiB) has small files.
SMALL_FILE_BYTES = 8 * 1024 * 1024

# Size a compaction rewrite aims each output file at (128 MiB).
TARGET_FILE_BYTES = 128 * 1024 * 1024


def data_files(inventory: DataFrame, root: str, suffix: str = ".parquet", part: str = "day") -> DataFrame:
    """Files under ``root + '/'`` whose name ends with ``suffix`` (case-sensitive).

    Zero-byte data files are kept; markers, checksums and hidden files whose
    name does not end with ``suffix`` are not. Columns: ``path``, ``length``
    and the partition value (NULL when the path has no such segment).
    """
    prefix = root.rstrip("/") + "/"
    name = F.substring_index(F.col("path"), "/", -1)
    return inventory.where(F.col("path").startswith(prefix) & name.endswith(suffix)).select(
        "path", "length", partition_value(F.col("path"), part).alias(part)
    )


def files_per_partition(files: DataFrame, part: str = "day") -> DataFrame:
    """Data files per partition value, ascending; files outside a partition are skipped."""
    return (
        files.where(F.col(part).isNotNull())
        .groupBy(part)
        .agg(F.count(F.lit(1)).alias("files"))
        .orderBy(part)
    )


def file_size_summary(files: DataFrame, part: str = "day") -> DataFrame:
    """Per partition: file count, total bytes and mean bytes per file."""
    return (
        files.where(F.col(part).isNotNull())
        .groupBy(part)
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("long").alias("bytes"))
        .select(part, "files", "bytes", (F.col("bytes").cast("double") / F.col("files")).alias("avg_bytes"))
    )


def small_file_partitions(files: DataFrame, part: str = "day", min_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Partitions whose mean data file is strictly below ``min_bytes``."""
    return file_size_summary(files, part).where(F.col("avg_bytes") < F.lit(float(min_bytes)))


def small_file_report(files: DataFrame, part: str = "day", min_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """``file_size_summary`` with readable sizes and a ``small`` flag, ordered by partition."""
    return (
        file_size_summary(files, part)
        .select(
            part,
            "files",
            "bytes",
            "avg_bytes",
            human_bytes("bytes").alias("total_h"),
            human_bytes("avg_bytes").alias("avg_h"),
            (F.col("avg_bytes") < F.lit(float(min_bytes))).alias("small"),
        )
        .orderBy(part)
    )


def compaction_plan(
    files: DataFrame, part: str = "day", target_bytes: int = TARGET_FILE_BYTES, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Group each partition's small data files into rewrite batches of about ``target_bytes``.

    Files below ``small_bytes`` are candidates. A partition whose candidates
    hold B bytes gets ``ceil(B / target_bytes)`` batches, and a file's path
    decides which one it joins. One row per file: ``part``, ``batch`` (a number
    from 0), ``path``, ``length``, and the batch's ``batch_files`` and
    ``batch_bytes``.
    """
    small = files.where(F.col(part).isNotNull() & (F.col("length") < F.lit(small_bytes)))
    batches = small.groupBy(part).agg(F.greatest(F.lit(1), F.ceil(F.sum("length") / F.lit(target_bytes))).alias("__batches"))
    spread = small.join(batches, part).withColumn("batch", F.pmod(F.xxhash64("path"), F.col("__batches").cast("long")))
    sizes = spread.groupBy(part, "batch").agg(
        F.count(F.lit(1)).alias("batch_files"), F.sum("length").alias("batch_bytes")
    )
    return spread.join(sizes, [part, "batch"]).select(part, "batch", "path", "length", "batch_files", "batch_bytes")


# Data files of the raw purchases folder and their per-day summaries, in SQL.
FILE_INVENTORY_SQL = """
SELECT path, length,
       CASE WHEN regexp_matches(path, '(^|/)day=') THEN regexp_extract(path, '(^|/)day=([^/]*)', 2) END AS day
FROM file_listing
WHERE starts_with(path, 'file:/lake/raw/purchases/')
  AND ends_with(regexp_extract(path, '[^/]*$', 0), '.parquet')
"""

FILES_PER_PARTITION_SQL = f"""
SELECT day, COUNT(*) AS files FROM ({FILE_INVENTORY_SQL}) f
WHERE day IS NOT NULL GROUP BY day ORDER BY day
"""

FILE_SIZE_SUMMARY_SQL = f"""
SELECT day, COUNT(*) AS files, CAST(SUM(length) AS BIGINT) AS bytes,
       CAST(SUM(length) AS DOUBLE) / COUNT(*) AS avg_bytes
FROM ({FILE_INVENTORY_SQL}) f
WHERE day IS NOT NULL GROUP BY day
"""

SMALL_FILE_PARTITIONS_SQL = f"""
SELECT * FROM ({FILE_SIZE_SUMMARY_SQL}) s WHERE avg_bytes < 8388608
"""

# Sizes in base-1024 units with one decimal, rounded half-even, as SQL over a byte count ``n``.
_HUMAN_SQL = """CASE
  WHEN {n} < 1024 THEN printf('%.1f B', round_even({n}::DOUBLE, 1))
  WHEN {n} < 1048576 THEN printf('%.1f KB', round_even({n} / 1024.0, 1))
  WHEN {n} < 1073741824 THEN printf('%.1f MB', round_even({n} / 1048576.0, 1))
  WHEN {n} < 1099511627776 THEN printf('%.1f GB', round_even({n} / 1073741824.0, 1))
  WHEN {n} < 1125899906842624 THEN printf('%.1f TB', round_even({n} / 1099511627776.0, 1))
  ELSE printf('%.1f PB', round_even({n} / 1125899906842624.0, 1)) END"""

SMALL_FILE_REPORT_SQL = f"""
SELECT day, files, bytes, avg_bytes, {_HUMAN_SQL.format(n="bytes")} AS total_h,
       {_HUMAN_SQL.format(n="avg_bytes")} AS avg_h, avg_bytes < 8388608 AS small
FROM ({FILE_SIZE_SUMMARY_SQL}) s ORDER BY day
"""
