"""Reading the lake's tables.

A lake root holds one dataset per table, either as ``<root>/<name>.parquet``
(a file or folder) or as ``<root>/<name>`` (for example a ``day=``-partitioned
folder). Reads always use the declared schema from ``schemas`` so that types
never depend on inference, and partition columns such as ``day`` are parsed
from folder names with that same type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from saltmarsh.sources import schemas


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet dataset (file or ``key=value`` folder tree)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def try_scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """``scan_parquet`` of a dataset that may not exist yet; None when it does not."""
    try:
        return scan_parquet(spark, path, schema)
    except AnalysisException:
        return None


def scan_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read every partition folder under ``path``; partition values become columns."""
    return scan_parquet(spark, path, schema)


def scan_pruned(
    spark: SparkSession,
    path: str,
    column: str,
    lo,
    hi,
    schema: StructType | None = None,
) -> DataFrame:
    """Read only rows whose ``column`` lies in ``[lo, hi]``.

    When ``column`` is a partition column the predicate is planned as a
    partition filter, so folders outside the range are never listed into
    scan tasks; otherwise it is pushed into the Parquet reader.
    """
    df = scan_parquet(spark, path, schema)
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def scan_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV run log with its declared text schema (no inference)."""
    return (
        spark.read.schema(schemas.RUN_LOG_TEXT)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of table ``name`` under a lake root: ``<name>.parquet``, else ``<name>``."""
    schema = schemas.BY_NAME.get(name)
    root = root.rstrip("/")
    missing = None
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        try:
            scan_parquet(spark, candidate, schema)
            return candidate
        except AnalysisException as err:
            missing = err
    raise FileNotFoundError(f"no table {name!r} under {root}") from missing


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the lake at ``root`` with its declared schema."""
    return scan_parquet(spark, table_path(spark, root, name), schemas.BY_NAME.get(name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of appended files, with its declared schema.

    A folder-shaped table (``<root>/<name>``, for example ``day=`` partitions)
    is streamed as a folder. A table stored as the single file
    ``<root>/<name>.parquet`` is streamed through a glob that matches exactly
    that file, because the file source only watches folders and globs.
    """
    schema = schemas.BY_NAME.get(name)
    root = root.rstrip("/")
    folder = f"{root}/{name}"
    if try_scan_parquet(spark, folder, schema) is not None:
        source = folder
    elif try_scan_parquet(spark, f"{root}/{name}.parquet", schema) is not None:
        source = f"{root}/[{name[0]}]{name[1:]}.parquet"
    else:
        raise FileNotFoundError(f"no table {name!r} under {root}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
