"""Writing datasets: whole replacement, partition-wise replacement, logs.

All writers go through Spark's file commit protocol, so a job that dies half
way leaves no partial files visible and a rerun starts clean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the whole dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_n_files(df: DataFrame, path: str, n: int) -> None:
    """Replace ``path`` with rows spread round-robin over up to ``n`` files."""
    df.repartition(n).write.mode("overwrite").parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    cols: Sequence[str],
    layout: str = "cluster",
    dynamic: bool = False,
    max_records_per_file: int | None = None,
) -> None:
    """Write one folder per value of ``cols`` (``col=value``), replacing ``path``.

    ``layout="cluster"`` sends each partition value to one task, giving one
    file per folder; meant for small outputs such as a daily report.
    ``layout="rebalance"`` asks adaptive execution to cluster rows by
    ``cols`` while splitting large values into advisory-size tasks, so a big
    day becomes a few large files instead of one huge task; it raises an error
    when adaptive execution is off. ``dynamic=True`` replaces only the folders the data contains and keeps all others.
    """
    if layout == "cluster":
        shaped = df.repartition(*cols)
    elif layout == "rebalance":
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true":
            raise ValueError("a rebalanced write needs spark.sql.adaptive.enabled")
        shaped = df.hint("rebalance", *cols)
    elif layout == "as_is":
        shaped = df
    else:
        raise ValueError("layout must be cluster, rebalance or as_is")
    writer = shaped.write.mode("overwrite").partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file is not None:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, cols: Sequence[str], layout: str = "rebalance") -> None:
    """Replace only the partition folders present in ``df``; keep every other one.

    Rerunning with the same batch rewrites the same folders, so the result is
    the same and rows are never doubled.
    """
    write_partitioned(df, path, cols, layout=layout, dynamic=True)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace ``path`` with headed CSV; ``single_file`` for small reports."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def append_runs(runs: DataFrame, path: str) -> None:
    """Append run records to a headed CSV log, creating it when missing."""
    runs.coalesce(1).write.mode("append").option("header", True).csv(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it when missing."""
    df.write.mode("append").parquet(path)
