"""Operator reports: hot keys, small files, runtimes, data quality, run-log loads.

Each job computes its table, saves it for operators beside any companion
table, and returns the main table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.functions.numbers import percent_half_up
from saltmarsh.operators import layout, profile, quality, runs
from saltmarsh.sources import schemas
from saltmarsh.sources.lake import scan_parquet, try_scan_parquet
from saltmarsh.sources.sinks import append_parquet, write_csv, write_parquet

log = logging.getLogger(__name__)


def hot_key_report(df: DataFrame, out_dir: str, key: str = "customer_id", k: int = 10) -> DataFrame:
    """Top ``k`` keys with their share, saved as headed CSV, plus a one-row CSV
    naming the hottest key with its share and the table total.

    The top-k table is computed once and reused for both files, the log line
    and the returned rows, so ties cannot come out differently.
    """
    counted, total = profile.top_key_counts(df, key, k)
    top = counted.select(key, "count", percent_half_up(F.col("count"), total).alias("pct"), total.alias("__total"))
    rows = top.collect()
    schema = top.drop("__total").schema
    result = df.sparkSession.createDataFrame([r[:3] for r in rows], schema)
    write_csv(result, f"{out_dir}/top_keys")
    if rows:
        hottest = top.withColumnRenamed("__total", "total").schema
        write_csv(df.sparkSession.createDataFrame([rows[0]], hottest), f"{out_dir}/hottest_key")
        log.info("hottest %s=%s holds %s%% of %d rows", key, rows[0][key], rows[0]["pct"], rows[0]["__total"])
    return result


def small_file_report(files: DataFrame, out_dir: str, part: str = "day") -> DataFrame:
    """Per-partition file sizes with readable units; small partitions saved separately."""
    report = layout.small_file_report(files, part)
    write_parquet(report, f"{out_dir}/file_size_report")
    saved = scan_parquet(files.sparkSession, f"{out_dir}/file_size_report")
    write_parquet(saved.where(F.col("small")), f"{out_dir}/small_partitions")
    return saved.select(*report.columns).orderBy(part)


def runtime_report(run_log: DataFrame, out_dir: str) -> DataFrame:
    """Runtime summary by job with family and type; before/after p95 saved beside it."""
    report = runs.runtime_report(run_log)
    write_parquet(report, f"{out_dir}/runtime_summary")
    saved = scan_parquet(run_log.sparkSession, f"{out_dir}/runtime_summary")
    write_parquet(runs.before_after(saved), f"{out_dir}/before_after")
    return saved.select(*report.columns)


def quality_snapshot(df: DataFrame, log_path: str, id_col: str = "customer_id") -> DataFrame:
    """One-row quality snapshot, appended to a quality log with its time of capture."""
    counted = quality.quality_snapshot(df, id_col)
    # One row, so that the log and the caller get the same one from a single pass.
    snap = df.sparkSession.createDataFrame(counted.collect(), counted.schema)
    append_parquet(snap.withColumn("captured_at", F.current_timestamp()), log_path)
    return snap


def customer_preview(df: DataFrame, n: int = 5, out_dir: str | None = None) -> DataFrame:
    """First ``n`` customers in key order, with the table's schema reported beside them.

    With ``out_dir`` the rows are saved as headed CSV and the schema as a
    small table of ``column``, ``type`` and ``nullable``; the schema is also
    logged.
    """
    rows = profile.preview(df, n, ["customer_id", "segment", "signup_date"])
    log.info("customers schema: %s", df.schema.simpleString())
    if out_dir is not None:
        fields = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
        schema = df.sparkSession.createDataFrame(fields, "column string, type string, nullable boolean")
        write_csv(schema, f"{out_dir}/schema")
        write_csv(rows, f"{out_dir}/rows")
    return rows


def ingest_run_log(spark: SparkSession, raw: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Load a text run log into the typed run table, without adding any row twice.

    Exact repeats of the text are taken once. Rows whose ``start_ts`` or
    ``end_ts`` cannot be read go to the quarantine with their raw text. Every
    row carries ``row_digest``, a SHA-256 of its raw text, and only digests a
    table does not hold yet are appended, so a rerun, or a restart after a
    stop, adds nothing twice. Returns the typed table.
    """
    digest = F.sha2(F.to_json(F.struct(*raw.columns)), 256).alias("row_digest")
    keyed = raw.dropDuplicates().select(*raw.columns, digest)
    typed, quarantined = runs.typed_runs(keyed)
    for rows, path in ((typed, typed_path), (quarantined, quarantine_path)):
        existing = try_scan_parquet(spark, path)
        if existing is not None:
            rows = rows.join(existing.select("row_digest"), "row_digest", "left_anti")
        append_parquet(rows, path)
    return scan_parquet(spark, typed_path).select(*schemas.RUN_LOG_TYPED.fieldNames())
