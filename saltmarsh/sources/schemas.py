"""Declared schemas of the lake's tables, so reads never infer types."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PURCHASES = StructType(
    [
        StructField("id", LongType()),
        StructField("customer_id", LongType()),
        StructField("amount", DoubleType()),
        StructField("event_ts", TimestampType()),
        StructField("day", DateType()),
    ]
)

CUSTOMERS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("segment", StringType()),
        StructField("signup_date", DateType()),
    ]
)

# The run log as the jobs append it: every timestamp is text.
RUN_LOG_TEXT = StructType(
    [
        StructField("model_name", StringType()),
        StructField("run_id", StringType()),
        StructField("start_ts", StringType()),
        StructField("end_ts", StringType()),
        StructField("duration_seconds", DoubleType()),
        StructField("status", StringType()),
        StructField("cost_eur", DoubleType()),
    ]
)

RUN_LOG_TYPED = StructType(
    [
        StructField("model_name", StringType()),
        StructField("run_id", StringType()),
        StructField("start_ts", TimestampType()),
        StructField("end_ts", TimestampType()),
        StructField("duration_seconds", DoubleType()),
        StructField("status", StringType()),
        StructField("cost_eur", DoubleType()),
    ]
)

FILE_LISTING = StructType(
    [
        StructField("path", StringType()),
        StructField("length", LongType()),
        StructField("modification_time", TimestampType()),
    ]
)

LINEAGE_LOG = StructType(
    [
        StructField("event_ts", TimestampType()),
        StructField("action", StringType()),
        StructField("model_name", StringType()),
        StructField("path", StringType()),
        StructField("version", StringType()),
    ]
)

TABLE_LOADS = StructType(
    [
        StructField("model_name", StringType()),
        StructField("data_date", DateType()),
        StructField("ready_ts", TimestampType()),
    ]
)

SLO_TARGETS = StructType(
    [
        StructField("model_name", StringType()),
        StructField("max_p95_seconds", DoubleType()),
        StructField("min_success_rate", DoubleType()),
        StructField("min_on_time_rate", DoubleType()),
        StructField("max_mttr_minutes", DoubleType()),
    ]
)

BY_NAME = {
    "purchases": PURCHASES,
    "purchases_restated": PURCHASES,
    "customers": CUSTOMERS,
    "job_runs": RUN_LOG_TEXT,
    "file_listing": FILE_LISTING,
    "lineage_log": LINEAGE_LOG,
    "table_loads": TABLE_LOADS,
    "slo_targets": SLO_TARGETS,
}
