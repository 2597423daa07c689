"""Column expressions. Every function returns a native Spark ``Column``."""

from saltmarsh.functions.amounts import bucket_amount, bucket_udf, default_bucket_rule
from saltmarsh.functions.keys import composite_key, customer_segment, salt_for_row, uniform_value
from saltmarsh.functions.numbers import floor_div, percent_half_up, percent_of, run_cost, safe_ratio
from saltmarsh.functions.text import human_bytes, model_family, model_type, partition_value
from saltmarsh.functions.time import (
    days_before,
    due_at,
    offset_timestamp,
    parse_utc_text,
    seconds_between,
    utc_date,
)

__all__ = [
    "bucket_amount",
    "bucket_udf",
    "default_bucket_rule",
    "composite_key",
    "customer_segment",
    "salt_for_row",
    "uniform_value",
    "floor_div",
    "percent_half_up",
    "percent_of",
    "run_cost",
    "safe_ratio",
    "human_bytes",
    "model_family",
    "model_type",
    "partition_value",
    "days_before",
    "due_at",
    "offset_timestamp",
    "parse_utc_text",
    "seconds_between",
    "utc_date",
]
