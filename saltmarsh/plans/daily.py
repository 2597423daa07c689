"""The daily sales job in its tuned and naive forms.

Both read every ``day=`` partition of the purchases dataset and the customer
dimension, compute daily sales (see ``operators.sales``), write the result and
append a run record. The tuned job writes one folder per ``event_date``; the
naive one writes 120 unpartitioned files. Their rows are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from saltmarsh.operators import sales
from saltmarsh.plans.runlog import recorded_run
from saltmarsh.sources import schemas
from saltmarsh.sources.lake import scan_parquet, scan_partitioned
from saltmarsh.sources.sinks import write_n_files, write_partitioned

DAILY_SALES_SCHEMA = StructType(
    [
        StructField("event_date", DateType()),
        StructField("segment", StringType()),
        StructField("bucket", StringType()),
        StructField("tx_count", LongType()),
        StructField("revenue", DoubleType()),
    ]
)

TUNED_MODEL = "transactions_optimized"
PLAIN_MODEL = "transactions_baseline"
PLAIN_FILES = 120


def read_daily_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read a published daily sales dataset back in its column order."""
    return scan_parquet(spark, path, DAILY_SALES_SCHEMA).select(*sales.SALES_COLUMNS)


def run_daily_sales(
    spark: SparkSession,
    purchases_path: str,
    customers_path: str,
    out_path: str,
    run_log_path: str,
    strategy: str = "auto",
    n_salts: int = 16,
    eur_per_hour: float = 2.50,
) -> DataFrame:
    """Tuned job: native buckets, a skew-safe join, one folder per event date."""
    with recorded_run(spark, run_log_path, TUNED_MODEL, eur_per_hour):
        purchases = scan_partitioned(spark, purchases_path, schemas.PURCHASES)
        customers = scan_parquet(spark, customers_path, schemas.CUSTOMERS)
        result = sales.daily_sales(purchases, customers, strategy=strategy, n_salts=n_salts)
        write_partitioned(result, out_path, ["event_date"], layout="cluster")
    return read_daily_sales(spark, out_path)


def run_daily_sales_plain(
    spark: SparkSession,
    purchases_path: str,
    customers_path: str,
    out_path: str,
    run_log_path: str,
    eur_per_hour: float = 2.50,
) -> DataFrame:
    """Naive job: Python bucket rule per row, plain join, 120 unpartitioned files."""
    with recorded_run(spark, run_log_path, PLAIN_MODEL, eur_per_hour):
        purchases = scan_partitioned(spark, purchases_path, schemas.PURCHASES)
        customers = scan_parquet(spark, customers_path, schemas.CUSTOMERS)
        result = sales.daily_sales_plain(purchases, customers)
        write_n_files(result, out_path, PLAIN_FILES)
    return read_daily_sales(spark, out_path)
