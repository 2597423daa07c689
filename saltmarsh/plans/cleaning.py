"""Cleaning jobs: purchases fit for publishing, and a customer dimension with one row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from saltmarsh.operators import joins, quality
from saltmarsh.session import cut_lineage
from saltmarsh.sources import schemas
from saltmarsh.sources.lake import scan_parquet
from saltmarsh.sources.sinks import append_parquet, write_parquet, write_partitioned


def judged_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Each distinct purchase row once, with ``broken``: the names of all checks it fails.

    ``no customer``: the id is missing; ``unknown customer``: no customer has it,
    which is true of a missing id as well; ``no amount``: not a finite number;
    ``no event time``. Refunds, large amounts and late arrivals are fine, and
    rows that share an id but differ elsewhere are different purchases.
    """
    known = customers.select("customer_id").where("customer_id IS NOT NULL").distinct().withColumn("__known", F.lit(True))
    distinct = quality.dealt_by(purchases, *purchases.columns).distinct()
    rows = joins.join_broadcast(distinct, known, "customer_id")
    amount = F.col("amount")
    checks = {
        "no customer": F.col("customer_id").isNull(),
        "unknown customer": F.col("__known").isNull(),
        "no amount": amount.isNull() | F.isnan(amount) | (F.abs(amount) == float("inf")),
        "no event time": F.col("event_ts").isNull(),
    }
    broken = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    return rows.select(*purchases.columns, broken.alias("broken"))


def clean_purchases(
    spark: SparkSession, purchases: DataFrame, customers: DataFrame, out_path: str, log_path: str
) -> DataFrame:
    """Publish the purchases that pass all checks, once each, and quarantine the others with their reasons.

    Both go below ``out_path`` in a single write, as ``outcome=clean`` and
    ``outcome=rejected``, each with one folder per day. The numbers of clean,
    repeated and rejected rows are appended to ``log_path``; they are counted from
    file footers, so no retried task counts twice. Running the job on its own
    output changes nothing. Returns the clean purchases as read back.
    """
    judged = judged_purchases(purchases, customers)
    outcome = F.when(F.size("broken") == 0, F.lit("clean")).otherwise(F.lit("rejected"))
    write_partitioned(judged.withColumn("outcome", outcome), out_path, ["outcome", "day"], layout="rebalance")
    clean = read_outcome(spark, out_path, "clean").select(*purchases.columns)
    rows, kept = purchases.count(), clean.count()
    rejected = read_outcome(spark, out_path, "rejected").count()
    counts = [(rows, kept, rows - kept - rejected, rejected)]
    entry = spark.createDataFrame(counts, "input_rows long, clean_rows long, repeated_rows long, rejected_rows long")
    append_parquet(entry.withColumn("cleaned_at", F.current_timestamp()), log_path)
    return clean


def read_outcome(spark: SparkSession, out_path: str, outcome: str) -> DataFrame:
    """Published (``clean``) or quarantined (``rejected``) purchases, with the checks they break."""
    schema = StructType([*schemas.PURCHASES]).add("broken", ArrayType(StringType())).add("outcome", StringType())
    return scan_parquet(spark, out_path, schema).where(F.col("outcome") == outcome).drop("outcome")


def conformed_customers(customers: DataFrame) -> DataFrame:
    """One row per ``customer_id`` with a uniform ``segment``, and how its rows disagree.

    A label is read without surrounding spaces and with ASCII letters in either
    case. ``segment`` is VIP or STD when the customer's rows name exactly one of
    the two, else NULL. ``signup_date`` is the earliest known, and
    ``source_rows`` counts the customer's rows. ``conflict`` is 'contradicting'
    when both are named and 'unknown' when a label is neither, else NULL.
    """
    label = F.translate(F.trim("segment"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    vip, std = F.bool_or(F.col("label") == "VIP"), F.bool_or(F.col("label") == "STD")
    grouped = customers.withColumn("label", label).groupBy("customer_id").agg(
        F.coalesce(vip, F.lit(False)).alias("vip"),
        F.coalesce(std, F.lit(False)).alias("std"),
        F.coalesce(F.bool_or(~F.col("label").isin("VIP", "STD")), F.lit(False)).alias("odd"),
        F.min("signup_date").alias("signup_date"),
        F.count(F.lit(1)).alias("source_rows"),
    )
    segment = F.when(F.col("vip") & ~F.col("std"), F.lit("VIP")).when(F.col("std") & ~F.col("vip"), F.lit("STD"))
    conflict = F.when(F.col("vip") & F.col("std"), F.lit("contradicting")).when(F.col("odd"), F.lit("unknown"))
    return grouped.select("customer_id", segment.alias("segment"), "signup_date", "source_rows", conflict.alias("conflict"))


def conform_customers(customers: DataFrame, conflicts_path: str) -> DataFrame:
    """The customer dimension with one row per id; customers whose labels conflict are saved to ``conflicts_path``.

    A join to it never multiplies the rows of the other side.
    """
    merged = cut_lineage(conformed_customers(customers))
    write_parquet(merged.where("conflict IS NOT NULL"), conflicts_path)
    return merged.drop("conflict")


# Purchases that pass all checks, once each.
CLEAN_PURCHASES_SQL = """
SELECT DISTINCT * FROM purchases
WHERE customer_id IN (SELECT customer_id FROM customers) AND isfinite(amount) AND event_ts IS NOT NULL
"""

# One row per customer id with the segment that its rows agree on.
CONFORM_CUSTOMERS_SQL = """
WITH labelled AS (
  SELECT *, translate(trim(segment, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS label
  FROM customers
)
SELECT customer_id,
       CASE WHEN COUNT(DISTINCT label) FILTER (WHERE label IN ('VIP', 'STD')) = 1
            THEN MAX(label) FILTER (WHERE label IN ('VIP', 'STD')) END AS segment,
       MIN(signup_date) AS signup_date, COUNT(*) AS source_rows
FROM labelled GROUP BY customer_id
"""
