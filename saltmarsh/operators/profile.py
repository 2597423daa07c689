"""Profiles of a fact table: sizes, partitions, key frequencies and shares.

Frequencies are computed with a grouped count whose partial aggregation runs
before the shuffle, so a hot key costs one row per map task, not one row per
occurrence. Shares divide by a plain row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltmarsh.functions.numbers import percent_half_up, percent_of


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row with the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def rows_per_partition(df: DataFrame, col: str = "day") -> DataFrame:
    """Row count per value of ``col``, ascending by that value."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col(col).asc_nulls_last())


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key, with NULL as a key of its own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def top_key_counts(df: DataFrame, key: str, k: int = 10) -> tuple[DataFrame, Column]:
    """The ``k`` most frequent keys (count descending, then key ascending, NULL last)
    and the table's row count as a column."""
    top = key_counts(df, key).orderBy(F.col("count").desc(), F.col(key).asc_nulls_last()).limit(k)
    return top, df.agg(F.count(F.lit(1))).scalar()


def top_keys(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys: count descending, then key ascending, NULL last."""
    return top_key_counts(df, key, k)[0]


def top_keys_pct(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``top_keys`` plus each key's share of all rows, rounded half-up to 2 decimals."""
    top, total = top_key_counts(df, key, k)
    return top.select(key, "count", percent_half_up(F.col("count"), total).alias("pct"))


def hottest_key(df: DataFrame, key: str) -> DataFrame:
    """The most frequent key with its count, share (2 decimals) and the table total."""
    top, total = top_key_counts(df, key, 1)
    return top.select(key, "count", percent_half_up(F.col("count"), total).alias("pct"), total.alias("total"))


def hot_key_share(df: DataFrame, key: str, value) -> DataFrame:
    """One row: rows of ``key == value``, all rows, and the unrounded share (0 if empty)."""
    return df.agg(
        F.count_if(F.col(key) == F.lit(value)).alias("key_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select("key_rows", "total_rows", percent_of("key_rows", "total_rows", empty_value=0.0).alias("share_pct"))


def hot_key_share_by_day(df: DataFrame, key: str, value, col: str = "day") -> DataFrame:
    """Per ``col`` value: all rows, rows of the hot key and its share (2 decimals)."""
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key) == F.lit(value)).alias("hot_rows"))
        .select(col, "rows", "hot_rows", percent_half_up("hot_rows", "rows").alias("hot_pct"))
    )


def fact_profile(df: DataFrame, key: str = "customer_id", hot_value=0, col: str = "day") -> DataFrame:
    """One row: total rows, distinct partitions, first and last, hot rows and share."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.col(col)).alias("days"),
        F.min(col).alias("first_day"),
        F.max(col).alias("last_day"),
        F.count_if(F.col(key) == F.lit(hot_value)).alias("hot_rows"),
    ).select(
        "total_rows",
        "days",
        "first_day",
        "last_day",
        "hot_rows",
        percent_of("hot_rows", "total_rows", empty_value=0.0).alias("hot_pct"),
    )


def filter_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value``; NULL keys never match."""
    return df.where(F.col(key) == F.lit(value))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ascending ``order_by`` order (NULLs last); all columns."""
    order = order_by if order_by is not None else list(df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def approx_distinct_per_partition(
    df: DataFrame, key: str, col: str = "day", rsd: float = 0.01
) -> DataFrame:
    """Per ``col``: exact rows and a HyperLogLog++ estimate of distinct non-NULL keys.

    ``rsd`` is the relative standard deviation; 0.01 keeps every estimate well
    inside 5% of the exact count while each group holds a fixed-size sketch.
    """
    return df.groupBy(col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.col(key), rsd).alias("distinct_customers"),
    )


# Purchase count, rows per day and key frequencies in SQL, for checks.
PURCHASE_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM purchases"

ROWS_PER_DAY_SQL = "SELECT day, COUNT(*) AS count FROM purchases GROUP BY day ORDER BY day"

TOP_KEYS_SQL = """
SELECT customer_id, COUNT(*) AS count FROM purchases
GROUP BY customer_id ORDER BY count DESC, customer_id ASC NULLS LAST LIMIT 10
"""

TOP_KEYS_PCT_SQL = """
SELECT customer_id, COUNT(*) AS count,
       FLOOR((COUNT(*) * 20000 + (SELECT COUNT(*) FROM purchases))
             / (2 * (SELECT COUNT(*) FROM purchases))) / 100.0 AS pct
FROM purchases
GROUP BY customer_id ORDER BY count DESC, customer_id ASC NULLS LAST LIMIT 10
"""

HOTTEST_KEY_SQL = """
SELECT customer_id, COUNT(*) AS count,
       FLOOR((COUNT(*) * 20000 + (SELECT COUNT(*) FROM purchases))
             / (2 * (SELECT COUNT(*) FROM purchases))) / 100.0 AS pct,
       (SELECT COUNT(*) FROM purchases) AS total
FROM purchases
GROUP BY customer_id ORDER BY count DESC, customer_id ASC NULLS LAST LIMIT 1
"""

HOT_KEY_SHARE_SQL = """
SELECT COUNT(*) FILTER (WHERE customer_id = 0) AS key_rows, COUNT(*) AS total_rows,
       COALESCE(COUNT(*) FILTER (WHERE customer_id = 0) * 100.0 / NULLIF(COUNT(*), 0), 0) AS share_pct
FROM purchases
"""

HOT_KEY_SHARE_BY_DAY_SQL = """
SELECT day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_id = 0) AS hot_rows,
       FLOOR((COUNT(*) FILTER (WHERE customer_id = 0) * 20000 + COUNT(*)) / (2 * COUNT(*))) / 100.0 AS hot_pct
FROM purchases GROUP BY day
"""

HOT_KEY_CANDIDATES_SQL = """
SELECT customer_id, COUNT(*) AS count, COUNT(*) * 100.0 / (SELECT COUNT(*) FROM purchases) AS pct
FROM purchases WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING COUNT(*) * 100.0 >= 1.0 * (SELECT COUNT(*) FROM purchases)
"""

HOT_KEY_ROWS_SQL = "SELECT * FROM purchases WHERE customer_id = 0"

FACT_PROFILE_SQL = """
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT day) AS days, MIN(day) AS first_day, MAX(day) AS last_day,
       COUNT(*) FILTER (WHERE customer_id = 0) AS hot_rows,
       COALESCE(COUNT(*) FILTER (WHERE customer_id = 0) * 100.0 / NULLIF(COUNT(*), 0), 0) AS hot_pct
FROM purchases
"""

CUSTOMER_PREVIEW_SQL = """
SELECT * FROM customers
ORDER BY customer_id ASC NULLS LAST, segment ASC NULLS LAST, signup_date ASC NULLS LAST LIMIT 5
"""

PURCHASES_IN_RANGE_SQL = """
SELECT * FROM purchases WHERE day BETWEEN DATE '2025-09-30' AND DATE '2025-10-02'
"""
