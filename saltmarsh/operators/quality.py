"""Data checks: NULL and repeat counts, duplicate keys, parity between two outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltmarsh.operators.joins import DEFAULT_MAX_BROADCAST_BYTES, broadcast_size_bound
from saltmarsh.session import shuffle_tasks


def quality_snapshot(df: DataFrame, id_col: str = "customer_id") -> DataFrame:
    """One row: ``row_count``, ``<column>_nulls`` for every column (NaN is not NULL)
    and ``distinct_<id_col>s`` over non-NULL values, in a single aggregation."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in df.columns]
    aggs.append(F.count_distinct(F.col(id_col)).alias(f"distinct_{id_col}s"))
    return df.agg(*aggs)


def dealt_by(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` dealt over all shuffle tasks by ``cols``, ahead of a grouping by them that removes few rows.

    Each task then groups an even share. Without this, a task that reads a large
    file would first hold the groups of the whole file, and well compressed
    shares would be put together again by their size on disk.
    """
    return df.repartition(shuffle_tasks(df.sparkSession), *cols)


def duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Full rows that occur more than once (NULL equals NULL), with their count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) > 1)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations that occur in more than one row, with ``count`` and
    ``distinct_rows`` (different full rows among them, NULL equal to NULL)."""
    keys = list(keys)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("__n").alias("count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("count") > 1)
    )


def quality_by_day(
    purchases: DataFrame,
    customers: DataFrame,
    part: str = "day",
    key: str = "customer_id",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Per partition: rows, NULLs, unmatched keys, negative amounts, repeated rows
    and distinct keys.

    Two reductions feed it, each over rows dealt evenly to the tasks (``dealt_by``).
    Identical full rows are counted, dealt by every column, so no key dominates
    a task; all counts but two follow from them. For ``unmatched`` and the distinct
    keys, the non-NULL keys alone are counted per partition and joined to the
    dimension's distinct keys (broadcast when their size bound allows).
    """
    n = F.col("__n")

    def rows_where(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    per_row = dealt_by(purchases, *purchases.columns).groupBy(*purchases.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_day = per_row.groupBy(part).agg(
        F.sum(n).alias("rows"),
        rows_where(F.col(key).isNull()).alias("customer_id_nulls"),
        rows_where(F.col("amount").isNull()).alias("amount_nulls"),
        rows_where(F.col("event_ts").isNull()).alias("event_ts_nulls"),
        rows_where(F.col("amount") < 0).alias("negative_amounts"),
        F.sum(n - 1).alias("repeated_rows"),
    )
    known = customers.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__known", F.lit(True))
    dealt = [key]
    if broadcast_size_bound(customers.select(key)) <= max_broadcast_bytes:
        known, dealt = F.broadcast(known), [part, key]
    keys = dealt_by(purchases.select(part, key).where(F.col(key).isNotNull()), *dealt)
    per_key = keys.groupBy(part, key).agg(F.count(F.lit(1)).alias("__n")).join(known, key, "left")
    matches = per_key.groupBy(F.col(part).alias("__part")).agg(
        rows_where(F.col("__known").isNull()).alias("unmatched"), F.count(F.lit(1)).alias("distinct_customer_ids")
    )
    return per_day.join(matches, F.col(part).eqNullSafe(F.col("__part")), "left").select(
        part,
        "rows",
        "customer_id_nulls",
        "amount_nulls",
        "event_ts_nulls",
        F.coalesce("unmatched", F.lit(0)).alias("unmatched"),
        "negative_amounts",
        "repeated_rows",
        F.coalesce("distinct_customer_ids", F.lit(0)).alias("distinct_customer_ids"),
    )


def parity_check(a: DataFrame, b: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Compare two daily sales outputs.

    Per ``(event_date, segment)`` on either side (NULL equal to NULL):
    ``count_a``/``count_b`` (sums of ``tx_count``, 0 when absent) and
    ``count_match``; per ``event_date``: ``revenue_a``/``revenue_b`` (whole-day
    revenue, NULL when none) repeated on each row, and ``revenue_match`` (both
    NULL, or equal within ``rel_tol`` relative).
    """

    def counts(df, tag):
        return df.groupBy("event_date", "segment").agg(F.sum("tx_count").alias(f"count_{tag}"))

    def revenue(df, tag):
        return df.groupBy("event_date").agg(F.sum("revenue").alias(f"revenue_{tag}"))

    ca, cb = counts(a, "a").alias("ca"), counts(b, "b").alias("cb")
    pairs = ca.join(
        cb,
        (F.col("ca.event_date").eqNullSafe(F.col("cb.event_date")))
        & (F.col("ca.segment").eqNullSafe(F.col("cb.segment"))),
        "full_outer",
    ).select(
        F.coalesce(F.col("ca.event_date"), F.col("cb.event_date")).alias("event_date"),
        F.coalesce(F.col("ca.segment"), F.col("cb.segment")).alias("segment"),
        F.coalesce(F.col("count_a"), F.lit(0)).cast("long").alias("count_a"),
        F.coalesce(F.col("count_b"), F.lit(0)).cast("long").alias("count_b"),
    )
    ra, rb = revenue(a, "a").alias("ra"), revenue(b, "b").alias("rb")
    out = (
        pairs.alias("p")
        .join(ra, F.col("p.event_date").eqNullSafe(F.col("ra.event_date")), "left")
        .join(rb, F.col("p.event_date").eqNullSafe(F.col("rb.event_date")), "left")
        .select("p.event_date", "p.segment", "count_a", "count_b", "revenue_a", "revenue_b")
    )
    scale = F.greatest(F.abs(F.col("revenue_a")), F.abs(F.col("revenue_b")))
    revenue_match = F.when(F.col("revenue_a").isNull() & F.col("revenue_b").isNull(), F.lit(True)).otherwise(
        F.coalesce(F.abs(F.col("revenue_a") - F.col("revenue_b")) <= F.lit(rel_tol) * scale, F.lit(False))
    )
    return out.select(
        "event_date",
        "segment",
        "count_a",
        "count_b",
        (F.col("count_a") == F.col("count_b")).alias("count_match"),
        "revenue_a",
        "revenue_b",
        revenue_match.alias("revenue_match"),
    )


# Quality checks of the purchase fact and customer dimension in SQL.
QUALITY_SNAPSHOT_SQL = """
SELECT COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE id IS NULL) AS id_nulls,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id_nulls,
       COUNT(*) FILTER (WHERE amount IS NULL) AS amount_nulls,
       COUNT(*) FILTER (WHERE event_ts IS NULL) AS event_ts_nulls,
       COUNT(*) FILTER (WHERE day IS NULL) AS day_nulls,
       COUNT(DISTINCT customer_id) AS distinct_customer_ids
FROM purchases
"""

QUALITY_BY_DAY_SQL = """
WITH k AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
rep AS (
  SELECT day, SUM(n - 1) AS repeated_rows FROM (
    SELECT id, customer_id, amount, event_ts, day, COUNT(*) AS n FROM purchases
    GROUP BY ALL) r WHERE n > 1 GROUP BY day
)
SELECT p.day, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE p.customer_id IS NULL) AS customer_id_nulls,
       COUNT(*) FILTER (WHERE p.amount IS NULL) AS amount_nulls,
       COUNT(*) FILTER (WHERE p.event_ts IS NULL) AS event_ts_nulls,
       COUNT(*) FILTER (WHERE p.customer_id IS NOT NULL AND k.customer_id IS NULL) AS unmatched,
       COUNT(*) FILTER (WHERE p.amount < 0) AS negative_amounts,
       CAST(COALESCE(MAX(rep.repeated_rows), 0) AS BIGINT) AS repeated_rows,
       COUNT(DISTINCT p.customer_id) AS distinct_customer_ids
FROM purchases p LEFT JOIN k ON p.customer_id = k.customer_id
LEFT JOIN rep ON p.day = rep.day
GROUP BY p.day
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT customer_id, CAST(SUM(n) AS BIGINT) AS count, COUNT(*) AS distinct_rows FROM (
  SELECT customer_id, segment, signup_date, COUNT(*) AS n FROM customers GROUP BY ALL
) r GROUP BY customer_id HAVING SUM(n) > 1
"""

DUPLICATE_PURCHASE_ROWS_SQL = """
SELECT id, customer_id, amount, event_ts, day, COUNT(*) AS copies
FROM purchases GROUP BY ALL HAVING COUNT(*) > 1
"""


def restatement_diff(current: DataFrame, batch: DataFrame, part: str = "day") -> DataFrame:
    """What a re-delivery changes, per partition it replaces, matched by full row.

    For each partition value in ``batch``: ``old_rows`` and ``new_rows``, and
    ``removed``/``added``, the bag differences (a row held twice before and
    once after counts one removed). Rows are compared on every column with
    NULL equal to NULL; the comparison shuffles by the whole row, so no key
    concentrates work.
    """
    days = F.broadcast(batch.select(part).distinct())
    old = current.join(days, part, "left_semi").select(*current.columns).withColumn("__old", F.lit(1)).withColumn("__new", F.lit(0))
    new = batch.select(*current.columns).withColumn("__old", F.lit(0)).withColumn("__new", F.lit(1))
    per_row = old.unionByName(new).groupBy(*current.columns).agg(
        F.sum("__old").alias("__a"), F.sum("__new").alias("__b")
    )
    return per_row.groupBy(part).agg(
        F.sum("__a").cast("long").alias("old_rows"),
        F.sum("__b").cast("long").alias("new_rows"),
        F.sum(F.greatest(F.col("__a") - F.col("__b"), F.lit(0))).cast("long").alias("removed"),
        F.sum(F.greatest(F.col("__b") - F.col("__a"), F.lit(0))).cast("long").alias("added"),
    )


RESTATEMENT_DIFF_SQL = """
WITH days AS (SELECT DISTINCT day FROM purchases_restated),
tagged AS (
  SELECT id, customer_id, amount, event_ts, day, 1 AS a, 0 AS b FROM purchases WHERE day IN (SELECT day FROM days)
  UNION ALL
  SELECT id, customer_id, amount, event_ts, day, 0, 1 FROM purchases_restated
),
per_row AS (SELECT id, customer_id, amount, event_ts, day, SUM(a) AS a, SUM(b) AS b FROM tagged GROUP BY ALL)
SELECT day, CAST(SUM(a) AS BIGINT) AS old_rows, CAST(SUM(b) AS BIGINT) AS new_rows,
       CAST(SUM(greatest(a - b, 0)) AS BIGINT) AS removed, CAST(SUM(greatest(b - a, 0)) AS BIGINT) AS added
FROM per_row GROUP BY day
"""
