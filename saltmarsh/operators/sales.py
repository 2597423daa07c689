"""Daily sales: bucket each purchase, attach the customer segment, roll up.

The result has one row per ``(event_date, segment, bucket)``: ``tx_count``
counts joined rows and ``revenue`` sums non-NULL amounts (NULL when there are
none). ``event_date`` is the UTC date of ``event_ts``. Purchases keep their
row when the customer is unknown (NULL segment), and a customer id listed k
times in the dimension counts its purchases k times.

Two physical plans give these rows:

* **broadcast** - when the projected dimension has a proven small bound, it
  is broadcast; the fact streams through the join and is aggregated map-side,
  so the only shuffle carries partial sums per output group.
* **salted** - otherwise the fact is shuffled once, on ``(customer_id,
  salt)``: hot customers (found by a bounded heavy-hitter pass) are cut into
  as many slices as their share of the rows needs, and only their dimension
  rows are replicated. The roll-up after the join is aggregated map-side.
* **pre-aggregate** - the fact is first reduced to one row per
  ``(customer_id, event_date, bucket)`` and the dimension to one row per
  ``(customer_id, segment)`` with its multiplicity; partial aggregation
  collapses a hot customer before any shuffle. This costs a second shuffle,
  so it pays only when customers have many purchases per day and bucket; with
  a handful of purchases per customer (measured: 10M rows, 2M customers) the
  salted plan is about twice as fast.

The adaptive and plain per-row joins of ``operators.joins`` are available
too, and every strategy returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltmarsh.functions.amounts import bucket_amount
from saltmarsh.functions.time import utc_date
from saltmarsh.operators import joins

SALES_COLUMNS = ["event_date", "segment", "bucket", "tx_count", "revenue"]

STRATEGIES = ("auto", "broadcast", "preaggregate", "salted", "adaptive", "plain")


def with_bucket(purchases: DataFrame, amount: str = "amount", out: str = "bucket") -> DataFrame:
    """Add the amount bucket (unknown, low, mid, high) to every row."""
    return purchases.withColumn(out, bucket_amount(amount))


def daily_rollup(joined: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """``tx_count`` and ``revenue`` per ``event_date``, ``segment`` and ``bucket``; NULLs group."""
    return joined.groupBy(*extra_keys, *SALES_COLUMNS[:3]).agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("revenue")
    )


def join_columns(purchases: DataFrame, *others: str) -> DataFrame:
    """What daily sales need of a purchase in the join, with its date in place of its time.

    Most of a shuffled purchase is its time, which hardly compresses; few dates do well.
    """
    return purchases.select(*others, "customer_id", utc_date("event_ts").alias("event_date"), "amount")


def _per_row(
    purchases: DataFrame,
    customers: DataFrame,
    strategy: str,
    n_salts: int | str,
    hot_keys,
    max_bytes: int,
    extra_keys,
    known_bound: int | None = None,
) -> DataFrame:
    fact = join_columns(purchases, *extra_keys)
    dim = customers.select("customer_id", "segment")
    if strategy == "salted":
        joined = joins.join_salted(fact, dim, "customer_id", hot_keys=hot_keys, n=n_salts)
    elif strategy == "adaptive":
        joined = joins.join_adaptive(fact, dim, "customer_id")
    elif strategy == "broadcast":
        joined = joins.join_broadcast(fact, dim, "customer_id", max_bytes=max_bytes, known_bound=known_bound)
    else:
        joined = joins.join_left(fact, dim, "customer_id")
    return daily_rollup(with_bucket(joined), tuple(extra_keys))


def _preaggregated(purchases: DataFrame, customers: DataFrame, extra_keys) -> DataFrame:
    fact = (
        purchases.select(
            *extra_keys,
            "customer_id",
            utc_date("event_ts").alias("event_date"),
            bucket_amount("amount").alias("bucket"),
            "amount",
        )
        .groupBy(*extra_keys, "customer_id", "event_date", "bucket")
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum("amount").alias("rev"))
    )
    dim = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "segment")
        .agg(F.count(F.lit(1)).alias("mult"))
    )
    mult = F.coalesce(F.col("mult"), F.lit(1))
    return (
        fact.join(dim, "customer_id", "left")
        .groupBy(*extra_keys, "event_date", "segment", "bucket")
        .agg(F.sum(F.col("cnt") * mult).alias("tx_count"), F.sum(F.col("rev") * mult).alias("revenue"))
    )


def daily_sales(
    purchases: DataFrame,
    customers: DataFrame,
    strategy: str = "auto",
    n_salts: int | str = joins.DEFAULT_SALTS,
    hot_keys=None,
    max_broadcast_bytes: int = joins.DEFAULT_MAX_BROADCAST_BYTES,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Daily sales per ``(event_date, segment, bucket)`` (see the module notes).

    ``strategy``: ``auto`` broadcasts a dimension of proven small size and
    otherwise uses the salted join with per-key salt counts; ``broadcast``,
    ``salted``, ``adaptive`` and ``plain`` force a per-row join of that kind
    (``n_salts`` may be ``"auto"``); ``preaggregate`` forces the
    pre-aggregating shuffle plan. ``extra_keys`` are fact columns kept as leading group keys
    (for example a side tag when two inputs share one pass).
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    extra_keys = tuple(extra_keys)
    bound = None
    if strategy == "auto":
        # A dimension above the bound gets the salted join there.
        bound = joins.broadcast_size_bound(customers.select("customer_id", "segment"))
        strategy = "broadcast"
    if strategy == "preaggregate":
        out = _preaggregated(purchases, customers, extra_keys)
    else:
        out = _per_row(
            purchases, customers, strategy, n_salts, hot_keys, max_broadcast_bytes, extra_keys, bound
        )
    return out.select(*extra_keys, *SALES_COLUMNS)


def daily_sales_plain(purchases: DataFrame, customers: DataFrame, rule=None) -> DataFrame:
    """The naive form: a custom Python bucket rule per row, a plain join, a roll-up.

    Its rows define the correct answer that ``daily_sales`` must equal.
    """
    from saltmarsh.functions.amounts import bucket_udf, default_bucket_rule

    fact = purchases.withColumn("bucket", bucket_udf("amount", rule or default_bucket_rule))
    joined = joins.join_left(join_columns(fact, "bucket"), customers.select("customer_id", "segment"), "customer_id")
    return daily_rollup(joined).select(*SALES_COLUMNS)


def late_purchases(purchases: DataFrame) -> DataFrame:
    """Rows delivered in a ``day`` other than their UTC event date.

    One row per ``(day, lag_days)`` with ``lag_days = day - event_date`` and
    ``lag_days != 0`` (positive is late, negative early): ``rows`` and
    ``revenue``. Rows without ``event_ts`` are ignored.
    """
    lag = F.datediff(F.col("day"), utc_date("event_ts")).cast("int")
    return (
        purchases.where(F.col("event_ts").isNotNull())
        .select("day", lag.alias("lag_days"), "amount")
        .where(F.col("lag_days") != 0)
        .groupBy("day", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("revenue"))
    )


def daily_sales_sql(fact: str = "purchases", dim: str = "customers") -> str:
    """Daily sales in plain SQL over a fact and a customer table, used to check every
    physical strategy."""
    return f"""
SELECT CAST(timezone('UTC', p.event_ts) AS DATE) AS event_date,
       c.segment,
       CASE WHEN p.amount IS NULL THEN 'unknown'
            WHEN p.amount < 20 THEN 'low'
            WHEN p.amount < 100 THEN 'mid'
            ELSE 'high' END AS bucket,
       COUNT(*) AS tx_count,
       SUM(p.amount) AS revenue
FROM {fact} p
LEFT JOIN {dim} c ON p.customer_id = c.customer_id
GROUP BY 1, 2, 3
"""


DAILY_SALES_SQL = daily_sales_sql()

# Purchases with their amount bucket.
BUCKET_AMOUNTS_SQL = """
SELECT *, CASE WHEN amount IS NULL THEN 'unknown' WHEN amount < 20 THEN 'low'
               WHEN amount < 100 THEN 'mid' ELSE 'high' END AS bucket
FROM purchases
"""

# Late and early arrivals per day partition and lag in days.
LATE_PURCHASES_SQL = """
SELECT day, CAST(day - CAST(timezone('UTC', event_ts) AS DATE) AS INTEGER) AS lag_days,
       COUNT(*) AS rows, SUM(amount) AS revenue
FROM purchases
WHERE event_ts IS NOT NULL AND day <> CAST(timezone('UTC', event_ts) AS DATE)
GROUP BY 1, 2
"""
