"""Fact-to-dimension enrichment joins that all return the same rows.

Every strategy is a left outer equi-join: each fact row pairs with every
dimension row of equal key (so a repeated dimension key multiplies the fact
row), and a fact row whose key is NULL or matches nothing survives once with
NULL dimension columns. The strategies differ only in how Spark moves data:

* ``join_left``       broadcasts a dimension within the session's own limit and hashes
                      a larger one, so the fact is not sorted.
* ``join_broadcast``  ships the projected dimension to every task, so the fact
                      is never shuffled; only after a proven size bound.
* ``join_salted``     shuffle join that spreads each hot key over ``n`` tasks.
* ``join_adaptive``   shuffle join whose oversized partitions adaptive query
                      execution splits while the job runs.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from saltmarsh.functions.keys import salt_by_key, salt_for_row
from saltmarsh.operators.sketches import heavy_hitters
from saltmarsh.session import broadcast_limit, shuffle_tasks

log = logging.getLogger(__name__)

SALT = "__salt"

# Largest estimated dimension that ``join_broadcast`` ships to every task.
DEFAULT_MAX_BROADCAST_BYTES = 256 * 1024 * 1024

# A key holding at least this percentage of fact rows is treated as hot.
DEFAULT_HOT_THRESHOLD_PCT = 1.0

# Number of salts a hot key is spread over.
DEFAULT_SALTS = 16


def _enriched_order(fact: DataFrame, dim: DataFrame, key: str) -> list[str]:
    return list(fact.columns) + [c for c in dim.columns if c != key]


def join_left(
    fact: DataFrame, dim: DataFrame, key: str, max_task_bytes: int = DEFAULT_MAX_BROADCAST_BYTES
) -> DataFrame:
    """Left outer equi-join on ``key``, without any treatment of hot keys.

    The dimension is broadcast up to the session's own limit. Above it both sides
    are shuffled (``shuffle_join_hint``): left to itself, Spark would sort the fact.
    """
    size = broadcast_size_bound(dim)
    small = size <= broadcast_limit(dim.sparkSession)
    hint = "broadcast" if small else shuffle_join_hint(dim, size, max_task_bytes)
    return fact.join(dim.hint(hint), key, "left").select(*_enriched_order(fact, dim, key))


def broadcast_size_bound(df: DataFrame) -> int:
    """Upper bound, in bytes, on ``df`` held as a broadcast hash table.

    One aggregate pass counts the rows and the bytes of every string or binary
    value. Each row is then priced as Spark's row format stores it (a null
    bitmap, eight bytes per field, variable data padded to eight bytes) and
    the total is doubled for the hash table around the rows.
    """
    var_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (StringType, BinaryType))]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(var_cols):
        aggs.append(F.coalesce(F.sum(F.octet_length(F.col(name))), F.lit(0)).alias(f"v{i}"))
    stats = df.agg(*aggs).first()
    rows = int(stats["rows"])
    n_fields = len(df.schema.fields)
    fixed = 8 * ((n_fields + 63) // 64) + 8 * n_fields + 8 * len(var_cols)
    variable = sum(int(stats[f"v{i}"]) for i in range(len(var_cols)))
    return 2 * (rows * fixed + variable)


def shuffle_join_hint(dim: DataFrame, size: int, max_task_bytes: int) -> str:
    """Kind of shuffle join for a dimension of at most ``size`` bytes: ``shuffle_hash`` or ``merge``.

    A merge join sorts the fact, so a task with a hot key holds all its rows. A
    hash join holds only the task's share of the dimension, and is chosen when
    that share is within ``max_task_bytes``.
    """
    return "shuffle_hash" if size <= max_task_bytes * shuffle_tasks(dim.sparkSession) else "merge"


def hot_key_candidates(
    fact: DataFrame, key: str, threshold_pct: float = DEFAULT_HOT_THRESHOLD_PCT
) -> DataFrame:
    """Keys holding at least ``threshold_pct`` percent of all fact rows.

    Counts are per non-NULL key; the total counts every row, NULL keys
    included. Columns: ``key``, ``count``, ``pct`` (unrounded). At most
    ``100 / threshold_pct`` keys can qualify, which bounds the result.
    """
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    total = fact.agg(F.count(F.lit(1))).scalar()
    return (
        counts.where(F.col(key).isNotNull())
        .where(F.col("count").cast("double") * F.lit(100.0) >= F.lit(float(threshold_pct)) * total)
        .select(key, "count", (F.col("count").cast("double") * F.lit(100.0) / total).alias("pct"))
    )


def find_hot_keys(fact: DataFrame, key: str, threshold_pct: float = DEFAULT_HOT_THRESHOLD_PCT) -> dict:
    """Keys holding about ``threshold_pct`` percent of the rows or more, with their estimated percentage.

    Every key at or above the threshold is included, plus possibly keys just
    below it, so there are at most about ``100 / threshold_pct``. Any hot-key
    set gives the same join rows; the estimates only shape the work.
    """
    return {r[key]: r["pct"] for r in heavy_hitters(fact, key, threshold_pct).collect()}


def salt_hot_keys(
    fact: DataFrame,
    key: str,
    hot_keys: Iterable,
    n: int = DEFAULT_SALTS,
    salt_col: str = "salt",
) -> DataFrame:
    """Add ``salt_col``: ``0..n-1`` for hot-key rows (hash of the row), 0 otherwise."""
    return fact.withColumn(salt_col, salt_for_row(key, hot_keys, n, list(fact.columns)))


def replicate_hot_keys(
    dim: DataFrame,
    key: str,
    hot_keys: Iterable,
    n: int = DEFAULT_SALTS,
    salt_col: str = "salt",
) -> DataFrame:
    """One row per salt ``0..n-1`` for each hot-key row; one row with salt 0 otherwise."""
    hot = list(hot_keys)
    if n < 1:
        raise ValueError("n must be at least 1")
    if not hot or n == 1:
        return dim.withColumn(salt_col, F.lit(0))
    top = F.when(F.col(key).isin(hot), F.lit(n - 1)).otherwise(F.lit(0))
    return dim.withColumn(salt_col, F.explode(F.sequence(F.lit(0), top)))


def replicate_by_key(dim: DataFrame, key: str, salts: dict, salt_col: str = "salt") -> DataFrame:
    """One row per salt ``0..salts[key]-1`` for listed keys; one row with salt 0 otherwise."""
    if not salts:
        return dim.withColumn(salt_col, F.lit(0))
    counts = F.create_map(*[F.lit(x) for pair in salts.items() for x in pair])
    last = F.coalesce(F.element_at(counts, F.col(key)) - 1, F.lit(0)).cast("int")
    return dim.withColumn(salt_col, F.explode(F.sequence(F.lit(0), last)))


def salts_per_key(
    fact: DataFrame,
    key: str,
    threshold_pct: float = DEFAULT_HOT_THRESHOLD_PCT,
    tasks: int | None = None,
    slices_per_task: float = 2.0,
) -> dict:
    """Hot keys with a salt count each, sized so every slice is a fraction of one task.

    A key holding a fraction f of the rows gets ``ceil(slices_per_task * f *
    tasks)`` salts (``tasks`` defaults to ``spark.sql.shuffle.partitions``).
    Slices land on tasks by hash, so two of them can meet in one task;
    half-task slices keep such a task near an average one.
    """
    if tasks is None:
        tasks = shuffle_tasks(fact.sparkSession)
    shares = find_hot_keys(fact, key, threshold_pct)
    return {k: max(1, math.ceil(slices_per_task * pct / 100.0 * tasks)) for k, pct in shares.items()}


def join_salted(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    hot_keys: Sequence | None = None,
    n: int | str = DEFAULT_SALTS,
    threshold_pct: float = DEFAULT_HOT_THRESHOLD_PCT,
    hint: str = "merge",
) -> DataFrame:
    """Shuffle join on ``(key, salt)`` so each hot key's rows spread over several tasks.

    Only hot keys are replicated on the dimension side, so other rows are
    never multiplied. With ``hot_keys=None`` they are found from the data
    (``find_hot_keys``). ``n`` salts are used per hot key; ``n="auto"`` sizes
    each key's salt count from its share (``salts_per_key``). NULL keys match
    nothing, so they are spread over all tasks by a hash of their row. ``hint``
    is the kind of shuffle join, ``merge`` or ``shuffle_hash``.
    """
    if n == "auto":
        salts = salts_per_key(fact, key, threshold_pct)
        if hot_keys is not None:
            salts = {k: v for k, v in salts.items() if k in set(hot_keys)}
        salted_fact = fact.withColumn(SALT, salt_by_key(key, salts, list(fact.columns)))
        salted_dim = replicate_by_key(dim, key, salts, SALT)
    else:
        if hot_keys is None:
            hot_keys = find_hot_keys(fact, key, threshold_pct)
        salted_fact = salt_hot_keys(fact, key, hot_keys, n, SALT)
        salted_dim = replicate_hot_keys(dim, key, hot_keys, n, SALT)
    spread = F.hash(*fact.columns)
    salted_fact = salted_fact.withColumn(SALT, F.when(F.col(key).isNull(), spread).otherwise(F.col(SALT)))
    # Adds 0. Without hot keys the dimension's salt is a constant, and Spark would leave it out of the shuffle.
    salted_dim = salted_dim.withColumn(SALT, F.col(SALT) + F.pmod(F.hash(key), F.lit(1)))
    # Without the hint Spark would send a small dimension to every task, and the salts would do nothing.
    joined = salted_fact.join(salted_dim.hint(hint), [key, SALT], "left")
    return joined.select(*_enriched_order(fact, dim, key))


def join_broadcast(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    cols: Sequence[str] | None = None,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
    fallback: str = "salted",
    known_bound: int | None = None,
) -> DataFrame:
    """Broadcast the projected dimension when its size bound fits ``max_bytes``.

    Otherwise the join falls back to ``join_salted`` with per-key salt counts
    (or ``join_adaptive`` with ``fallback="adaptive"``), which returns the
    same rows. Pass
    ``known_bound`` when the projected dimension was already measured.
    """
    keep = [c for c in (cols if cols is not None else dim.columns) if c != key]
    small = dim.select(key, *keep)
    bound = broadcast_size_bound(small) if known_bound is None else known_bound
    if bound <= max_bytes:
        joined = fact.join(F.broadcast(small), key, "left")
        return joined.select(*_enriched_order(fact, small, key))
    log.warning("dimension bound %d bytes exceeds %d; using a %s join", bound, max_bytes, fallback)
    if fallback == "adaptive":
        return join_adaptive(fact, small, key)
    return join_salted(fact, small, key, n="auto", hint=shuffle_join_hint(small, bound, max_bytes))


def join_adaptive(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Sort-merge join whose oversized partitions Spark splits while it runs.

    Adaptive execution measures the shuffled partitions and splits those far
    above the median (``spark.sql.adaptive.skewJoin.*`` says how far); each
    slice of the fact meets the matching dimension partition. Raises an error
    when the session has this switched off.
    """
    for setting in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        if fact.sparkSession.conf.get(setting).lower() != "true":
            raise ValueError(f"an adaptive join needs {setting}")
    joined = fact.join(dim.hint("merge"), key, "left")
    return joined.select(*_enriched_order(fact, dim, key))


def unmatched_keys(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    amount: str = "amount",
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Fact keys with no dimension row: ``key``, ``rows``, ``revenue``.

    NULL is an unmatched key because it matches nothing. When the distinct
    dimension keys have a proven small bound they are broadcast and the fact
    is filtered with an anti-join before anything is shuffled, so only the
    unmatched rows are aggregated. Otherwise the fact is first reduced to one
    row per key (the partial aggregation also absorbs hot keys) and then
    anti-joined to the dimension's keys.
    """
    dim_keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    totals = [F.count(F.lit(1)).alias("rows"), F.sum(F.col(amount)).alias("revenue")]
    if broadcast_size_bound(dim.select(key)) <= max_broadcast_bytes:
        orphans = fact.join(F.broadcast(dim_keys), key, "left_anti")
        return orphans.groupBy(key).agg(*totals).select(key, "rows", "revenue")
    per_key = fact.groupBy(key).agg(*totals)
    return per_key.join(dim_keys, key, "left_anti").select(key, "rows", "revenue")


# Purchases enriched with their customers' columns; every join strategy returns these rows.
ENRICHED_PURCHASES_SQL = """
SELECT p.id, p.customer_id, p.amount, p.event_ts, p.day, c.segment, c.signup_date
FROM purchases p LEFT JOIN customers c ON p.customer_id = c.customer_id
"""

# The customer dimension with customer 0 repeated once per salt 0..15.
REPLICATED_CUSTOMERS_SQL = """
SELECT customer_id, segment, signup_date,
       CAST(unnest(CASE WHEN customer_id = 0 THEN range(0, 16) ELSE [0] END) AS INTEGER) AS salt
FROM customers
"""

# Purchase customer ids that match no customer, with rows and revenue.
UNMATCHED_KEYS_SQL = """
SELECT customer_id, COUNT(*) AS rows, SUM(amount) AS revenue
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = p.customer_id)
GROUP BY customer_id
"""
