"""Dataset maintenance jobs: partitioned loads, restatements, reprocessing, compaction."""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saltmarsh.operators import joins, quality, sales
from saltmarsh.operators.sales import daily_sales_sql
from saltmarsh.operators.layout import SMALL_FILE_BYTES, TARGET_FILE_BYTES
from saltmarsh.plans.daily import read_daily_sales
from saltmarsh.session import cut_lineage, scratch_path
from saltmarsh.sources import schemas
from saltmarsh.sources.inventory import scan_file_inventory
from saltmarsh.sources.lake import scan_parquet
from saltmarsh.sources.sinks import overwrite_partitions, write_partitioned
from saltmarsh.functions.text import partition_value
from saltmarsh.functions.time import MICROS_PER_DAY


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Read a purchases dataset (any layout) with its declared schema, in column order."""
    return scan_parquet(spark, path, schemas.PURCHASES).select(*schemas.PURCHASES.fieldNames())


def write_purchases_by_day(batch: DataFrame, path: str) -> None:
    """Write a batch as ``day=YYYY-MM-DD`` folders, replacing only the batch's days.

    Rows are clustered by day with adaptive rebalancing, so a large day is
    split over several tasks and files while small days share tasks. Running
    the same batch again rewrites the same folders and doubles nothing; a
    stopped run leaves the previous folders in place because files become
    visible only at commit.
    """
    overwrite_partitions(batch.select(*schemas.PURCHASES.fieldNames()), path, ["day"], layout="rebalance")


def restated(current: DataFrame, batch: DataFrame, part: str = "day") -> DataFrame:
    """Rows of ``current`` outside the partitions ``batch`` holds, plus all of ``batch``.

    The batch's distinct partition values are dates, so the set is bounded by
    the calendar and is broadcast to filter ``current`` without a shuffle.
    """
    days = batch.select(part).distinct()
    kept = current.join(F.broadcast(days), part, "left_anti").select(*current.columns)
    return kept.unionByName(batch.select(*current.columns))


def restate_days(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Replace each re-delivered day of the dataset at ``path`` in full; keep other days.

    Only the batch's day folders are rewritten (dynamic partition overwrite),
    so applying the same batch twice gives the same dataset.
    """
    write_purchases_by_day(batch, path)
    return read_purchases(spark, path)


def reprocess_range(
    spark: SparkSession,
    purchases: DataFrame,
    customers: DataFrame,
    out_path: str,
    lo: str,
    hi: str,
) -> DataFrame:
    """Rebuild daily sales for event dates ``lo..hi`` and publish only that range.

    Late rows are delivered in later day partitions, so every partition is
    scanned; the date filter applies to ``event_date``. The tuned result is
    compared with the naive one (counts per date and segment, revenue per
    date) before publishing; on any mismatch nothing is written and an error
    is raised. Publishing replaces only the ``event_date`` folders in range;
    a date that has no sales any more is emptied.
    The tuned result (one row per date, segment and bucket) is checkpointed
    once so the check and the publish use the same rows. The facts are first
    limited by a plain ``event_ts`` range, which Parquet row-group statistics
    can use to skip data, and which keeps the naive job's Python rule to the
    rows in range.
    """
    in_range = F.col("event_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    facts = purchases.where(event_time_within(lo, hi))
    checked = cut_lineage(sales.daily_sales(facts, customers).where(in_range))
    plain = sales.daily_sales_plain(facts, customers).where(in_range)
    parity = quality.parity_check(plain, checked)
    bad = parity.where(~F.col("count_match") | ~F.col("revenue_match")).limit(1).count()
    if bad:
        raise ValueError(f"naive and tuned daily sales disagree for {lo}..{hi}; nothing published")
    write_partitioned(checked, out_path, ["event_date"], layout="cluster", dynamic=True)
    dates = checked.select("event_date").distinct()
    emptied = read_daily_sales(spark, out_path).where(in_range).select("event_date").distinct().join(dates, "event_date", "left_anti")
    # At most one per date of the range.
    for row in emptied.collect():
        checked.drop("event_date").limit(0).write.mode("overwrite").parquet(f"{out_path}/event_date={row.event_date}")
    return read_daily_sales(spark, out_path).where(in_range)


def event_time_within(lo: str, hi: str, ts: str = "event_ts"):
    """Predicate: the UTC date of ``ts`` lies in ``[lo, hi]``, as a plain range on ``ts``."""
    start = dt.date.fromisoformat(lo)
    stop = dt.date.fromisoformat(hi) + dt.timedelta(days=1)
    epoch = dt.date(1970, 1, 1)

    def micros(day):
        return F.timestamp_micros(F.lit((day - epoch).days * MICROS_PER_DAY))

    return (F.col(ts) >= micros(start)) & (F.col(ts) < micros(stop))


# Partition folder of a data file below the dataset's root, such as "/day=2025-10-01".
_FOLDER = r"((?:/[^/=]+=[^/]*)+)/[^/]*$"


def folder_files(spark: SparkSession, path: str) -> DataFrame:
    """``folder``, ``files`` and ``bytes`` of every partition folder that holds Parquet files."""
    folder = F.regexp_extract("path", _FOLDER, 1)
    return scan_file_inventory(spark, path).groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )


def folder_of(file_path: Column, levels: int) -> Column:
    """The last ``levels`` folders of a file's path, as ``_FOLDER`` finds them.

    It is computed for every row, where a regular expression takes far longer.
    """
    if levels == 0:
        return F.lit("")
    below = F.substring_index(file_path, "/", -levels - 1)
    return F.concat(F.lit("/"), F.substring_index(below, "/", levels))


def write_in_files(source: DataFrame, files: DataFrame, dst: str, cols: Sequence[str], dynamic: bool) -> int:
    """Write rows that were read from partition folders into a set number of files per folder.

    ``files`` has the wanted number of ``files`` per ``folder``; rows of other
    folders are left out. Every file is written by a task of its own, and the
    hash of a row picks its file. ``dynamic=True`` replaces only these folders
    at ``dst`` and keeps all others. Returns the largest number of files of a folder.
    """
    before = Window.orderBy("folder").rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("files").over(before), F.lit(0))
    plan = cut_lineage(files.select(F.col("folder").alias("__folder"), F.col("files").alias("__files"), first.alias("__first")))
    depth = F.length("__folder") - F.length(F.replace("__folder", F.lit("/"), F.lit("")))
    total, most, levels = plan.agg(F.sum("__files"), F.max("__files"), F.max(depth)).first()
    if joins.broadcast_size_bound(plan) <= joins.DEFAULT_MAX_BROADCAST_BYTES:
        plan = F.broadcast(plan)
    # Files are matched to rows by folder, which also tells null partitions apart.
    placed = source.withColumn("__folder", folder_of(F.col("_metadata.file_path"), levels or 0)).join(plan, "__folder")
    number = F.col("__first") + F.pmod(F.xxhash64(*source.columns), F.col("__files"))
    shaped = placed.repartitionById(int(total or 1), number.cast("int")).select(*source.columns)
    mode = "dynamic" if dynamic else "static"
    shaped.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*cols).parquet(dst)
    return most or 0


def merge_files(source: DataFrame, sizes: DataFrame, dst: str, cols: Sequence[str], target_bytes: int) -> None:
    """Write partition folders to ``dst`` anew, in files of about ``target_bytes``.

    ``source`` was read from the folders in ``sizes`` (see ``folder_files``). A
    folder of B bytes gets B / target files, rounded and at least one. Merged
    rows compress better than fragments, so where the files come out much
    smaller than the target, that folder alone is written again, now by its
    measured size. Each time it gets fewer files, so this ends.
    """
    files = F.greatest(F.lit(1), F.round(F.col("bytes") / target_bytes)).cast("long")
    again = False
    while True:
        if write_in_files(source, sizes.select("folder", files.alias("files")), dst, cols, dynamic=again) <= 1:
            return
        written = folder_files(source.sparkSession, dst)
        small = (F.col("files") > 1) & (F.col("bytes") / F.col("files") < 0.6 * target_bytes)
        sizes, again = cut_lineage(written.where(small)), True
        if sizes.isEmpty():
            return


def compact_files(
    spark: SparkSession,
    src: str,
    dst: str,
    cols: Sequence[str] = ("day",),
    target_bytes: int = TARGET_FILE_BYTES,
    schema: StructType | None = None,
) -> DataFrame:
    """Rewrite a fragmented dataset partitioned by ``cols`` into files of about ``target_bytes``.

    Rows and values are unchanged; ``src`` is only read, and ``dst`` is
    replaced. Returns the compacted dataset as read back.
    """
    if dst.rstrip("/") == src.rstrip("/"):
        raise ValueError("compaction must write to a different path than its source")
    source = scan_parquet(spark, src, schema)
    merge_files(source, folder_files(spark, src), dst, list(cols), target_bytes)
    return scan_parquet(spark, dst, schema).select(*source.columns)


def unequal_partitions(a: DataFrame, b: DataFrame, part: str) -> DataFrame:
    """Values of ``part`` whose rows are not the same bag in ``a`` and ``b``.

    Bags are compared by their number of rows and the sums of two 64-bit hashes
    of each row, so nothing but one line per task and partition is shuffled.
    """
    cols = sorted(c for c in a.columns if c != part)
    missing = [F.col(c).isNull() for c in cols]

    def signed(df: DataFrame, sign: int) -> DataFrame:
        hashes = [F.xxhash64(F.lit(seed), *cols, *missing).cast("decimal(20,0)") * sign for seed in (1, 2)]
        return df.select(part, F.lit(sign).alias("n"), hashes[0].alias("h1"), hashes[1].alias("h2"))

    sums = signed(a, 1).unionAll(signed(b, -1)).groupBy(part).agg(*[F.sum(c).alias(c) for c in ("n", "h1", "h2")])
    return sums.where("n != 0 OR h1 != 0 OR h2 != 0").select(part)


def repair_small_files(
    spark: SparkSession,
    path: str,
    part: str = "day",
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
    schema: StructType = schemas.PURCHASES,
) -> DataFrame:
    """Rewrite the fragmented partitions of a dataset in place; all others keep their files.

    A partition is fragmented when it has several files of less than
    ``small_bytes`` on average. Its rows are merged in the shared scratch folder
    and compared with the dataset's as bags; on any difference an error is
    raised and nothing is replaced. A run that stops before the last step leaves
    the dataset as it was. Returns one row per partition: ``part``, ``rows``,
    ``files_before``, ``bytes_before``, ``files_after``, ``bytes_after`` and
    ``repaired``.
    """
    before = cut_lineage(folder_files(spark, path))
    fragmented = before.where((F.col("files") > 1) & (F.col("bytes") / F.col("files") < small_bytes))
    # One value per partition folder, so the list is as short as the folder listing.
    values = [r[0] for r in fragmented.select(partition_value("folder", part)).collect()]
    if values:
        rows = scan_parquet(spark, path, schema).where(F.col(part).cast("string").isin(values))
        staged = scratch_path(spark, "repaired")
        merge_files(rows, fragmented, staged, [part], target_bytes)
        merged = scan_parquet(spark, staged, schema)
        wrong = unequal_partitions(rows, merged, part).limit(1).collect()
        if wrong:
            raise ValueError(f"merged rows of {part}={wrong[0][0]} differ from the dataset's; nothing replaced")
        write_in_files(merged, folder_files(spark, staged), path, [part], dynamic=True)
    after = folder_files(spark, path)
    counts = scan_parquet(spark, path, schema).groupBy(part).agg(F.count(F.lit(1)).alias("rows"))
    value = partition_value("folder", part)
    layout = before.select(
        "folder", F.col("files").alias("files_before"), F.col("bytes").alias("bytes_before"), value.isin(values).alias("repaired")
    ).join(after.select("folder", F.col("files").alias("files_after"), F.col("bytes").alias("bytes_after")), "folder")
    kind = schema[part].dataType
    return (
        layout.withColumn(part, value.cast(kind))
        .join(counts, part)
        .select(part, "rows", "files_before", "bytes_before", "files_after", "bytes_after", "repaired")
    )


def compact_dataset(
    spark: SparkSession,
    src: str,
    dst: str,
    part: str = "day",
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """``compact_files`` for a ``day``-partitioned purchases dataset, with its declared schema."""
    compact_files(spark, src, dst, [part], target_bytes, schemas.PURCHASES)
    return read_purchases(spark, dst)


def side_by_side_daily_sales(
    purchases: DataFrame, batch: DataFrame, customers: DataFrame, part: str = "day"
) -> tuple[DataFrame, DataFrame]:
    """Daily sales before (a) and after (b) a restatement, from one pass.

    Rows outside the restated partitions count for both sides; old rows of
    restated partitions only for a, the batch only for b. One tagged input
    feeds one aggregation (one row per side, date, segment and bucket), which
    is checkpointed so both sides and every later comparison read it instead
    of scanning the facts again.
    """
    days = batch.select(part).distinct().withColumn("__side", F.lit("a"))
    old = purchases.join(F.broadcast(days), part, "left").select(*purchases.columns, F.coalesce("__side", F.lit("both")).alias("__side"))
    tagged = old.unionByName(batch.select(*purchases.columns).withColumn("__side", F.lit("b")))
    per_side = cut_lineage(sales.daily_sales(tagged, customers, extra_keys=("__side",)))
    a = per_side.where(F.col("__side").isin("both", "a"))
    b = per_side.where(F.col("__side").isin("both", "b"))

    def merge(df):
        return df.groupBy("event_date", "segment", "bucket").agg(
            F.sum("tx_count").alias("tx_count"), F.sum("revenue").alias("revenue")
        )

    return merge(a), merge(b)



# Every purchase row, as any rewrite of the dataset must return it.
ALL_PURCHASES_SQL = "SELECT * FROM purchases"

# Purchases with each re-delivered day replaced in full by the new delivery.
RESTATED_PURCHASES_SQL = """
SELECT * FROM purchases WHERE day NOT IN (SELECT day FROM purchases_restated)
UNION ALL
SELECT * FROM purchases_restated
"""

# Daily sales of event dates 2025-10-03..2025-10-06 over the restated purchases.
REPROCESSED_RANGE_SQL = f"""
WITH facts AS ({RESTATED_PURCHASES_SQL})
SELECT * FROM ({daily_sales_sql("facts")}) s
WHERE event_date BETWEEN DATE '2025-10-03' AND DATE '2025-10-06'
"""

# Counts per date and segment and revenue per date, before and after the restatement.
RESTATEMENT_PARITY_SQL = f"""
WITH facts AS ({RESTATED_PURCHASES_SQL}),
a AS ({daily_sales_sql("purchases")}),
b AS ({daily_sales_sql("facts")}),
ca AS (SELECT event_date, segment, SUM(tx_count) AS n FROM a GROUP BY ALL),
cb AS (SELECT event_date, segment, SUM(tx_count) AS n FROM b GROUP BY ALL),
ra AS (SELECT event_date, SUM(revenue) AS r FROM a GROUP BY ALL),
rb AS (SELECT event_date, SUM(revenue) AS r FROM b GROUP BY ALL),
pairs AS (
  SELECT COALESCE(ca.event_date, cb.event_date) AS event_date, COALESCE(ca.segment, cb.segment) AS segment,
         CAST(COALESCE(ca.n, 0) AS BIGINT) AS count_a, CAST(COALESCE(cb.n, 0) AS BIGINT) AS count_b
  FROM ca FULL OUTER JOIN cb
    ON ca.event_date IS NOT DISTINCT FROM cb.event_date AND ca.segment IS NOT DISTINCT FROM cb.segment
)
SELECT p.event_date, p.segment, count_a, count_b, count_a = count_b AS count_match,
       ra.r AS revenue_a, rb.r AS revenue_b,
       CASE WHEN ra.r IS NULL AND rb.r IS NULL THEN true
            ELSE COALESCE(abs(ra.r - rb.r) <= 1e-9 * greatest(abs(ra.r), abs(rb.r)), false) END AS revenue_match
FROM pairs p
LEFT JOIN ra ON p.event_date IS NOT DISTINCT FROM ra.event_date
LEFT JOIN rb ON p.event_date IS NOT DISTINCT FROM rb.event_date
"""
