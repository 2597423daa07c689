import pytest
from pyspark.sql import functions as F

from saltmarsh.operators import layout
from saltmarsh.sources.lake import read_table

ROOT = "file:/lake/raw/purchases"


def human(n):
    for unit in ("B", "KB", "MB", "GB", "TB"):
        if n < 1024:
            return f"{n:.1f} {unit}"
        n /= 1024
    return f"{n:.1f} PB"


def test_small_file_report_against_python(spark, sf_small):
    listing = read_table(spark, sf_small, "file_listing").collect()
    per_day = {}
    for r in listing:
        if not r.path.startswith(ROOT + "/") or not r.path.rsplit("/", 1)[-1].endswith(".parquet"):
            continue
        days = [seg[4:] for seg in r.path.split("/") if seg.startswith("day=")]
        if not days:
            continue
        files, size = per_day.get(days[0], (0, 0))
        per_day[days[0]] = (files + 1, size + r.length)
    files = layout.data_files(read_table(spark, sf_small, "file_listing"), ROOT)
    got = layout.small_file_report(files).collect()
    assert [r.day for r in got] == sorted(per_day)
    for r in got:
        n, size = per_day[r.day]
        assert (r.files, r.bytes) == (n, size)
        assert r.total_h == human(size) and r.avg_h == human(size / n)
        assert r.small == (size / n < 8 * 1024 * 1024)


def test_small_partition_boundary(spark):
    inv = spark.createDataFrame(
        [(f"{ROOT}/day=a/x.parquet", 8388607), (f"{ROOT}/day=b/x.parquet", 8388608)], "path string, length long"
    )
    flagged = [r.day for r in layout.small_file_partitions(layout.data_files(inv, ROOT)).collect()]
    assert flagged == ["a"]


def test_compaction_plan_batches(spark, sf_small):
    files = layout.data_files(read_table(spark, sf_small, "file_listing"), ROOT)
    plan = layout.compaction_plan(files, target_bytes=200_000)
    small = files.where((F.col("length") < layout.SMALL_FILE_BYTES) & F.col("day").isNotNull())
    assert plan.select("path").distinct().count() == plan.count() == small.count()
    days = plan.groupBy("day").agg(F.sum("length").alias("bytes"), F.max("batch").alias("last")).collect()
    assert all(r.last < max(1, -(-r.bytes // 200_000)) for r in days)
    batches = plan.groupBy("day", "batch", "batch_files", "batch_bytes").agg(F.sum("length").alias("b"), F.count(F.lit(1)).alias("n"))
    assert all((r.b, r.n) == (r.batch_bytes, r.batch_files) for r in batches.collect())


def bfs_reach(edges):
    out = {}
    nodes = {s for s, _ in edges}
    adj = {}
    for s, t in edges:
        adj.setdefault(s, set()).add(t)
    for src in nodes:
        frontier, seen, hops = {src}, {}, 0
        while frontier:
            hops += 1
            nxt = set()
            for node in frontier:
                for t in adj.get(node, ()):
                    if t not in seen:
                        seen[t] = hops
                        nxt.add(t)
            frontier = nxt
        for t, h in seen.items():
            out[(src, t)] = h
    return out
