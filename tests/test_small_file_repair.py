"""Repairing fragmented days in place."""

import os

import pytest
from pyspark.sql import functions as F

from saltmarsh.plans import datasets
from saltmarsh.sources.lake import read_table
from tests.helpers import assert_same_bag


def files_of(path):
    return {d: {f: os.path.getsize(f"{path}/{d}/{f}") for f in os.listdir(f"{path}/{d}") if f.endswith(".parquet")} for d in os.listdir(path) if "=" in d}


@pytest.fixture
def dataset(spark, sf_small, tmp_path):
    """Purchases with one file on some days and many on the others."""
    path = str(tmp_path / "purchases")
    purchases = read_table(spark, sf_small, "purchases")
    tidy = F.col("day") < F.lit("2025-09-27").cast("date")
    purchases.where(tidy).repartition(1).write.partitionBy("day").parquet(path)
    purchases.where(~tidy).repartition(20).write.mode("append").partitionBy("day").parquet(path)
    return path, purchases


def test_only_fragmented_days_are_rewritten(spark, dataset):
    path, purchases = dataset
    before = files_of(path)
    report = {f"day={r['day']}": r for r in datasets.repair_small_files(spark, path).collect()}
    after = files_of(path)
    assert_same_bag(datasets.read_purchases(spark, path), purchases)
    assert set(report) == set(before) == set(after) and len(report) == 14
    for day, row in report.items():
        assert row["repaired"] == (len(before[day]) > 1)
        assert (row["files_before"], row["bytes_before"]) == (len(before[day]), sum(before[day].values()))
        assert (row["files_after"], row["bytes_after"]) == (len(after[day]), sum(after[day].values()))
        assert len(after[day]) == 1
        assert (before[day] == after[day]) == (not row["repaired"])
    counts = {f"day={r['day']}": r["count"] for r in purchases.groupBy("day").count().collect()}
    assert {d: r["rows"] for d, r in report.items()} == counts
    # A second run finds nothing to do.
    again = datasets.repair_small_files(spark, path).collect()
    assert not any(r["repaired"] for r in again) and files_of(path) == after


def test_large_days_get_several_files(spark, dataset):
    path, purchases = dataset
    datasets.repair_small_files(spark, path, small_bytes=5_000, target_bytes=10_000)
    assert_same_bag(datasets.read_purchases(spark, path), purchases)
    for day, sizes in files_of(path).items():
        if day >= "day=2025-09-27":
            assert len(sizes) > 1 and sum(s < 5_000 for s in sizes.values()) <= 1


def test_nothing_is_replaced_when_rows_differ(spark, dataset, monkeypatch):
    path, _ = dataset
    before = files_of(path)
    merge = datasets.merge_files
    # Loses a row on purpose.
    monkeypatch.setattr(datasets, "merge_files", lambda rows, *a: merge(rows.where("id != 3"), *a))
    with pytest.raises(ValueError, match="nothing replaced"):
        datasets.repair_small_files(spark, path)
    assert files_of(path) == before


def test_bags_tell_repeats_and_nulls_apart(spark):
    schema = "id long, a long, b long, day string"
    rows = [(1, 1, None, "x"), (1, 1, None, "x"), (2, None, 1, "x"), (3, 3, 3, "y"), (4, 4, 4, None)]
    whole = spark.createDataFrame(rows, schema)
    assert datasets.unequal_partitions(whole, spark.createDataFrame(rows[::-1], schema), "day").count() == 0
    fewer = spark.createDataFrame([*rows[1:], (2, 1, None, "y")], schema)
    assert sorted(r[0] for r in datasets.unequal_partitions(whole, fewer, "day").collect()) == ["x", "y"]
    swapped = spark.createDataFrame([rows[0], rows[0], (2, 1, None, "x"), *rows[3:]], schema)
    assert [r[0] for r in datasets.unequal_partitions(whole, swapped, "day").collect()] == ["x"]


def test_rows_find_their_folder_without_a_regular_expression(spark, dataset):
    path, _ = dataset
    source = datasets.read_purchases(spark, path)
    folder = datasets.folder_of(F.col("_metadata.file_path"), 1)
    assert {r[0] for r in source.select(folder).distinct().collect()} == {r["folder"] for r in datasets.folder_files(spark, path).collect()}
    paths = spark.createDataFrame([("file:/a/x=1/b/day=1/hour=__HIVE_DEFAULT_PARTITION__/f.parquet",)], "path string")
    assert paths.select(datasets.folder_of(F.col("path"), 2)).first()[0] == "/day=1/hour=__HIVE_DEFAULT_PARTITION__"
    assert paths.select(datasets.folder_of(F.col("path"), 0)).first()[0] == ""
