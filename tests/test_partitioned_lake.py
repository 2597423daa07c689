"""Jobs read a lake whose purchases are day folders exactly as one stored as single files."""

import shutil
import tempfile

import pytest

from saltmarsh.plans import jobs
from saltmarsh.sources.lake import read_table
from tests.helpers import assert_same_bag

TABLES = ["customers", "purchases_restated", "job_runs", "file_listing", "lineage_log", "table_loads", "slo_targets"]


@pytest.fixture(scope="module")
def lake(spark, data_dir):
    root = tempfile.mkdtemp(prefix="saltmarsh-lake-")
    source = str(data_dir / "sf0.001")
    read_table(spark, source, "purchases").write.partitionBy("day").parquet(f"{root}/purchases")
    for name in TABLES:
        read_table(spark, source, name).write.parquet(f"{root}/{name}.parquet")
    yield root, source
    shutil.rmtree(root, ignore_errors=True)


@pytest.mark.parametrize(
    "job",
    [
        jobs.daily_sales,
        jobs.purchases_in_range,
        jobs.top_keys_pct,
        jobs.quality_by_day,
        jobs.parity_check,
        jobs.reprocess_range,
        jobs.stream_ingest_purchases,
        jobs.stream_daily_sales,
        jobs.compact_dataset,
    ],
    ids=lambda j: j.__name__,
)
def test_same_rows_on_both_layouts(spark, lake, job):
    root, source = lake
    assert_same_bag(job(spark, root), job(spark, source))


def test_range_read_prunes_day_folders(spark, lake, capsys):
    root, _ = lake
    jobs.purchases_in_range(spark, root).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(day" in plan
