"""Each lake-level job against its plain-SQL statement, on the regular and the odd tables."""

import pytest

from saltmarsh.operators import  layout, profile
from saltmarsh.operators import quality, runs
from saltmarsh.plans import  jobs
from tests.helpers import assert_matches_sql

ORDERED = {
    jobs.rows_per_day: profile.ROWS_PER_DAY_SQL,
    jobs.files_per_partition: layout.FILES_PER_PARTITION_SQL,
    jobs.small_file_report: layout.SMALL_FILE_REPORT_SQL,
}


@pytest.mark.parametrize("job", list(ORDERED), ids=[j.__name__ for j in ORDERED])
def test_ordered_jobs_keep_their_order(spark, sf_small, job):
    assert_matches_sql(job(spark, sf_small), ORDERED[job], sf_small, ordered=True)


def test_customer_preview_order(spark, sf_small):
    assert_matches_sql(jobs.customer_preview(spark, sf_small), profile.CUSTOMER_PREVIEW_SQL, sf_small, ordered=True)
