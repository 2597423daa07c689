"""Empty tables: totals are zero and grouped results are empty, never an error."""

from saltmarsh.operators import joins, profile, quality, runs, sales, sketches
from saltmarsh.sources import schemas


def test_empty_purchases(spark):
    purchases = spark.createDataFrame([], schemas.PURCHASES)
    customers = spark.createDataFrame([], schemas.CUSTOMERS)
    assert profile.row_count(purchases).first().row_count == 0
    share = profile.hot_key_share(purchases, "customer_id", 0).first()
    assert (share.key_rows, share.total_rows, share.share_pct) == (0, 0, 0.0)
    assert profile.fact_profile(purchases).first().hot_pct == 0.0
    assert profile.hottest_key(purchases, "customer_id").count() == 0
    assert profile.top_keys_pct(purchases, "customer_id").count() == 0
    assert joins.hot_key_candidates(purchases, "customer_id").count() == 0
    assert joins.join_salted(purchases, customers, "customer_id").count() == 0
    assert sales.daily_sales(purchases, customers).count() == 0
    assert sales.daily_sales(purchases, customers, strategy="preaggregate").count() == 0
    assert quality.quality_by_day(purchases, customers).count() == 0
    assert quality.quality_snapshot(purchases).first().row_count == 0
    assert sketches.heavy_hitters(purchases, "customer_id").count() == 0
