import datetime as dt

import pytest
from pyspark.sql import functions as F

from saltmarsh.functions import (
    bucket_amount,
    customer_segment,
    due_at,
    human_bytes,
    model_family,
    model_type,
    parse_utc_text,
    partition_value,
    percent_half_up,
    utc_date,
    uniform_value,
)
from saltmarsh.functions.time import iso_utc_text


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "n,shown",
    [(0, "0.0 B"), (1023, "1023.0 B"), (1024, "1.0 KB"), (1280, "1.2 KB"), (1024**5, "1.0 PB"), (1536, "1.5 KB"),
     (3 * 1024**3 + 1024**3 // 4, "3.2 GB"), (1024**6, "1024.0 PB")],
)
def test_human_bytes(spark, n, shown):
    assert one(spark, human_bytes("v"), n, "v long") == shown


@pytest.mark.parametrize(
    "amount,label",
    [(None, "unknown"), (-1.0, "low"), (19.99, "low"), (20.0, "mid"), (99.99, "mid"), (100.0, "high"),
     (float("nan"), "high"), (50000.0, "high")],
)
def test_bucket_bounds(spark, amount, label):
    assert one(spark, bucket_amount("v"), amount, "v double") == label


@pytest.mark.parametrize(
    "name,family,kind",
    [("a_optimized", "a", "optimized"), ("a", "a", "baseline"), ("a_optimized_v2", "a_v2", "baseline"),
     ("optimized_baseline", "optimized", "baseline"), ("x_baseline", "x", "baseline"), ("A_OPTIMIZED", "A_OPTIMIZED", "baseline")],
)
def test_model_variant(spark, name, family, kind):
    df = spark.createDataFrame([(name,)], "n string")
    row = df.select(model_family("n").alias("f"), model_type("n").alias("t")).first()
    assert (row.f, row.t) == (family, kind)


@pytest.mark.parametrize(
    "part,whole,pct",
    [(1, 8, 12.5), (1, 800, 0.13), (1, 3, 33.33), (2, 3, 66.67), (0, 5, 0.0), (5, 5, 100.0), (1, 0, None),
     (123456789, 1234567890123, 0.01)],
)
def test_percent_half_up_is_exact(spark, part, whole, pct):
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    assert df.select(percent_half_up("p", "w").alias("x")).first().x == pct


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-09-24T00:25:03.621684+00:00", dt.datetime(2025, 9, 24, 0, 25, 3, 621684)),
        ("2025-09-24 00:25:03.621684", dt.datetime(2025, 9, 24, 0, 25, 3, 621684)),
        ("2025-09-24T23:59:59+00:00", dt.datetime(2025, 9, 24, 23, 59, 59)),
        ("2025-09-24T01:00:00.5+02:00", dt.datetime(2025, 9, 23, 23, 0, 0, 500000)),
        ("not a time", None),
        (None, None),
    ],
)
def test_parse_utc_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(iso_utc_text(parse_utc_text("t")).alias("x")).first().x
    if expected is None:
        assert got is None
    else:
        assert got == expected.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01T23:30:00+00:00",), ("2024-01-02T00:00:00+00:00",)], "t string")
    ts = parse_utc_text("t")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r.d for r in df.select(utc_date(ts).alias("d")).collect()]
        due = df.select(iso_utc_text(due_at(utc_date(ts))).alias("x")).first().x
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert due == "2024-01-02T01:00:00.000000+00:00"


def test_partition_value(spark):
    df = spark.createDataFrame(
        [("file:/lake/raw/purchases/day=2025-09-30/part-1.parquet",), ("file:/lake/raw/purchases/x.parquet",),
         ("file:/lake/raw/purchases/day=D/hour=01/day=E/f.parquet",), ("s3://b/day=/f.parquet",)],
        "path string",
    )
    assert [r.d for r in df.select(partition_value("path").alias("d")).collect()] == ["2025-09-30", None, "D", ""]


def test_segment_and_uniform_values(spark):
    df = spark.range(0, 1000)
    rows = df.select(customer_segment("id").alias("s"), uniform_value("id", 0, 200, 42, "amount").alias("u")).collect()
    assert rows[0].s == "VIP" and rows[2].s == "STD" and sum(r.s == "VIP" for r in rows) == 200
    assert all(0 <= r.u < 200 for r in rows)
    again = df.select(uniform_value("id", 0, 200, 42, "amount").alias("u")).collect()
    assert [r.u for r in rows] == [r.u for r in again]
    assert F is not None


def test_composite_key_skips_nulls(spark):
    from saltmarsh.functions import composite_key

    df = spark.createDataFrame([(1, 0), (None, 0), (2, None)], "a long, b int")
    assert [r.k for r in df.select(composite_key("a", "b").alias("k")).collect()] == ["1_0", "0", "2"]


def test_days_before_and_offsets(spark):
    from saltmarsh.functions import days_before, offset_timestamp

    df = spark.createDataFrame([(dt.date(2025, 10, 8), 1799, 90)], "d date, n int, s int")
    row = df.select(
        days_before("d", "n").alias("back"),
        iso_utc_text(offset_timestamp(due_at("d", 0, 0), "s")).alias("later"),
    ).first()
    assert row.back == dt.date(2025, 10, 8) - dt.timedelta(days=1799)
    assert row.later == "2025-10-08T00:01:30.000000+00:00"
