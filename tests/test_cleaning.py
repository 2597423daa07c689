"""Cleaning purchases and the customer dimension."""

from saltmarsh.plans import cleaning
from saltmarsh.sources import schemas
from saltmarsh.sources.lake import read_table, scan_parquet
from tests.helpers import assert_same_bag

NAN, INF = float("nan"), float("inf")


def made_up_purchases(spark):
    rows = [
        "(1, 7, 5.0D, '2025-10-01', '2025-10-01')",
        "(1, 7, 5.0D, '2025-10-01', '2025-10-01')",
        "(1, 7, -6.0D, '2025-10-01', '2025-10-01')",
        "(2, NULL, NULL, NULL, '2025-10-01')",
        "(2, NULL, NULL, NULL, '2025-10-01')",
        "(3, 99, double('NaN'), '2025-10-01', '2025-10-02')",
        "(4, 8, double('-Infinity'), '2025-10-01', '2025-10-02')",
        "(5, 8, 1.0D, NULL, '2025-10-02')",
    ]
    sql = f"SELECT id, customer_id, amount, event_ts, day FROM VALUES {', '.join(rows)} AS t(id, customer_id, amount, event_ts, day)"
    found = spark.sql(sql)
    return found.select(*[found[f.name].cast(f.dataType) for f in schemas.PURCHASES])


def test_rejected_rows_keep_every_reason(spark, tmp_path):
    customers = spark.createDataFrame([(7, "VIP", None), (7, "STD", None), (8, None, None)], schemas.CUSTOMERS)
    out, log = str(tmp_path / "out"), str(tmp_path / "log")
    clean = cleaning.clean_purchases(spark, made_up_purchases(spark), customers, out, log)
    assert sorted((r["id"], r["amount"]) for r in clean.collect()) == [(1, -6.0), (1, 5.0)]
    rejected = {r["id"]: r["broken"] for r in cleaning.read_outcome(spark, out, "rejected").collect()}
    assert rejected == {
        2: ["no customer", "unknown customer", "no amount", "no event time"],
        3: ["unknown customer", "no amount"],
        4: ["no amount"],
        5: ["no event time"],
    }
    (entry,) = scan_parquet(spark, log).drop("cleaned_at").collect()
    assert entry.asDict() == {"input_rows": 8, "clean_rows": 2, "repeated_rows": 2, "rejected_rows": 4}


def test_cleaning_its_own_output_changes_nothing(spark, sf_tiny, tmp_path):
    purchases, customers = read_table(spark, sf_tiny, "purchases"), read_table(spark, sf_tiny, "customers")
    log = str(tmp_path / "log")
    once = cleaning.clean_purchases(spark, purchases, customers, str(tmp_path / "a"), log)
    rejected = cleaning.read_outcome(spark, str(tmp_path / "a"), "rejected").drop("broken")
    assert_same_bag(once.unionByName(rejected), purchases.distinct())
    twice = cleaning.clean_purchases(spark, once, customers, str(tmp_path / "b"), log)
    assert_same_bag(twice, once)
    last = scan_parquet(spark, log).orderBy("cleaned_at").collect()[-1]
    assert last["repeated_rows"] == last["rejected_rows"] == 0 and last["clean_rows"] == once.count()


def test_customer_rows_are_merged_and_conflicts_reported(spark, tmp_path):
    rows = [(1, " vip"), (1, "VIP"), (1, None), (2, "VIP"), (2, "Std "), (3, None), (4, "gold"), (4, "std"), (5, "ſtd")]
    customers = spark.createDataFrame([(i, s, None) for i, s in rows], schemas.CUSTOMERS)
    merged = cleaning.conform_customers(customers, str(tmp_path / "conflicts"))
    assert sorted((r["customer_id"], r["segment"], r["source_rows"]) for r in merged.collect()) == [
        (1, "VIP", 3),
        (2, None, 2),
        (3, None, 1),
        (4, "STD", 2),
        (5, None, 1),
    ]
    conflicts = scan_parquet(spark, str(tmp_path / "conflicts")).collect()
    assert {r["customer_id"]: r["conflict"] for r in conflicts} == {2: "contradicting", 4: "unknown", 5: "unknown"}
