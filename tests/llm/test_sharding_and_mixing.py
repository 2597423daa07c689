import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from saltmarsh.llm import mixing
from saltmarsh.llm.mixing import mix_sources, source_targets, word_count
from saltmarsh.llm.sharding import assign_shards, jump_shard
from tests.llm.corpus import frame, odd_rows


def test_growing_moves_rows_only_into_the_new_shard(spark):
    ids = spark.range(20_000)
    for n in (1, 16, 100):
        rows = ids.select(jump_shard(F.col("id"), n).alias("a"), jump_shard(F.col("id"), n + 1).alias("b")).collect()
        assert {r.a for r in rows} == set(range(n))
        moved = [r for r in rows if r.a != r.b]
        assert all(r.b == n for r in moved)
        assert len(moved) == pytest.approx(20_000 / (n + 1), rel=0.25)
        assert max(Counter(r.a for r in rows).values()) < 2 * 20_000 / n


def test_slots_are_gapless_and_all_columns_pass(spark):
    docs = frame(spark).withColumn("shard", F.lit("an older column"))
    rows = assign_shards(docs, shards=3).collect()
    assert len(rows) == len(odd_rows())
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r[0], r[1]) for r in odd_rows())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(frame(spark, [])).count() == 0


def water_fill(sizes, weights, share, most):
    """Reshare the excess over the caps until no target is above its own."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, target = share * sum(sizes.values()), set(order), {}
    while True:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > most * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over


def test_targets_match_resharing_by_hand(spark):
    sizes = {None: 10, "a": 100, "b": 900, "B": 400, "ä": 50, "c": 3000}
    rows = spark.createDataFrame([(k, v) for k, v in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == pytest.approx(water_fill(sizes, (3, 1, 2), 1.5, 2.0))


def test_mix_meets_targets_and_is_repeatable(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 > 0, F.lit("hot")).otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        (F.pmod(F.xxhash64("id"), F.lit(200)) + 1).alias("size"),
        F.lit(1.0).alias("target"),
    )
    rows = mix_sources(docs).collect()
    assert len(rows) == 6000
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())


def test_preferred_documents_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'s' AS source", "10L AS size", "IF(id % 2 = 0, 3.0D, 1.0D) AS liking")
    rows = mix_sources(docs, share=0.5, preference="liking").collect()
    even = sum(r.copies for r in rows if r.doc_id % 2 == 0)
    assert sum(r.copies for r in rows) == 2000
    assert even == pytest.approx(1500, rel=0.1)


def test_mix_of_odd_rows(spark):
    docs = frame(spark).withColumn("size", word_count())
    rows = mix_sources(docs).collect()
    assert len(rows) == len(odd_rows())
    counted = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in odd_rows()}
    assert all(r.size == counted[r.doc_id] for r in rows)
    assert mix_sources(frame(spark, []).withColumn("size", F.lit(1))).count() == 0


def test_documents_without_a_rank_are_spread_over_buckets(spark, monkeypatch):
    seen, place = [], mixing.with_running_total
    monkeypatch.setattr(mixing, "with_running_total", lambda rows, *a: seen.append(rows) or place(rows, *a))
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('s', id % 3) AS source", "10L AS size")
    assert mixing.mix_sources(docs).where("copies = 2").count() >= 1000
    assert max(r["count"] for r in seen[0].groupBy("source", mixing.BUCKET).count().collect()) < 50


def test_the_mix_repeats_no_text_more_than_twice_under_null_and_repeated_ids(spark):
    # Half of the documents share an id or have none.
    docs = [(None if i % 4 == 0 else i - i % 4 % 2, f"text {i} " + "word " * (i % 9), None, "ab"[i % 2], None) for i in range(80)]
    docs += docs[:5]
    taken = Counter(r.text for r in mixing.mixed(frame(spark, docs)).collect())
    assert max(taken.values()) == 2
    words = {t: len(t.split()) for _, t, *_ in docs}
    total = sum(words.values())
    assert abs(sum(words[t] * n for t, n in taken.items()) - 1.5 * total) <= 0.05 * total
