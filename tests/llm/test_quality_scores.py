import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from saltmarsh.llm.quality import FactorisationMachine, features, fit, held_out, keep_good, train, with_scores
from tests.llm.corpus import frame, odd_rows, words


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    size = features("")[0].max() + 1
    model = FactorisationMachine(0.3, rng.normal(0, 0.2, size), rng.normal(0, 0.2, (size, 4)))
    for text in ("", "One two, three two.\nFour", words(80, 4)):
        at, x = features(text)
        z = model.bias + sum(model.linear[i] * v for i, v in zip(at, x))
        for a in range(len(at)):
            for b in range(a):
                z += float(model.pairs[at[a]] @ model.pairs[at[b]]) * x[a] * x[b]
        assert model.score(text) == pytest.approx(1 / (1 + np.exp(-z)))


def labelled(n=1500):
    """Invented texts: good ones are prose, bad ones repeat a few words among symbols."""
    rng = random.Random(6)
    rows = []
    for i in range(n):
        good = rng.random() < 0.7
        text = words(60, i) if good else " ".join(rng.choice(["$$$", "win", "click", "!!!", "w1a"]) for _ in range(60))
        rows.append((i, text, int(good)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = spark.createDataFrame(labelled(), "doc_id long, text string, quality int")
    docs, labels = rows.drop("quality"), rows.select("doc_id", "quality")
    model = train(docs, labels, "doc_id", "text", "quality")
    scored = with_scores(docs, model, "doc_id", "text").join(labels, "doc_id").where(held_out(F.col("doc_id"))).collect()
    assert len(scored) > 200
    assert sum((r.score >= 0.3) == bool(r.quality) for r in scored) / len(scored) > 0.98
    kept = keep_good(docs.withColumn("score", F.lit("an older column")), labels)
    assert kept.columns == ["doc_id", "text", "score"]
    assert kept.count() == pytest.approx(sum(q for *_, q in labelled()), rel=0.03)


def test_labels_of_held_out_documents_are_never_learned(spark):
    rows = spark.createDataFrame(labelled(400), "doc_id long, text string, quality int")
    turned = rows.withColumn("quality", F.when(held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    a, b = (train(rows.drop("quality"), r.select("doc_id", "quality"), "doc_id", "text", "quality") for r in (rows, turned))
    assert a.bias == b.bias and (a.linear == b.linear).all() and (a.pairs == b.pairs).all()


def test_odd_rows_and_missing_labels(spark):
    none = spark.createDataFrame([(5, None), (None, 1)], "doc_id long, quality int")
    model = train(frame(spark), none, "doc_id", "text", "quality")
    scores = with_scores(frame(spark), model, "doc_id", "text").collect()
    assert len(scores) == len(odd_rows()) and all(0 <= r.score <= 1 for r in scores)
    assert keep_good(frame(spark), none).count() == len(odd_rows())
    assert keep_good(frame(spark, []), none).count() == 0


def test_one_kind_of_label_answers_its_share():
    rows = [features(words(10, i)) for i in range(5)]
    assert fit(rows, np.ones(5)).score("any text") > 0.99
    assert fit(rows, np.zeros(5)).score("any text") < 0.01
