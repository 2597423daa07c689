import datetime
import hashlib
import random
import re
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from saltmarsh.llm.pseudonyms import FORMATS, ROUNDS, SECRET_SETTING, permuted, pseudonymise, pseudonymise_documents
from saltmarsh.llm.syncmers import INNER, KEPT, RUN, likeness, sketch, with_anchors, with_sketch
from tests.llm.corpus import frame, odd_rows, words

# All personal data below is made up for these tests.
VALUES = {
    "card": ["4539 1488 0343 6467", "4539148803436467", "3782-822463-10005"],
    "day": ["1984-02-29", "31/12/1999", "01.03.2001"],
    "email": ["jo.bloggs+news@example.org", "a@b.example"],
    "address": ["192.168.10.254"],
    "phone": ["+44 20 7946 0958", "(555) 010-4477", "555-010-4477", "+4915550104477"],
    "social": ["219-09-9999"],
    "secret": ["d41d8cd98f00b204e9800998ecf8427e"],
}
# These look alike, but fail their format's check.
WRONG = ["4539 1488 0343 6468", "2023-02-30", "300.1.1.1", "version 1.2.3", "in 1999", "12345"]


def replaced(spark, texts, secret="k"):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: r for r in pseudonymise(docs, secret).collect()}


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))


def luhn(value):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", value))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_feistel_rounds_permute_every_value(spark):
    every = spark.range(7 * 10 * 3).select(F.array(F.col("id") % 7, F.floor(F.col("id") / 7) % 10, F.floor(F.col("id") / 70)).alias("x"))
    sizes = F.array(F.lit(7), F.lit(10), F.lit(3))
    rows = every.select("x", permuted(F.col("x"), sizes, F.lit("key")).alias("y")).collect()
    assert {tuple(r.x) for r in rows} == {tuple(r.y) for r in rows}
    assert sum(r.x == r.y for r in rows) < 20


def permuted_by_hand(state, sizes, key):
    state = list(state)
    for turn in range(ROUNDS):
        others = ".".join(str(x) for i, x in enumerate(state) if i % 2 != turn % 2)
        for i in range(turn % 2, len(state), 2):
            digest = hashlib.sha256(f"{key}|{len(state)}|{turn}|{i}|{others}".encode()).hexdigest()
            state[i] = (state[i] + int(digest[:14], 16)) % sizes[i]
    return state


def test_social_security_numbers_stay_valid_and_different(spark):
    rng = random.Random(6)
    areas = [a for a in range(1, 900) if a != 666]
    parts = {(rng.choice(areas), rng.randrange(1, 100), rng.randrange(1, 10_000)) for _ in range(1500)}
    parts = sorted(parts | {(1, 1, 1), (899, 99, 9999), (665, 1, 1), (667, 1, 1)})
    expected = []
    for area, group, serial in parts:
        moved = permuted_by_hand((areas.index(area), group - 1, serial - 1), (898, 99, 9999), "k|social")
        expected.append(f"{areas[moved[0]]:03}-{moved[1] + 1:02}-{moved[2] + 1:04}")
    found = replaced(spark, ["{:03}-{:02}-{:04}".format(*p) for p in parts])
    assert [found[i].text for i in range(len(parts))] == expected
    assert len(set(expected)) == len(parts) and all(re.fullmatch(FORMATS["social"], x) for x in expected)


def test_the_secret_comes_from_the_session(spark, tmp_path):
    spark.createDataFrame([(1, "call 555-010-4477")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    run = lambda: pseudonymise_documents(spark, str(tmp_path)).first()["text"]
    drawn = {run() for _ in range(4)}
    spark.conf.set(SECRET_SETTING, "made up for the test")
    try:
        kept = {run() for _ in range(2)}
    finally:
        spark.conf.unset(SECRET_SETTING)
    assert len(drawn) == 4 and len(kept) == 1


def test_values_keep_their_format_and_stay_linked(spark):
    values = [v for group in VALUES.values() for v in group]
    texts = [f"Before ({v}), after." for v in values] + [f"{v} again {v}" for v in values]
    rows = replaced(spark, texts)
    for i, v in enumerate(values):
        found = re.fullmatch(r"Before \((.*)\), after\.", rows[i].text)[1]
        assert found != v and rows[i].replaced == 1, v
        assert rows[i + len(values)].text == f"{found} again {found}"
        if v not in VALUES["secret"] + VALUES["address"]:
            assert shape(found) == shape(v)
        if v in VALUES["card"]:
            assert luhn(found)
    days = [rows[values.index(v)].text[8:18] for v in VALUES["day"]]
    forms = ["%Y-%m-%d", "%d/%m/%Y", "%d.%m.%Y"]
    assert [datetime.datetime.strptime(d, f).year for d, f in zip(days, forms)] == [1984, 1999, 2001]
    address = rows[values.index("192.168.10.254")].text[8:-9]
    assert all(0 <= int(x) < 256 for x in address.split("."))
    other = replaced(spark, texts, "another key")
    assert sum(other[i].text != rows[i].text for i in range(len(values))) >= len(values) - 1


def test_different_days_get_different_pseudonyms(spark):
    first = datetime.date(2023, 1, 1)
    days = [str(first + datetime.timedelta(i)) for i in range(365)]
    rows = replaced(spark, days)
    assert sorted(r.text for r in rows.values()) == days


def test_other_text_stays(spark):
    texts = [*WRONG, *(r[1] for r in odd_rows())]
    rows = replaced(spark, texts)
    assert [rows[i].text for i in range(len(texts))] == texts
    assert all(r.replaced == 0 for r in rows.values())
    assert pseudonymise(frame(spark, []), "k").count() == 0
    assert pseudonymise(frame(spark).withColumn("replaced", F.lit("x")), "k").columns == [*frame(spark).columns, "replaced"]


def anchors(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: [tuple(a) for a in r.anchors] for r in with_anchors(docs).collect()}


def test_anchors_depend_on_their_own_characters_only(spark):
    middle = words(200, 3) + "é𝄞\n" * 9
    before = "one 𝄞 three "
    found = anchors(spark, [middle, before + middle + " four"])
    moved = {(p - len(before), h) for p, h in found[1]}
    assert set(found[0]) <= moved
    assert all(p < 0 or p > len(middle) - RUN for p, _ in moved - set(found[0]))
    # Of four random runs, the smallest is at an edge half of the time.
    assert len(found[0]) == pytest.approx(len(middle) / 2, rel=0.15)
    places = [-1, *(p for p, _ in found[0]), len(middle) - RUN + 1]
    assert all(b - a <= RUN - INNER for a, b in zip(places, places[1:]))


def test_short_texts_stay_like_their_edited_version(spark):
    rows = []
    for n in range(5, 21):
        for seed in range(10):
            text, following = words(n, 100 * n + seed, 10_000), words(n, -100 * n - seed - 1, 10_000)
            half = len(text) // 2
            rows.append((text, text[: len(text) - half] + following[:half], following))
    docs = spark.createDataFrame(rows, "text string, edited string, following string")
    for name in docs.columns:
        docs = with_anchors(docs, name, name)
    own, edited, following = (sketch(F.col(c)) for c in docs.columns)
    got = docs.select(likeness(own, edited).alias("near_edited"), likeness(own, following).alias("near_next")).collect()
    assert len(got) == len(rows) and all(r.near_edited > r.near_next for r in got)


def test_likeness_follows_the_shared_part(spark):
    a, b, c = words(400, 1), words(400, 2), None
    half = " ".join(a.split()[:200] + b.split()[:200])
    pairs = [(a, a), (a, half), (a, b), (a, c), (c, ""), ("x", "y")]
    rows = with_sketch(with_sketch(spark.createDataFrame(pairs, "a string, b string"), "a", "p"), "b", "q")
    got = [r[0] for r in rows.select(likeness(F.col("p"), F.col("q"))).collect()]
    assert got[0] == 1 and got[1] == pytest.approx(1 / 3, abs=0.2) and got[3:] == [0, 1, 0]
    # Different texts of the same words have a few runs in common.
    own, other = ({h for _, h in anchors_by_hand(x)} for x in (a, b))
    assert got[2] == pytest.approx(len(own & other) / len(own | other), abs=0.03) and got[2] < 0.05


def test_odd_rows_have_anchors(spark):
    rows = with_anchors(frame(spark).withColumn("anchors", F.lit(1))).collect()
    assert len(rows) == len(odd_rows()) and all(r.anchors for r in rows)
    assert with_anchors(frame(spark, [])).count() == 0


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def anchors_by_hand(text):
    """Runs of ten characters whose smallest run of seven comes first or last."""
    inner = [signed(xxhash.xxh64(text[i : i + INNER].encode("utf-32-be"), seed=42).intdigest()) for i in range(len(text) - INNER + 1)]
    out = []
    for i in range(len(text) - RUN + 1):
        four = inner[i : i + RUN - INNER + 1]
        if min(four[0], four[-1]) <= min(four[1:-1]):
            first = xxhash.xxh64(struct.pack("<q", four[0]), seed=42).intdigest()
            out.append((i, xxhash.xxh64(struct.pack("<q", four[-1]), seed=first).intdigest() & 0xFFFFFFFF))
    return out


def test_anchors_equal_those_found_by_hand(spark):
    texts = [words(80, 4), "aaaaaaaaaaaaaaaa", "é𝄞x\n" * 20, "exactly 10"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in with_anchors(docs).collect():
        expected = anchors_by_hand(row.text)
        if expected:
            assert [(a["place"], a["hash"]) for a in row.anchors] == expected


def test_sketch_holds_the_smallest_distinct_hashes(spark):
    texts = [words(3000, 5), "abcdefghijkl " * 2000, words(40, 6), words(100, 7) * 50, "short", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in with_anchors(with_sketch(docs)).withColumn("same", sketch(F.col("anchors"))).collect():
        assert row.sketch == row.same == sorted({a["hash"] for a in row.anchors})[:KEPT]
