import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from saltmarsh.llm import exact
from saltmarsh.llm.components import connected_components
from saltmarsh.llm.exact import CuckooIndex, drop_copies, find_copies
from saltmarsh.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links
from tests.llm.corpus import frame, odd_rows, words


def test_cuckoo_index_keeps_live_digests_through_growth():
    rng = random.Random(3)
    index, model = CuckooIndex(buckets=2), {}
    for step in range(6000):
        digest = hashlib.sha256(str(rng.randrange(3000)).encode()).digest()
        if digest in model:
            assert index.find(digest) == model.pop(digest)
            assert index.delete(digest) and not index.delete(digest)
        else:
            assert index.find(digest) is None
            index.insert(digest, step)
            model[digest] = step
    assert dict(index.items()) == model


def brute_copies(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append(r)
    return {
        text: (min(g, key=lambda r: (-len(r[1] or ""), r[0]))[0], len(g)) for text, g in groups.items()
    }


def test_copies_match_brute_force(spark):
    rows = find_copies(frame(spark).withColumn("digest", F.lit(1))).collect()
    assert len(rows) == len(odd_rows())
    expected, by_id = brute_copies(odd_rows()), {r[0]: re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in odd_rows()}
    for r in rows:
        text = by_id[r.doc_id]
        assert (r.keep_id, r.group_size) == expected[text]
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert sum(r.kept for r in rows) == len(expected)
    kept = drop_copies(frame(spark))
    assert kept.columns == frame(spark).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(k for k, _ in expected.values())
    assert find_copies(frame(spark, [])).count() == 0


def simhash_by_hand(text, n=4):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(w[i : i + n]) for i in range(max(1, len(w) - n + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def reach(fingerprints, distance):
    """Smallest key reachable from each key, comparing every pair."""
    low = {k: k for k in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, x in fingerprints.items():
            for b, y in fingerprints.items():
                if (x ^ y).bit_count() <= distance and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_a_bounded_index_merges_all_copies(spark, monkeypatch):
    docs = [(i, words(3, i % 23), None, None, None) for i in range(300)]
    whole = sorted(tuple(r) for r in find_copies(frame(spark, docs)).collect())
    monkeypatch.setattr(exact, "HELD", 4)
    assert sorted(tuple(r) for r in find_copies(frame(spark, docs)).collect()) == whole
    assert {r[4] for r in whole} == {13, 14} and sum(r[5] for r in whole) == 23


def test_the_longest_of_equal_texts_stays_under_a_repeated_key(spark):
    docs = [(key, text, None, None, None) for key in (5, None) for text in (f"a {key}", f"a   {key}", f"a  {key}")]
    kept = drop_copies(frame(spark, docs)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a   None"), (5, "a   5")]


def test_near_duplicates_match_brute_force(spark):
    rows = near_duplicates(frame(spark)).collect()
    assert len(rows) == len(odd_rows())
    expected = {r[0]: simhash_by_hand(r[1] or "") for r in odd_rows() if len(r[1] or "") < 10_000}
    got = {r.doc_id: r.bits % (1 << 64) for r in rows}
    assert all(got[k] == v for k, v in expected.items())
    low = reach(got, 4)
    assert all(r.component_id == low[r.doc_id] for r in rows)
    kept = drop_near_duplicates(frame(spark))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(low.values()))
    assert near_duplicates(frame(spark, [])).count() == 0


def test_different_texts_stay_under_null_and_repeated_keys(spark):
    a, b, c, d, e = (words(200, 50 + i) for i in range(5))
    texts = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, c + " end"), (None, d), (8, e), (None, e)]
    rows = [(i, t, None, None, None) for i, t in texts]
    bits = {t: simhash_by_hand(t) for _, t in texts}
    assert (bits[c] ^ bits[c + " end"]).bit_count() <= 4
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(frame(spark, rows)).collect()]
    near_c = [x for x in kept if x[1].startswith(c)]
    assert len(near_c) == 1 and near_c[0][0] == 7
    assert sorted((x for x in kept if x not in near_c), key=str) == sorted([(None, a), (None, b), (7, d), (8, e)], key=str)


def test_fingerprint_counts_long_texts_in_blocks(monkeypatch):
    text = words(1000, 9)
    whole = fingerprint(text)
    monkeypatch.setattr("saltmarsh.llm.simhash.BLOCK", 64)
    assert fingerprint(text) == whole == simhash_by_hand(text)


def test_links_keep_every_component_connected(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(bits)[:12]:
        for _ in range(40):
            bits.add(centre ^ sum(1 << i for i in rng.sample(range(64), rng.randrange(1, 7))))
    values = np.array(sorted(bits), np.uint64)
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "bits long")
    links = near_links(rows)
    pairs = links.collect()
    assert all((r.a % (1 << 64) ^ r.b % (1 << 64)).bit_count() <= 4 for r in pairs)
    signed = {int(v) - (1 << 64) * (int(v) >> 63): int(v) for v in values}
    low = reach(signed, 4)
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {k: got.get(k, k) for k in signed} == low


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)}
