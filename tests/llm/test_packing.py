import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from saltmarsh.llm import packing
from saltmarsh.llm.packing import WordIds, pack_pieces, plan_packing, token_pieces
from tests.llm.corpus import frame, odd_rows


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_plan(histogram, capacity):
    """Every piece has a place, places fill sequences from 0 without gaps; returns the number of sequences."""
    ranks, places = defaultdict(list), defaultdict(list)
    for length, rank, n, sequence, offset in plan_packing(histogram, capacity):
        ranks[length] += range(rank, rank + n)
        for i in range(n):
            places[sequence + i].append((offset, length))
    assert {v: sorted(r) for v, r in ranks.items()} == {v: list(range(n)) for v, n in histogram.items() if n}
    for stretch in places.values():
        at = 0
        for offset, length in sorted(stretch):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def test_plans_are_complete_and_tight():
    rng = random.Random(1)
    assert check_plan({}, 2048) == 0
    assert check_plan({2048: 5, 1: 3}, 2048) == 6
    assert check_plan({1025: 7}, 2048) == 7
    assert check_plan({683: 3, 682: 3, 1366: 2}, 2048) == 4
    for top in (2048, 700, 60):
        histogram = Counter(min(top, int(rng.lognormvariate(6, 1)) + 1) for _ in range(20_000))
        total = sum(v * n for v, n in histogram.items())
        assert check_plan(histogram, 2048) <= 1.002 * total / 2048 + 2


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    got = defaultdict(dict)
    for r in token_pieces(frame(spark), tokenizer_file(), capacity=256).collect():
        assert r.start == 256 * r.piece and r.length == len(r.ids) // 4
        got[r.doc_id][r.piece] = np.frombuffer(bytes(r.ids), "<u4").tolist()
    for doc_id, text, *_ in odd_rows():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = [got[doc_id][i] for i in range(len(got[doc_id]))]
        assert sum(pieces, []) == ids
        assert all(len(p) == 256 for p in pieces[:-1])


def test_packed_rows_fill_sequences(spark):
    pieces = token_pieces(frame(spark), tokenizer_file())
    rows = pack_pieces(pieces.withColumnRenamed("ids", "offset")).collect()
    assert len(rows) == pieces.count()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for stretch in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(stretch)])]
        assert [o for o, _ in sorted(stretch)] == ends[:-1] and ends[-1] <= 2048
    assert pack_pieces(token_pieces(frame(spark, []), tokenizer_file())).count() == 0


def test_ids_of_words_merged_together_equal_the_tokenizers():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as f:
        words = WordIds(f.read())
    rng = random.Random(3)
    signs = [chr(c) for c in range(33, 0x250)] + [" "] * 80 + ["'s", "'ll", "the", "ing"] * 10
    texts = ["".join(rng.choice(signs) for _ in range(60)) for _ in range(500)]
    texts += ["ΑΣ ΣΑΣ İstanbul a\u0301 x\xa0y 中文 \x1c z \x85 q\tw", "", " \n ", "a" * 300]
    for text, ids in zip(texts, words.encode(pa.array(texts))):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packed_rows_keep_their_own_ids(spark):
    pieces = token_pieces(frame(spark), tokenizer_file(), capacity=64)
    packed = pack_pieces(pieces, capacity=64)
    whole = lambda df: sorted((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in df.collect())
    assert whole(packed) == whole(pieces)


def test_slices_hold_every_row_once(monkeypatch):
    monkeypatch.setattr(packing, "SLICE", 10)
    texts = ["abc", None, "defghi", "j", "k" * 50, "", "l" * 9, "m", "n"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(9)), pa.array(texts)], names=["a", "b"])
    found = [s.column(1).to_pylist() for s in packing.slices(batch)]
    assert found == [["abc", None, "defghi", "j"], ["k" * 50], ["", "l" * 9, "m"], ["n"]]
