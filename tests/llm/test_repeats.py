import random
from collections import Counter, defaultdict

import pytest

from saltmarsh.llm import suffixes
from saltmarsh.llm.passages import remove_passages
from saltmarsh.llm.suffixes import remove_strings, suffix_array
from tests.llm.corpus import frame, odd_rows, words


def copied_runs(sequences, window):
    """Per sequence, the runs covered by windows that start anywhere else too, comparing every window."""
    starts = Counter(s[i : i + window] for s in sequences for i in range(len(s) - window + 1))
    found = []
    for s in sequences:
        runs = []
        for i in range(len(s) - window + 1):
            if starts[s[i : i + window]] > 1:
                if runs and i <= runs[-1][1]:
                    runs[-1][1] = i + window
                else:
                    runs.append([i, i + window])
        found.append(runs)
    return found


def without(sequence, runs):
    gone = {i for a, b in runs for i in range(a, b)}
    return [x for i, x in enumerate(sequence) if i not in gone]


def repetitive_rows():
    """Invented texts with passages shared at many offsets and lengths, periodic texts, and overlaps."""
    rng = random.Random(8)
    shared = [words(rng.randrange(20, 160), 100 + i).split() for i in range(12)]
    texts = ["la " * 200, "la " * 34, "la " * 35, "a b c " * 60, "é" * 900, "é" * 100]
    for i in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            passage = rng.choice(shared)
            first = rng.randrange(len(passage))
            parts += words(rng.randrange(0, 50), rng.random()).split() + passage[first : rng.randrange(first, len(passage)) + 1]
        texts.append(" ".join(parts))
    return [(1000 + i, t, None, None, None) for i, t in enumerate(texts)]


@pytest.mark.parametrize("window", [35, 12])
def test_passages_match_brute_force(spark, window):
    rows = odd_rows() + repetitive_rows()
    split = [tuple((r[1] or "").encode().split()) for r in rows]
    expected = defaultdict(list)
    for r, own, runs in zip(rows, split, copied_runs(split, window)):
        kept = without(own, runs)
        expected[r[0]].append((b" ".join(kept).decode(), len(own), len(own) - len(kept), runs))
    got = defaultdict(list)
    for r in remove_passages(frame(spark, rows), window=window).collect():
        got[r.doc_id].append((r.kept_text, r.n_words, r.n_removed, r.spans))
    assert got == expected


@pytest.mark.parametrize("window", [400, 90])
def test_strings_match_brute_force(spark, window):
    rows = odd_rows() + repetitive_rows()
    raw = [(r[1] or "").encode() for r in rows]
    expected = defaultdict(list)
    for r, own, runs in zip(rows, raw, copied_runs(raw, window)):
        kept = bytes(without(own, runs))
        expected[r[0]].append((kept, len(own), len(own) - len(kept), runs))
    got = defaultdict(list)
    for r in remove_strings(frame(spark, rows), window=window).collect():
        got[r.doc_id].append((bytes(r.kept), r.n_bytes, r.n_removed, r.spans))
    assert got == expected


def test_no_task_compares_all_cells_of_a_common_string(spark, monkeypatch):
    compare, most = suffixes.equal_windows, 4

    def bounded(edges, cell):
        assert len(edges) <= most
        return compare(edges, cell)

    monkeypatch.setattr(suffixes, "equal_windows", bounded)
    monkeypatch.setattr(suffixes, "GROUP", most, raising=False)
    shared, rng = words(40, 77), random.Random(4)
    edge = lambda: "".join(rng.choice("abé©") for _ in range(rng.randrange(30)))
    texts = [edge() + shared + edge() for _ in range(150)]
    raw = [t.encode() for t in texts]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r.spans for r in remove_strings(frame(spark, rows), window=90).collect()}
    assert [got[i] for i in range(len(texts))] == copied_runs(raw, 90)


def test_nothing_comes_of_an_empty_table(spark):
    assert remove_passages(frame(spark, [])).count() == 0
    assert remove_strings(frame(spark, [])).count() == 0


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(2)
    for n in [*range(12), 50, 300]:
        for letters in (1, 2, 3, 20):
            for _ in range(5):
                symbols = [rng.randrange(letters) for _ in range(n)] + [-1]
                assert suffix_array(symbols) == sorted(range(n + 1), key=lambda i: symbols[i:])
