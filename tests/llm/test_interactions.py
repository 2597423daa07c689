import random
import re
from itertools import permutations

import numpy as np

from saltmarsh.llm import interactions
from tests.llm.corpus import frame, odd_rows, words


def fails(text):
    """Filters A to D by their definitions."""
    body = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", body)
    out = set()
    if len(found) < 200:
        out.add("A")
    if 100 * len(set(found)) < 50 * len(found):
        out.add("B")
    if 100 * len(re.findall("[A-Z]", body)) > 2 * len(body):
        out.add("C")
    if re.search(r"[#$%&*|]", body):
        out.add("D")
    return out


def audited_by_hand(docs, labels):
    """Apply every order to every document."""
    judged = []
    for i, (doc, text, _, source, _) in enumerate(docs):
        copies = [(d is None, d, k) for k, (d, t, *_) in enumerate(docs) if (t or "") == (text or "")]
        first = min(copies, key=lambda x: (x[0], x[1] or 0, x[2]))[2]
        judged.append((source or "", fails(text) | (set() if i == first else {"E"}), *labels.get(doc, (0, 0))))
    rows = {}
    for part in {j[0] for j in judged}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            for step, f in enumerate(order, 1):
                gone = [j for j in left if f in j[1]]
                left = [j for j in left if f not in j[1]]
                failing = [j for j in judged if j[0] == part and f in j[1]]
                shapley[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    len(failing) - len(gone),
                    sum(j[1] == {f} for j in failing),
                    sum(j[2] == 1 for j in gone),
                    sum(j[3] == 1 for j in gone),
                    f,
                ]
        for key, row in rows.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return sorted((*k, *v) for k, v in rows.items())


def audit(spark, docs, labels):
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    cells = interactions.failure_cells(interactions.text_failures(frame(spark, docs)), known)
    return sorted(tuple(r) for r in interactions.filter_interactions(cells).collect())


def test_equals_applying_every_order(spark):
    rng = random.Random(4)
    docs = []
    for i in range(150):
        text = words(rng.choice([10, 199, 200, 260]), rng.randrange(40), vocabulary=rng.choice([30, 4000]))
        text = text.upper() if rng.random() < 0.2 else text
        docs.append((i, text + " #" * (rng.random() < 0.3), None, rng.choice(["a", "b", None]), None))
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 150, 2)}
    assert audit(spark, docs, labels) == audited_by_hand(docs, labels)


def test_null_empty_and_repeated_rows(spark):
    docs = [*odd_rows(), (None, words(250, 1), None, "src1", None), (None, None, None, None, None)]
    labels = {0: (1, 0), 2: (1, 1), 7: (0, None)}
    assert audit(spark, docs, labels) == audited_by_hand(docs, labels)
    assert audit(spark, [], {}) == []


def test_survivors_of_every_set_of_filters():
    cells = np.random.default_rng(2).integers(0, 50, (16, 2))
    states = interactions.survivors(cells)
    for applied in range(16):
        assert (states[applied] == sum(cells[m] for m in range(16) if not m & applied)).all()
