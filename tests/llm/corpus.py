"""Small invented corpora for the tests of the text operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n, seed, vocabulary=400):
    """Made-up prose of ``n`` words."""
    rng = random.Random(seed)
    return " ".join("w" + str(rng.randrange(vocabulary)) + "aeiou"[rng.randrange(5)] for _ in range(n))


def odd_rows():
    """Copies, near copies, null and empty texts, ties, repeated rows, null columns and a very long text."""
    base = words(300, 1)
    texts = [
        base,
        base,
        base.replace(" ", "  "),
        base + " end",
        base.upper(),
        words(120, 2),
        words(60, 3) + "\n" + base[200:900] + "\n" + words(50, 4),
        None,
        "",
        " \t\n",
        "one",
        "ünï çödé 𝄞 text with « signs » and more",
        words(30_000, 5),
        words(40, 6),
    ]
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 3}" if i % 5 else None, None) for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], rows[7]]


def frame(spark, rows=None, partitions=3):
    rows = odd_rows() if rows is None else rows
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions) if rows else spark.createDataFrame([], SCHEMA)
