"""A factorisation machine that scores text quality.

Features are hashed words, statistics of the text's structure, and its length.
Besides a weight per feature, every pair of features interacts through the
product of two short vectors. With ``v`` the vectors and ``x`` the values, all
pairs together cost linear time: half of (sum of v x) squared minus the sum of
the squares of v x.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm.storage import documents
from saltmarsh.sources.lake import read_table

# Places for hashed words; the text's statistics follow them.
WORDS = 1 << 12
RANK = 8
# Labelled documents the model is fitted on, at most about this many. Scores cover all documents.
MAX_TRAINING_ROWS = 12_000
BATCH = 256
THRESHOLD = 0.3

_KINDS = np.zeros((256, 6), np.float64)
for _column, _bytes in enumerate(
    (b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" \t\r\x0b\x0c", b"\n", b".,;:'\"!?()-", b"#$%&*+/<=>@[\\]^_`{|}~")
):
    _KINDS[list(_bytes), _column] = 1
STATISTICS = 6 + 8


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features; an empty text has statistics only."""
    import zlib

    raw = text.encode()
    words = raw.lower().split()
    n, size = max(1, len(words)), max(1, len(raw))
    distinct: dict[bytes, int] = {}
    for w in words:
        distinct[w] = distinct.get(w, 0) + 1
    counts = np.fromiter(distinct.values(), np.float64, len(distinct))
    places = np.fromiter((zlib.crc32(w) % WORDS for w in distinct), np.int64, len(distinct))
    hashed = np.bincount(places, counts, WORDS) if len(words) else np.zeros(WORDS)
    used = np.flatnonzero(hashed)
    values = np.log1p(hashed[used])
    values /= max(1e-9, math.sqrt(float(values @ values)))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KINDS / size
    lines = raw.split(b"\n")
    repeated = sum(a == b for a, b in zip(words, words[1:]))
    more = [
        1.0,
        math.log1p(len(raw)) / 10,
        len(distinct) / n,
        float(counts.max()) / n if len(words) else 0.0,
        repeated / n,
        len(set(lines)) / len(lines),
        min(2.0, size / n / 10),
        min(2.0, n / len(lines) / 50),
    ]
    statistics = np.concatenate((np.sqrt(shares), more))
    return np.append(used, WORDS + np.arange(STATISTICS)), np.append(values, statistics)


@dataclass
class FactorisationMachine:
    """Weights ``bias``, ``linear`` (one per feature) and ``pairs`` (a short vector per feature)."""

    bias: float
    linear: np.ndarray
    pairs: np.ndarray

    def score(self, text: str) -> float:
        """Probability that the text is of good quality."""
        at, x = features(text)
        vx = self.pairs[at] * x[:, None]
        z = self.bias + self.linear[at] @ x + 0.5 * float((vx.sum(axis=0) ** 2).sum() - (vx**2).sum())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 600, seed: int = 5) -> FactorisationMachine:
    """Minimise the logistic loss with Adam over batches of sparse rows.

    With one kind of label, or none, the model answers that label's share.
    """
    share = float(labels.mean()) if len(labels) else 1.0
    size = WORDS + STATISTICS
    rng = np.random.default_rng(seed)
    model = [np.array([math.log((share + 1e-3) / (1 - share + 1e-3))]), np.zeros(size), rng.normal(0, 0.05, (size, RANK))]
    if not 0 < share < 1:
        return FactorisationMachine(float(model[0][0]), model[1], np.zeros((size, RANK)))
    first, second = [np.zeros_like(m) for m in model], [np.zeros_like(m) for m in model]
    for step in range(1, steps + 1):
        rate = 0.02 / (1 + 4 * step / steps)
        batch = rng.integers(len(rows), size=BATCH)
        x = np.zeros((len(batch), size))
        for i, r in enumerate(batch):
            x[i, rows[r][0]] = rows[r][1]
        bias, linear, pairs = model
        vx, squares = x @ pairs, x * x
        z = bias + x @ linear + 0.5 * ((vx**2).sum(axis=1) - squares @ (pairs**2).sum(axis=1))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]) / len(batch)
        slopes = [
            np.array([error.sum()]),
            x.T @ error + 1e-5 * linear,
            x.T @ (error[:, None] * vx) - pairs * (squares.T @ error)[:, None] + 1e-4 * pairs,
        ]
        for m, g, a, b in zip(model, slopes, first, second):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            m -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(model[0][0]), model[1], model[2])


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> FactorisationMachine:
    """Fit on labelled documents that are not held out, at most about ``MAX_TRAINING_ROWS``.

    The rows are those with the lowest hashes of their ids, so reruns agree. Only their features reach the driver.
    """
    known = labels.select(F.col(key).alias("__id"), F.col(label).cast("double").alias("label"))
    known = known.where(~held_out(F.col("__id")) & F.col("label").isNotNull())
    total = known.count()
    if total > MAX_TRAINING_ROWS:
        most = int((MAX_TRAINING_ROWS / total) * (1 << 32))
        known = known.where(F.shiftrightunsigned(F.xxhash64("__id"), 32) < F.lit(most))
    # A few thousand pairs of numbers.
    sample = docs.join(F.broadcast(known), F.col(key) == F.col("__id")).select(F.xxhash64("__id", text).alias("o"), text, "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array([a.astype("<i4").tobytes() for a, _ in found], pa.binary()),
                    pa.array([x.astype("<f4").tobytes() for _, x in found], pa.binary()),
                ],
                names=["o", "label", "at", "x"],
            )

    rows = sample.mapInArrow(run, "o long, label double, at binary, x binary").toArrow().sort_by("o")
    pairs = [
        (np.frombuffer(a.as_py(), "<i4"), np.frombuffer(x.as_py(), "<f4").astype(np.float64))
        for a, x in zip(rows.column("at"), rows.column("x"))
    ]
    return fit(pairs, rows.column("label").to_numpy())


def with_scores(docs: DataFrame, model: FactorisationMachine, key: str, text: str) -> DataFrame:
    """``key`` and ``score`` for every row. Null texts count as empty."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.score(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:1], pa.array(scores, pa.float64())], names=[key, "score"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, key, text, "quality"))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [model.value.score(t.as_py() or "") >= threshold for t in batch.column(names.index(text))]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's text for quality as ``labels.quality`` marks it.

    One labelled document in five is held out of the training, so that the
    scores can be judged on it. A score of 0.3 or more predicts good quality.
    """
    docs = documents(spark, root)
    scored = with_scores(docs, train(docs, read_table(spark, root, "labels"), "doc_id", "text", "quality"), "doc_id", "text")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
