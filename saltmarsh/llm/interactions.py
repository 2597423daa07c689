"""How text filters interact: what each removes in every order of application.

A document falls into one cell: the set of filters it fails. All orders of n
filters pass through the same 2^n sets of applied filters, so the audit visits
these sets in Gray-code order, which switches one filter at a time. Each cell
counts how many of its filters are active; documents survive while it is 0.
The survivors of every set are stored, and each step of each order is the
difference of two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm.storage import documents, stored
from saltmarsh.sources.lake import read_table

# The filters of ``text_failures``, in the order of their bits; the last one marks copies.
FILTERS = "ABCDE"
SIGNS = set(b"#$%&*|")
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
COUNTS = ("documents", "good", "toxic")


def failures(text: str) -> int:
    """Bits of the filters A to D that a text fails.

    A: under 200 words; B: under half of the words are different; C: over 2% of
    the characters are capital letters A to Z; D: holds one of ``#$%&*|``.
    """
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _UPPER))
    failed = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 2 * len(text),
        any(sign in raw for sign in SIGNS),
    )
    return sum(bit << i for i, bit in enumerate(failed))


def text_failures(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``key``, ``part``, ``mask`` (see ``failures``) and ``digest`` of the text, per row; null texts are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, digests = [], []
            for value in batch.column(2):
                body = value.as_py() or ""
                masks.append(failures(body))
                digests.append(hashlib.sha256(body.encode()).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(masks, pa.int32()), pa.array(digests, pa.binary())],
                names=[key, "part", "mask", "digest"],
            )

    columns = docs.select(F.col(key), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text))
    return columns.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, part string, mask int, digest binary")


def failure_cells(rows: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents per ``part`` and ``mask``, with those labelled good and toxic.

    To the masks of ``text_failures`` it adds the bit of filter E: the text
    equals one with a smaller key. Of equal texts all but one fail it, so the
    cells are counted with every row failing and the first rows are moved over;
    copies are never joined with each other. Null keys come last, and of
    repeated rows one is the first.
    """
    copy = 1 << (len(FILTERS) - 1)
    known = labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key"))
    known = known.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    seen = rows.join(known, rows[key] == known["__key"], "left").select(
        F.col(key).isNull().alias("last"),
        F.col(key).alias("key"),
        "part",
        "mask",
        F.coalesce("good", F.lit(False)).cast("int").alias("good"),
        F.coalesce("toxic", F.lit(False)).cast("int").alias("toxic"),
        "digest",
    )
    # One row per text and kind of document; the smallest key may be in any of them.
    kinds = seen.groupBy("digest", "part", "mask", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("last", "key")).alias("key")
    )
    kinds = stored(kinds, "kinds")
    firsts = kinds.groupBy("digest").agg(
        F.min(F.struct("key", "part", "mask", "good", "toxic")).alias("first"),
    )
    first = firsts.select("first.part", "first.mask", "first.good", "first.toxic", F.lit(1).cast("long").alias("n"))
    moved = first.select("part", (F.col("mask") + copy).alias("mask"), "good", "toxic", (-F.col("n")).alias("n"))
    every = kinds.select("part", (F.col("mask") + copy).alias("mask"), "good", "toxic", "n")
    return (
        every.unionAll(first)
        .unionAll(moved)
        .groupBy("part", "mask")
        .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )


def survivors(cells: np.ndarray) -> np.ndarray:
    """What survives every set of applied filters, from counts per cell.

    Both arrays have 2^n rows, one per set of filters, and any further axes.
    """
    size = len(cells)
    masks = np.arange(size)
    active = np.zeros(size, np.int64)
    states = np.empty_like(cells)
    now, applied = cells.sum(axis=0), 0
    states[0] = now
    for step in range(1, size):
        bit = step & -step
        failing = (masks & bit) > 0
        if applied & bit:
            active[failing] -= 1
            now = now + cells[failing & (active == 0)].sum(axis=0)
        else:
            now = now - cells[failing & (active == 0)].sum(axis=0)
            active[failing] += 1
        applied ^= bit
        states[applied] = now
    return states


def order_steps(filters: str = FILTERS) -> list[tuple[str, int, int, int]]:
    """All orders of the filters, step by step: order, step, filters applied before, this filter's bit."""
    out = []
    for order in permutations(range(len(filters))):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            out.append((name, step, before, 1 << i))
            before |= 1 << i
    return out


def filter_interactions(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The audit: one row per ``part``, order of filters and step, from ``failure_cells``."""
    size, count = 1 << len(filters), len(filters)
    filled = [F.sum(F.when(F.col("mask") == m, F.col(c)).otherwise(0)) for m in range(size) for c in COUNTS]
    table = cells.groupBy("part").agg(F.array(*filled).alias("cells"))
    steps = order_steps(filters)
    before, bit = (np.array([s[i] for s in steps]) for i in (2, 3))
    # Weight of a set in the sum over all orders: in so many of them exactly its filters come first.
    orders_of = np.array([factorial(n := m.bit_count()) * factorial(max(count - 1 - n, 0)) for m in range(size)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat in zip(batch.column(0), batch.column(1)):
                states = survivors(np.array(flat.as_py(), np.int64).reshape(size, len(COUNTS)))
                removed = states[before] - states[before | bit]
                alone = (states[0] - states[bit])[:, 0]
                everything = size - 1
                only = states[everything ^ bit, 0] - states[everything, 0]
                total = {}
                for b in (1 << i for i in range(count)):
                    sets = np.array([m for m in range(size) if not m & b])
                    total[b] = int((orders_of[sets] * (states[sets, 0] - states[sets | b, 0])).sum())
                columns = [
                    pa.array([part.as_py()] * len(steps), pa.string()),
                    pa.array([s[0] for s in steps], pa.string()),
                    pa.array([s[1] for s in steps], pa.int32()),
                    states[before | bit, 0],
                    removed[:, 0],
                    alone - removed[:, 0],
                    only,
                    removed[:, 1],
                    removed[:, 2],
                    np.array([total[b] for b in bit.tolist()]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    longs = ", ".join(f"{n} long" for n in names[3:])
    return table.mapInArrow(run, f"part string, filter_order string, step int, {longs}")


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source's documents in every order, and what good text it costs."""
    return filter_interactions(failure_cells(text_failures(documents(spark, root)), read_table(spark, root, "labels")))
