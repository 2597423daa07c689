"""Exact duplicates through a cuckoo-filter index.

Documents are equal when their texts agree after white space is deleted. Each
task keeps the digests it has seen in a cuckoo filter: two possible buckets of
four entries each, one short tag per entry. A tag that matches is only a hint;
the bucket also holds the full digest, which settles it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltmarsh.llm.storage import documents, stored

SLOTS = 4
MAX_KICKS = 500
# Digests that a task's index holds while it reads unordered rows, at about 450 bytes each.
HELD = 1 << 18


class CuckooIndex:
    """Live digests with a value each: ``find``, ``insert`` and ``delete``.

    Digests are bytes of at least 12 random bytes (a cryptographic hash). When
    an insertion finds no room, the table doubles and is rebuilt from the
    digests it stores, so no digest is ever lost.
    """

    def __init__(self, buckets: int = 64):
        self._resize_to(buckets)

    def _resize_to(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = [bytearray() for _ in range(buckets)]
        self.entries: list[list[tuple]] = [[] for _ in range(buckets)]

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = digest[0]
        first = int.from_bytes(digest[1:7], "little") & self.mask
        return tag, first, first ^ ((tag + 1) * 0x5BD1E995 & self.mask)

    def _locate(self, digest: bytes) -> tuple[int, int] | None:
        tag, *buckets = self._places(digest)
        for b in buckets:
            if tag in self.tags[b]:
                for i, (found, _) in enumerate(self.entries[b]):
                    if found == digest:
                        return b, i
        return None

    def find(self, digest: bytes):
        """The digest's value, or None."""
        at = self._locate(digest)
        return None if at is None else self.entries[at[0]][at[1]][1]

    def delete(self, digest: bytes) -> bool:
        """Remove the digest; False when it was not there."""
        at = self._locate(digest)
        if at is None:
            return False
        del self.tags[at[0]][at[1]], self.entries[at[0]][at[1]]
        return True

    def insert(self, digest: bytes, value) -> None:
        """Add a digest that is not in the index."""
        tag, b, other = self._places(digest)
        if len(self.tags[b]) >= SLOTS > len(self.tags[other]):
            b = other
        item = (digest, value)
        for kick in range(MAX_KICKS):
            self.tags[b].append(tag)
            self.entries[b].append(item)
            if len(self.tags[b]) <= SLOTS:
                return
            out = kick % SLOTS
            tag, item = self.tags[b].pop(out), self.entries[b].pop(out)
            b ^= (tag + 1) * 0x5BD1E995 & self.mask
        stored_items = [*self.items(), item]
        self._resize_to(2 * (self.mask + 1))
        for x in stored_items:
            self.insert(*x)

    def items(self) -> Iterator[tuple]:
        for bucket in self.entries:
            yield from bucket


def _better(a: tuple, b: tuple) -> bool:
    """Whether row ``a`` stays rather than ``b``: more code points, then the smaller key, nulls last."""
    return (-a[0], a[1] is None, a[1] or 0, a[2]) < (-b[0], b[1] is None, b[1] or 0, b[2])


def _merging(held: int):
    """A task's function that merges rows of equal digests into the row that stays and the number it stands for.

    The index holds at most ``held`` digests: when one more comes, its rows are
    handed on and deleted. With ordered digests, one is enough to merge them all.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, live, done = CuckooIndex(), 0, []

        def rows(schema: pa.Schema) -> pa.RecordBatch:
            columns = zip(*done) if done else [[] for _ in schema]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for digest, points, key, row, n in zip(*(c.to_pylist() for c in batch.columns)):
                best = index.find(digest)
                if best is not None:
                    index.delete(digest)
                    first = (points, key, row) if _better((points, key, row), best) else best[:3]
                    index.insert(digest, (*first, best[3] + n))
                    continue
                if live == held:
                    for old, value in list(index.items()):
                        done.append((old, *value))
                        index.delete(old)
                    live = 0
                index.insert(digest, (points, key, row, n))
                live += 1
            if done:
                yield rows(batch.schema)
                done.clear()
        if live:
            items = list(index.items())
            for i in range(0, len(items), 10_000):
                done = [(old, *value) for old, value in items[i : i + 10_000]]
                yield rows(batch.schema)

    return merge


def without_space(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; null becomes empty."""
    out = F.coalesce(text, F.lit(""))
    for space in " \n\t\r\x0b\x0c":
        out = F.replace(out, F.lit(space))
    return out


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``text_sha256``, ``points``, ``keep_id``, ``group_size``, ``kept``.

    Of equal texts, the one with the most code points before white space was
    deleted stays, then the smallest key. Of repeated rows exactly one stays.
    Null texts count as empty; other columns are ignored. ``points`` is the
    number of code points before white space was deleted.

    Tasks first merge what they read, so a group of copies sends few rows per
    task to the shuffle however large it is.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.unhex(F.sha2(without_space(F.col(text)), 256)).alias("digest"),
            F.char_length(body).cast("long").alias("points"),
            F.col(key).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            F.lit(1).cast("long").alias("n"),
        ),
        "digests",
    )
    merged = rows.mapInArrow(_merging(HELD), rows.schema).repartition("digest").sortWithinPartitions("digest")
    merged = merged.mapInArrow(_merging(1), rows.schema)
    groups = merged.select("digest", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("n").alias("group_size"))
    return rows.join(groups, "digest").select(
        F.col("id").alias(key),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "points",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns.

    Rows are matched by key, text and length, as rows with one key may differ in white space.
    """
    own = lambda digest, points: F.concat_ws(":", digest, points)
    kept = find_copies(docs, key, text).where("kept").select(F.col(key).alias("__id"), own("text_sha256", "points").alias("__digest"))
    points = F.char_length(F.coalesce(F.col(text), F.lit("")))
    return rows_of(docs.withColumn("__sum", own(F.sha2(without_space(F.col(text)), 256), points)), kept, key, "__digest", "__sum")


def rows_of(docs: DataFrame, kept: DataFrame, key: str, digest: str, own: str) -> DataFrame:
    """Rows of ``docs`` whose (key, ``own``) is in ``kept`` as (``__id``, ``digest``), each pair once."""
    match = F.col(key).eqNullSafe(F.col("__id")) & (F.col(own) == F.col(digest))
    once = Window.partitionBy(key, own).orderBy(F.lit(1))
    found = docs.join(kept, match, "left_semi").withColumn("__once", F.row_number().over(once))
    return found.where("__once = 1").drop("__once", own)


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, apart from white space, and which of each group stays."""
    return find_copies(documents(spark, root)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
