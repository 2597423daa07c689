"""Near duplicates by multi-index hashing of SimHash fingerprints.

Fingerprints are cut into segments. If two differ in at most ``distance`` bits,
then in some segment they differ in no more than that segment's share of the
bits. So each fingerprint is filed under its own value of every segment, and
looks up all values within that segment's radius; what it meets there is
checked on the complete distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm.components import connected_components
from saltmarsh.llm.exact import rows_of
from saltmarsh.llm.storage import documents, stored

SHINGLE = 4
DISTANCE = 4
SEGMENTS = 3
# Shingles whose bits are counted at once; bounds memory for very long texts.
BLOCK = 1 << 17


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles (XXH64, seed 42)."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), BLOCK):
        a, b = starts[i : i + BLOCK].tolist(), ends[i : i + BLOCK].tolist()
        hashes = np.array([digest(joined[x:y], 42) for x, y in zip(a, b)], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(total * 2 > len(ends)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle: int = SHINGLE) -> DataFrame:
    """``key`` and ``bits`` (the fingerprint as a signed 64-bit number) per row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=[key, "bits"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, bits long")


def segment_plan(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """``(first bit, width, radius)`` per segment, with radii that miss no pair.

    If every segment differed in more bits than its radius, the whole distance
    would be at least the sum of (radius + 1), which is ``distance + 1``.
    """
    radii = [(distance + 1 + i) // segments - 1 for i in range(segments)][::-1]
    edges = [64 * i // segments for i in range(segments + 1)]
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii) if r >= 0]


def _links(first: np.ndarray, entries: np.ndarray, visitors: np.ndarray, distance: int) -> Iterator[tuple]:
    """Links that connect all of one bucket that is connected, without listing all pairs."""
    while len(entries):
        queue, entries = [entries[:1]], entries[1:]
        while queue and len(entries) + len(visitors):
            x = queue.pop()[0]
            near = np.bitwise_count(entries ^ x) <= distance
            if near.any():
                yield x, entries[near]
                queue += np.split(entries[near], near.sum())
                entries = entries[~near]
            if x in first:
                near = np.bitwise_count(visitors ^ x) <= distance
                if near.any():
                    yield x, visitors[near]
                    queue += np.split(visitors[near], near.sum()) if len(entries) else []
                    visitors = visitors[~near]


def near_links(fingerprints: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Links ``a``, ``b`` between distinct ``bits`` at most ``distance`` apart.

    Not every such pair is listed, but all that are connected stay connected.
    """
    looked_up = []
    for number, (low, width, radius) in enumerate(segment_plan(distance, segments)):
        masks = [sum(1 << i for i in flip) for n in range(radius + 1) for flip in combinations(range(width), n)]
        own = F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << width) - 1))
        value = F.col("own").bitwiseXOR(F.col("mask"))
        looked_up.append(
            fingerprints.select("bits", own.alias("own"), F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask"))
            .select((value * segments + number).alias("bucket"), (F.col("mask") == 0).alias("entry"), "bits")
        )
    rows = looked_up[0]
    for more in looked_up[1:]:
        rows = rows.unionAll(more)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = [batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy().view(np.uint64)]
            if held is not None:
                columns = [np.concatenate(x) for x in zip(held, columns)]
            if not len(columns[0]):
                continue
            # The last bucket may go on in the next batch.
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            held = [x[cut:] for x in columns]
            yield from bucket_links(*[x[:cut] for x in columns])
        if held is not None:
            yield from bucket_links(*held)

    def bucket_links(bucket: np.ndarray, entry: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(bucket):
            return
        starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        ends = np.append(starts[1:], len(bucket))
        members = np.add.reduceat(entry.astype(np.int64), starts)
        a, b = [], []
        # Entries come first in a bucket. With a single one, its links are a plain comparison.
        one = members == 1
        head = np.repeat(bits[starts[one]], (ends - starts)[one])
        rest = bits[np.repeat(one, ends - starts)]
        near = (np.bitwise_count(head ^ rest) <= distance) & (head != rest)
        a.append(head[near])
        b.append(rest[near])
        for s, e, n in zip(starts[members > 1], ends[members > 1], members[members > 1]):
            own = set(bits[s : s + n].tolist())
            for x, found in _links(own, bits[s : s + n], bits[s + n : e], distance):
                a.append(np.full(len(found), x))
                b.append(found)
        a, b = (np.concatenate(x).view(np.int64) for x in (a, b))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    ordered = rows.repartition("bucket").sortWithinPartitions("bucket", F.col("entry").desc())
    return ordered.mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE,
    distance: int = DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """``key``, ``bits`` and ``component_id``: the smallest key reachable over near fingerprints.

    Texts without words have fingerprint 0 and are linked like any others.
    Null texts count as empty, repeated rows share a component, null keys come
    last, and other columns are ignored. Equal fingerprints are compared once,
    however many documents share them.
    """
    rows = stored(with_fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = stored(rows.groupBy("bits").agg(F.min(key).alias("lowest")), "distinct")
    roots = connected_components(near_links(distinct, distance, segments))
    joined = distinct.join(roots, distinct["bits"] == roots["node"], "left")
    classes = joined.select("bits", "lowest", F.coalesce("root", "bits").alias("root"))
    lowest = classes.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return rows.join(classes.join(lowest, "root").select("bits", "component_id"), "bits").select(key, "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one with the smallest key, nulls last.

    Keys may be null or repeated: the text's digest tells apart documents with
    the same key, and of these the smallest digest stays.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    row = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("id"), digest.alias("digest"))
    found = near_duplicates(docs.select(row.alias("row"), F.col(text).alias("text")), "row", "text")
    kept = found.where("row = component_id").select(F.col("row.id").alias("__id"), F.col("row.digest").alias("__digest"))
    return rows_of(docs.withColumn("__sum", digest), kept, key, "__digest", "__sum")


def link_near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: SimHash over four-word shingles, at most 4 bits apart."""
    hexed = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return near_duplicates(documents(spark, root)).select("doc_id", hexed.alias("fingerprint"), "component_id")
