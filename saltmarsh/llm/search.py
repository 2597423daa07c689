"""Ranked lexical search over all documents.

Documents lie in index blocks: small inverted indexes over consecutive
documents. A query's terms are split in each block by the length of their lists.
The short lists are added up term by term into accumulators, which then count
as one more list with a known bound. Together with the long lists it is walked
document by document: once ten documents are known, only documents in lists
that can still beat the tenth are looked at, and long lists are skipped through
to just these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saltmarsh.llm.storage import documents, stored
from saltmarsh.sources.lake import read_table

BEST = 10
# An index block is closed when it holds so many documents or postings.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 4096, 1 << 19
# Lists with at most this share of a block's documents are short.
SHORT = 1 / 16
# Queries answered in one pass over the index.
QUERIES = 5000

# Letters A to Z become small; all other ASCII characters but digits and letters become spaces.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str) -> list[bytes]:
    """The terms of a text: runs of letters, digits and non-ASCII characters, with A to Z in lower case."""
    return text.encode().translate(_TERMS).split()


def index_blocks(docs: DataFrame, vocabulary: list[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index blocks of all documents with a term, for the terms in ``vocabulary``.

    Per block: ``documents`` and ``total`` (all their terms), ``terms`` (places
    in the vocabulary) with the number of ``holders`` of each, and as little-endian
    binary columns ``ids`` (64 bits), ``lengths`` (64), and per posting, ordered
    by term and document, ``places`` and ``times`` (32).
    """
    numbers = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def block(ids: list, lengths: list, found: list) -> pa.RecordBatch:
        place = np.repeat(np.arange(len(ids)), [len(f) for f in found])
        keys, times = np.unique((np.concatenate(found).astype(np.int64) << 32) | place, return_counts=True)
        held, holders = np.unique(keys >> 32, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([len(ids)], pa.int64()),
                pa.array([sum(lengths)], pa.int64()),
                pa.array([held.tolist()], pa.list_(pa.int32())),
                pa.array([holders.tolist()], pa.list_(pa.int64())),
                *[
                    pa.array([np.asarray(x, kind).tobytes()], pa.binary())
                    for x, kind in ((ids, "<i8"), (lengths, "<i8"), (keys & 0xFFFFFFFF, "<u4"), (times, "<u4"))
                ],
            ],
            names=names,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        ids, lengths, found, postings = [], [], [], 0
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                words = terms(value.as_py() or "")
                if not words:
                    continue
                known = np.array([n for n in map(number, words) if n is not None], np.int32)
                ids.append(key.as_py())
                lengths.append(len(words))
                found.append(known)
                postings += len(known)
                if len(ids) == BLOCK_DOCUMENTS or postings > BLOCK_POSTINGS:
                    yield block(ids, lengths, found)
                    ids, lengths, found, postings = [], [], [], 0
        if ids:
            yield block(ids, lengths, found)

    names = ["documents", "total", "terms", "holders", "ids", "lengths", "places", "times"]
    schema = "documents long, total long, terms array<int>, holders array<long>, ids binary, lengths binary, places binary, times binary"
    return docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text).mapInArrow(run, schema)


def best_of_block(lists: list[tuple], count: int, least: int, best: int = BEST) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block with a score of at least ``least`` and above 0, among them its ``best`` first.

    ``lists`` has ``(weight, places, parts)`` per query term; a document's score
    adds weight x part over the lists that hold it.
    """
    short = [x for x in lists if len(x[1]) <= SHORT * count]
    long = [x for x in lists if len(x[1]) > SHORT * count]
    summed = np.zeros(count, np.int64)
    for weight, places, parts in short:
        summed[places] += weight * parts
    gathered = np.flatnonzero(summed)
    # Every list as (bound, its documents, weight and parts); the accumulators are one of them.
    walked = [(int(w * p.max()), d, w, p) for w, d, p in long]
    walked.append((int(summed.max(initial=0)), gathered, 1, summed[gathered]))
    walked.sort(key=lambda x: x[0])
    reach = np.cumsum([x[0] for x in walked])
    # Documents only in the first lists cannot reach the score wanted.
    needed = int(np.searchsorted(reach, max(least, 1)))
    if needed == len(walked):
        return gathered[:0], summed[:0]
    present = np.zeros(count, bool)
    scores = np.zeros(count, np.int64)
    for _, places, weight, parts in walked[needed:]:
        present[places] = True
        scores[places] += weight * parts
    at = np.flatnonzero(present)
    score = scores[at]
    for i in range(needed - 1, -1, -1):
        hopeful = score + reach[i] >= max(least, 1)
        at, score = at[hopeful], score[hopeful]
        _, places, weight, parts = walked[i]
        if len(at) and len(places):
            spot = np.minimum(np.searchsorted(places, at), len(places) - 1)
            score = score + np.where(places[spot] == at, weight * parts[spot], 0)
    good = score >= max(least, 1)
    return at[good], score[good]


def search(
    blocks: DataFrame, queries: list[tuple[int, dict[int, int]]], weights: np.ndarray, documents: int, total: int, best: int = BEST
) -> DataFrame:
    """The best documents of every task for each query: ``item``, ``doc_id``, ``score``.

    ``queries`` has a number and the times of each term per query; ``weights``
    is by term.
    """
    shared = blocks.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        kept = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in queries}
        for batch in batches:
            for row in range(batch.num_rows):
                held, holders, ids, lengths, places, times = (batch.column(i)[row] for i in range(2, 8))
                ids, lengths = (np.frombuffer(x.as_py(), "<i8") for x in (ids, lengths))
                places, times = (np.frombuffer(x.as_py(), "<u4").astype(np.int64) for x in (places, times))
                pull = 25 + (75 * lengths * documents) // total
                parts = (1_000_000_000 * times) // (1000 * times + 8 * pull[places])
                ends = np.cumsum(holders.as_py())
                at = {t: (places[a:b], parts[a:b]) for t, a, b in zip(held.as_py(), np.concatenate(([0], ends)), ends)}
                for item, wanted in queries:
                    lists = [(int(weights[t]) * n, *at[t]) for t, n in wanted.items() if t in at and weights[t] > 0]
                    if not lists:
                        continue
                    old_ids, old_scores = kept[item]
                    least = int(old_scores[-1]) if len(old_scores) == best else 0
                    found, scores = best_of_block(lists, len(ids), least, best)
                    if len(found):
                        found, scores = np.concatenate((old_ids, ids[found])), np.concatenate((old_scores, scores))
                        order = np.lexsort((found, -scores))[:best]
                        kept[item] = found[order], scores[order]
        items = np.repeat(np.array(list(kept), np.int64), [len(x) for x, _ in kept.values()])
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*kept.values())]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (items, *columns)], names=["item", "doc_id", "score"])

    return blocks.mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, item: str = "item_id", key: str = "doc_id", text: str = "text", best: int = BEST
) -> DataFrame:
    """``item``, ``rank``, ``doc_id``, ``score``: the ``best`` documents for the text of each item.

    Terms weigh more the fewer documents hold them, count less with every
    repetition in a document, and less in long documents. Equal scores go by
    ascending ``doc_id``. Items are answered 5,000 at a time, each time over all
    documents; only such a block of items passes the driver. Null texts have no
    terms, documents without an id cannot be returned and are left out, and
    repeated rows are ranked like any others. Of items with the same number the
    smallest text counts.
    """
    spark = docs.sparkSession
    numbered = items.where(F.col(item).isNotNull()).groupBy(F.col(item).cast("long").alias("item")).agg(F.min(text).alias("text"))
    numbered = stored(numbered, "items")
    blocks = math.ceil(numbered.count() / QUERIES)
    answers = []
    for block in range(blocks):
        mine = numbered if blocks == 1 else numbered.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        asked, vocabulary = [], {}
        for row in mine.toLocalIterator():
            wanted: dict[int, int] = {}
            for term in terms(row["text"] or ""):
                number = vocabulary.setdefault(term, len(vocabulary))
                wanted[number] = wanted.get(number, 0) + 1
            asked.append((row["item"], wanted))
        if not vocabulary:
            continue
        index = stored(index_blocks(docs, list(vocabulary), key, text), "index")
        size = index.agg(F.sum("documents"), F.sum("total")).first()
        counts = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("x")).groupBy("x.terms").agg(F.sum("x.holders").alias("n"))
        weights = np.zeros(len(vocabulary), np.int64)
        for row in counts.collect():
            weights[row["terms"]] = math.floor(1000 * math.log((2 * size[0] + 2) / (2 * row["n"] + 1)))
        answers.append(search(index, asked, weights, size[0] or 0, size[1] or 1, best))
    if not answers:
        return spark.createDataFrame([], f"{item} long, rank int, doc_id long, score long")
    found = answers[0]
    for more in answers[1:]:
        found = found.unionAll(more)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("item").alias(item), "rank", F.col("doc_id").alias(key), "score")


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return rank_documents(documents(spark, root), read_table(spark, root, "benchmark"))
