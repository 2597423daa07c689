"""Windows of text that occur more than once anywhere in a corpus.

Documents are cut into content-defined blocks (``blocks``). A block that occurs
again as a whole settles all its windows at once; most text is settled here,
as copied or as unique. What remains are blocks that share their seed with a
different block: there a copied passage begins or ends, and a caller looks
closer at these alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltmarsh.llm.blocks import blocks
from saltmarsh.llm.storage import stored
from saltmarsh.operators.joins import broadcast_size_bound

# Largest measured table of places that is sent to every task instead of shuffling the texts.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

Symbols = Callable[[str], np.ndarray]


def with_sum(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``sum`` (a hash of the text) and ``text``, null texts as empty.

    Id and sum identify a row; repeated rows share their places.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(key).alias("id"), F.xxhash64(body).alias("sum"), body.alias("text"))


def id_type(docs: DataFrame) -> str:
    return docs.schema["id"].dataType.simpleString()


def block_rows(docs: DataFrame, symbols: Symbols, window: int, seed: int) -> DataFrame:
    """Every block of every document: ``id, sum, first, last, held, part, whole``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch.column(2)):
                for part, whole, first, last, held in blocks(symbols(text.as_py()), window, seed):
                    rows = pa.array(np.full(len(part), at))
                    places = [pa.array(x) for x in (first, last, held, part.view(np.int64), whole.view(np.int64))]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *places], names=names)

    names = ["id", "sum", "first", "last", "held", "part", "whole"]
    kind = id_type(docs)
    small = _in_larger_batches(run)
    return docs.mapInArrow(small, f"id {kind}, sum long, first long, last long, held long, part long, whole long")


def _in_larger_batches(run, rows: int = 50_000):
    """The same rows in fewer batches."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in run(batches):
            held.append(batch)
            n += batch.num_rows
            if n >= rows:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if n:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return joined


def settle(rows: DataFrame, name: str, *extra: str) -> tuple[DataFrame, DataFrame]:
    """Split rows with ``part`` and ``whole`` into copied rows and open ones.

    Rows can only have a window in common when their ``part`` is equal. Copied
    rows (``id, sum, first, last``) have an equal ``whole`` elsewhere. Of each
    different ``whole`` that shares its ``part``, one row is returned as open.
    """
    shared = (
        rows.groupBy("part")
        .agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        .where("n > 1")
        .select("part", (F.col("low") != F.col("high")).alias("mixed"))
    )
    # Stored, so that Spark can split a part that is very common over several tasks of the join.
    met = stored(rows.join(stored(shared, name + "-parts"), "part"), name)
    mixed = met.where("mixed")
    place = ["id", "sum", "first", "last"]
    firsts = [F.first(c).alias(c) for c in [*place, "held", *extra]]
    kinds = stored(mixed.groupBy("part", "whole").agg(F.count(F.lit(1)).alias("n"), *firsts), name + "-kinds")
    again = mixed.join(kinds.where("n > 1").select("part", "whole"), ["part", "whole"])
    return met.where("NOT mixed").select(*place).unionAll(again.select(*place)), kinds.drop("n")


def by_document(places: DataFrame, columns: list[str]) -> DataFrame:
    """One row per document, ``id, sum, places``: its places in order, as 64-bit numbers.

    With two columns (``first``, ``last``) places that touch or overlap are merged.
    """
    width = len(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = None, []
        for batch in batches:
            ids, sums = batch.column(0), batch.column(1).to_numpy()
            values = np.stack([c.to_numpy() for c in batch.columns[2:]], axis=1)
            known = ids.to_pylist()
            cuts = [0, *(i for i in range(1, len(known)) if known[i] != known[i - 1] or sums[i] != sums[i - 1]), len(known)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if held != (known[a], int(sums[a])):
                    if own:
                        yield done(held, own, ids.type)
                    held, own = (known[a], int(sums[a])), []
                own.append(values[a:b])
            kind = ids.type
        if own:
            yield done(held, own, kind)

    def done(of: tuple, own: list, kind: pa.DataType) -> pa.RecordBatch:
        values = np.concatenate(own)
        if width == 2:
            reach = np.maximum.accumulate(values[:, 1])
            new = np.concatenate(([True], values[1:, 0] > reach[:-1] + 1))
            values = np.stack((values[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(new)) - 1]), axis=1)
        columns = [pa.array([of[0]], kind), pa.array([of[1]]), pa.array([values.astype("<i8").tobytes()])]
        return pa.RecordBatch.from_arrays(columns, names=["id", "sum", "places"])

    ordered = places.select("id", "sum", *columns).repartition("id", "sum").sortWithinPartitions("id", "sum", *columns)
    return ordered.mapInArrow(_in_larger_batches(pack, 5000), f"id {id_type(places)}, sum long, places binary")


def with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Join ``by_document`` places to the texts; the texts stay where they are while the places are few."""
    places = stored(places, "places").withColumnsRenamed({"id": "__id", "sum": "__sum"})
    if broadcast_size_bound(places) <= MAX_BROADCAST_BYTES:
        places = F.broadcast(places)
    match = F.col("id").eqNullSafe(F.col("__id")) & (F.col("sum") == F.col("__sum"))
    return docs.join(places, match, how).select("id", "sum", "text", "places")


def merged(runs: np.ndarray) -> list[list[int]]:
    """Ordered (first, end) runs with those that touch or overlap made one."""
    out: list[list[int]] = []
    for a, b in runs.tolist():
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return out
