"""Repeated byte strings by linear suffix grouping.

Block hashes (``repeats``) settle most of a corpus. Where a copied string
begins or ends inside a block, the windows of a short stretch of bytes (a cell)
share a core, and only the few bytes left and right of the core decide which of
them are copies. A suffix array over these edges brings equal windows together.
Where very many cells share a core, Spark counts the windows' hashes instead.

The suffix array is built by grouping: suffixes are first put in groups of
equal Lyndon prefix, then each group's order is emitted. Groups are processed
from the largest down; a group extends the prefixes of the suffixes that its
members point to (the nearest smaller suffix before each), so no suffix is ever
renamed recursively.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm import repeats
from saltmarsh.llm.blocks import Prefixes
from saltmarsh.llm.storage import documents, stored
from saltmarsh.operators.joins import broadcast_size_bound

WINDOW = 400
SEED = 24
# Windows in a cell.
CELL = 16
# Most cells that one suffix array compares; bounds the memory of a task.
GROUP = 4096

_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Starts of all suffixes in order. The last symbol must be smaller than all others."""
    n = len(symbols)
    order = sorted(range(n), key=symbols.__getitem__)
    at = [0] * n  # where a suffix stands in ``order``
    group = [0] * n  # where its group starts
    for i, s in enumerate(order):
        at[s] = i
        group[s] = group[order[i - 1]] if i and symbols[order[i - 1]] == symbols[s] else i
    end = {}  # where a group ends, by its start
    for i, s in enumerate(order):
        end[group[s]] = i + 1
    smaller = [-1] * n
    top = n
    while top:
        start = group[order[top - 1]]
        members = sorted(order[start:top])
        for s in members:
            p = s - 1
            while p >= 0 and group[p] >= start:
                p = smaller[p]
            smaller[s] = p
        # A suffix that several members point to is extended as often, and ranks higher.
        parents = Counter(smaller[s] for s in members)
        del parents[-1]
        for times in sorted(set(parents.values()), reverse=True):
            touched: dict[int, list[int]] = {}
            for p, k in parents.items():
                if k == times:
                    touched.setdefault(group[p], []).append(p)
            for old, moved in touched.items():
                stop = end[old]
                first = stop - len(moved)
                for i, p in enumerate(moved):
                    there, here = order[first + i], at[p]
                    order[here], order[first + i] = there, p
                    at[there], at[p] = here, first + i
                for p in moved:
                    group[p] = first
                end[first] = stop
                if first > old:
                    end[old] = first
        top = start
    result = [-1] * n
    result[0] = n - 1
    free = list(range(n))  # next place in each group
    placed = [False] * n
    placed[n - 1] = True
    for i in range(n):
        s = result[i] - 1
        while s >= 0 and not placed[s]:
            place = free[group[s]]
            free[group[s]] = place + 1
            result[place] = s
            placed[s] = True
            s = smaller[s]
    return result


def byte_symbols(text: str) -> np.ndarray:
    """A random odd number for each byte of the text."""
    return _BYTES[np.frombuffer(text.encode(), np.uint8)]


def cell_rows(docs: DataFrame, window: int, cell: int) -> DataFrame:
    """The cells of the open blocks in ``places`` (runs of ``first, last, held``).

    A cell holds ``cell`` neighbouring window starts, counted from the block's
    seed, so equal windows lie at the same place of their cells. ``part`` hashes
    the bytes that all its windows share, ``whole`` all its bytes, and ``left``
    and ``right`` are the bytes before and after the shared ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (text, places) in enumerate(zip(batch.column(2), batch.column(3))):
                body = text.as_py()
                raw, sums = body.encode(), Prefixes(byte_symbols(body))
                first, last, held = np.frombuffer(places.as_py(), "<i8").reshape(-1, 3).T
                low, high = (held - last) // cell, (held - first) // cell
                count = high - low + 1
                number = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                seeds, number = np.unique(np.stack((np.repeat(held, count), number)), axis=1)
                start = seeds - (number + 1) * cell + 1
                core, core_end = start + cell - 1, start + window
                begin, end = np.maximum(start, 0), np.minimum(core_end + cell - 1, len(raw))
                # The place from the seed is part of the hash: a stretch that two seeds hold is not its own copy.
                part = (sums.hashes(core, core_end) + number.astype(np.uint64) * _BYTES[0]).view(np.int64)
                whole = sums.hashes(begin, end).view(np.int64)
                left = [raw[a:b] for a, b in zip(begin.tolist(), core.tolist())]
                right = [raw[a:b] for a, b in zip(core_end.tolist(), end.tolist())]
                rows = pa.array(np.full(len(start), at))
                numbers = [pa.array(x) for x in (begin, end - window, start, part, whole)]
                edges = [pa.array(x, pa.binary()) for x in (left, right)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *numbers, *edges],
                    names=["id", "sum", "first", "last", "held", "part", "whole", "left", "right"],
                )

    schema = "sum long, first long, last long, held long, part long, whole long, left binary, right binary"
    return docs.mapInArrow(repeats._in_larger_batches(run), f"id {repeats.id_type(docs)}, {schema}")


def equal_windows(edges: list[tuple[bytes, bytes]], cell: int) -> list[list[int]]:
    """For cells with one core: the window numbers of each cell that another cell has too.

    Window ``i`` of a cell is its left edge from byte ``i`` on, the core, and
    the first ``i`` bytes of its right edge. Symbols say where in the edges a
    byte stands, so equal windows are suffixes with ``cell - 1`` common symbols.
    """
    width, symbols = 2 * (cell - 1), []
    for number, (left, right) in enumerate(edges):
        # Bytes beyond the text match nothing.
        missing = -1 - number
        padded = [missing] * (cell - 1 - len(left)) + list(left + right) + [missing] * (cell - 1 - len(right))
        symbols += [(i << 8) + b if b >= 0 else b for i, b in enumerate(padded)] + [-1 - len(edges) - number]
    symbols.append(-1 - 2 * len(edges))
    found: list[set[int]] = [set() for _ in edges]
    order, size = suffix_array(symbols), cell - 1
    for a, b in zip(order, order[1:]):
        if symbols[a : a + size] == symbols[b : b + size]:
            for cell_number, window in (divmod(a, width + 1), divmod(b, width + 1)):
                if window < cell:
                    found[cell_number].add(window)
    return [sorted(x) for x in found]


def edge_windows(cells: DataFrame, cell: int) -> DataFrame:
    """``id, sum, first, last`` of the copied windows of open cells, which share their core with another cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = None, []
        for batch in batches:
            kind = batch.schema.field("id").type
            for part, middle, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if held != (part, middle):
                    yield from done(own, kind)
                    held, own = (part, middle), []
                own.append(row)
        if own:
            yield from done(own, kind)

    def done(own: list, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        if len(own) < 2:
            return
        found = equal_windows([(left, right) for *_, left, right in own], cell)
        rows = [(i, s, start + w) for (i, s, start, _, _), windows in zip(own, found) for w in windows]
        if rows:
            i, s, first = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, kind), pa.array(s), pa.array(first), pa.array(first)], names=["id", "sum", "first", "last"]
            )

    # Every window holds the last left byte or is the last window, which holds the whole right edge. Cells that differ
    # there are told apart before they meet in a task.
    last_left = F.when(F.length("left") > 0, F.hex(F.substring("left", -1, 1)))
    own = cells.select("part", last_left.alias("middle"), "id", "sum", "held", "left", "right").where("middle IS NOT NULL")
    ends = cells.where(F.length("right") == cell - 1).select(
        "part", F.hex("right").alias("middle"), "id", "sum", "held", F.lit(b"").alias("left"), "right"
    )
    rows, group = own.unionAll(ends), ["part", "middle"]
    large = stored(rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP).select(group), "large-groups")
    if broadcast_size_bound(large) <= repeats.MAX_BROADCAST_BYTES:
        large = F.broadcast(large)
    small = rows.join(large, group, "left_anti").repartition(*group).sortWithinPartitions(*group)
    found = small.mapInArrow(repeats._in_larger_batches(run), f"id {repeats.id_type(cells)}, sum long, first long, last long")
    return found.unionAll(counted_windows(rows.join(large, group, "left_semi"), cell))


def counted_windows(cells: DataFrame, cell: int) -> DataFrame:
    """The same as ``edge_windows`` for groups of any size: equal windows are counted by the hash of their edges."""
    number = F.explode(F.sequence(cell - 1 - F.length("left"), F.length("right"))).alias("number")
    n_left = cell - 1 - F.col("number")
    edges = F.xxhash64("middle", "number", F.substring("left", -n_left, n_left), F.substring("right", F.lit(1), F.col("number")))
    first = (F.col("held") + F.col("number")).alias("first")
    windows = stored(cells.select("*", number).select("part", edges.alias("edges"), "id", "sum", first), "edge-windows")
    # Stored, so that Spark can split a window that is very common over several tasks of the join.
    counts = windows.groupBy("part", "edges").agg(F.count(F.lit(1)).alias("n"))
    again = stored(counts.where("n > 1").select("part", "edges"), "edges-again")
    return windows.join(again, ["part", "edges"]).select("id", "sum", "first", F.col("first").alias("last"))


def repeated_strings(docs: DataFrame, window: int = WINDOW, seed: int = SEED, cell: int = CELL) -> DataFrame:
    """``id, sum, places``: per document, the starts of windows that also start elsewhere, as runs."""
    rows = stored(repeats.block_rows(docs, byte_symbols, window, seed), "blocks")
    copied, open_blocks = repeats.settle(rows, "shared")
    texts = repeats.with_places(docs, repeats.by_document(open_blocks, ["first", "last", "held"]), "inner")
    copied_cells, open_cells = repeats.settle(stored(cell_rows(texts, window, cell), "cells"), "met", "left", "right")
    found = edge_windows(open_cells, cell)
    return repeats.by_document(copied.unionAll(copied_cells).unionAll(found), ["first", "last"])


def remove_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``key``, ``kept`` (bytes), ``n_bytes``, ``n_removed``, ``spans`` per document.

    A byte goes when one of the ``window``-byte strings over it also starts
    anywhere else, in the same document or another. Repeated rows count as
    copies of each other. What stays is concatenated, which can cut a
    character; ``spans`` lists the removed runs of bytes as (first, end). Null
    texts count as empty, shorter texts stay whole, and other columns are
    ignored.
    """
    rows = repeats.with_sum(docs, key, text)
    joined = repeats.with_places(rows, repeated_strings(rows, window), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, places in zip(batch.column(2), batch.column(3)):
                raw = body.as_py().encode()
                spans = repeats.merged(np.frombuffer(places.as_py() or b"", "<i8").reshape(-1, 2) + [0, window])
                ends = [0, *(b for _, b in spans)]
                kept = b"".join(raw[a:b] for a, b in zip(ends, [*(a for a, _ in spans), len(raw)]))
                out.append((kept, len(raw), len(raw) - len(kept), spans))
            columns = [list(c) for c in zip(*out)] if out else [[]] * 4
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["id", "kept", "n_bytes", "n_removed", "spans"],
            )

    schema = f"id {repeats.id_type(rows)}, kept binary, n_bytes long, n_removed long, spans array<array<bigint>>"
    return joined.mapInArrow(cut, schema).withColumnRenamed("id", key)


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Remove byte strings of 400 or more bytes that repeat anywhere in the documents."""
    cut = remove_strings(documents(spark, root))
    return cut.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
