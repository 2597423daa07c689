"""Repeated passages by hashes of blocks and windows.

Documents are cut into content-defined blocks of words (``repeats``). Blocks
that occur again as a whole are copies. Where a copied passage begins or ends
inside a block, the block's windows are looked up one by one, because the
copied words may reach into it. Runs of copied windows that touch or overlap
are merged into duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm import repeats
from saltmarsh.llm.blocks import Prefixes
from saltmarsh.llm.storage import documents, stored

WINDOW = 35
SEED = 8
REMEMBERED_WORDS = 1_000_000


class WordHashes(dict):
    """64-bit hashes of words, kept for the next time."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = WordHashes()


def word_symbols(text: str) -> np.ndarray:
    """A hash for each word of the text."""
    words = text.encode().split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def boundary_windows(docs: DataFrame, window: int) -> DataFrame:
    """Every window of the open blocks in ``places``: ``id, sum, first, last, part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (text, places) in enumerate(zip(batch.column(2), batch.column(3))):
                spans = np.frombuffer(places.as_py(), "<i8").reshape(-1, 2)
                starts = np.concatenate([np.arange(a, b + 1) for a, b in spans])
                hashes = Prefixes(word_symbols(text.as_py())).hashes(starts, starts + window)
                rows = pa.array(np.full(len(starts), at))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(starts), pa.array(hashes.view(np.int64))],
                    names=["id", "sum", "first", "part"],
                )

    kind = repeats.id_type(docs)
    return docs.mapInArrow(repeats._in_larger_batches(run), f"id {kind}, sum long, first long, part long")


def repeated_passages(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``id, sum, places``: per document, the starts of windows that also start elsewhere, as runs."""
    rows = stored(repeats.block_rows(docs, word_symbols, window, seed), "blocks")
    copied, open_blocks = repeats.settle(rows, "shared")
    checked = stored(
        boundary_windows(repeats.with_places(docs, repeats.by_document(open_blocks, ["first", "last"]), "inner"), window),
        "windows",
    )
    # Stored, so that Spark can split a window that is very common over several tasks of the join.
    again = stored(checked.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("part"), "again")
    found = checked.join(again, "part").select("id", "sum", "first", F.col("first").alias("last"))
    return repeats.by_document(copied.unionAll(found), ["first", "last"])


def remove_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``key``, ``kept_text``, ``n_words``, ``n_removed``, ``spans`` per document.

    A word goes when one of the ``window``-word windows over it also starts
    anywhere else, in the same document or another. Repeated rows count as
    copies of each other. The words that stay are joined by single spaces;
    ``spans`` lists the removed runs of words as (first, end). Null texts count
    as empty, shorter texts stay whole, and other columns are ignored.
    """
    rows = repeats.with_sum(docs, key, text)
    joined = repeats.with_places(rows, repeated_passages(rows, window), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, places in zip(batch.column(2), batch.column(3)):
                words = body.as_py().encode().split()
                runs = np.frombuffer(places.as_py() or b"", "<i8").reshape(-1, 2) + [0, window]
                spans, kept, at = repeats.merged(runs), [], 0
                for a, b in spans:
                    kept += words[at:a]
                    at = b
                kept += words[at:]
                out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept), spans))
            columns = [list(c) for c in zip(*out)] if out else [[]] * 4
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["id", "kept_text", "n_words", "n_removed", "spans"],
            )

    kind = repeats.id_type(rows)
    schema = f"id {kind}, kept_text string, n_words long, n_removed long, spans array<array<bigint>>"
    return joined.mapInArrow(cut, schema).withColumnRenamed("id", key)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 35 or more words that repeat anywhere in the documents."""
    cut = remove_passages(documents(spark, root))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
