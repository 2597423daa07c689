"""Best-fit sequence packing with linear grouping.

The packing is planned on the histogram of piece lengths, which has at most
``capacity`` rows however many documents there are. Long pieces are put in
order of length and cut into groups of equal cardinality; within a group every
piece counts as long as the longest. With so few lengths, the best
configurations (sets of pieces that share a sequence) follow from a small
linear programme. The actual pieces then take the places of the rounded ones,
and the short pieces go, longest first, into the tightest gap that holds them.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm.merges import Merges
from saltmarsh.llm.ranking import BUCKET, with_running_total
from saltmarsh.llm.storage import documents, stored

CAPACITY = 2048
# Pieces longer than capacity / n are grouped and configured, shorter ones fill gaps; the best plan is used.
LONG = (2, 3, 4)
GROUPS = 40
# Bytes of text that a worker encodes at once; a longer text is encoded on its own.
SLICE = 1 << 23


class WordIds:
    """Token ids of texts, made once for each different word of a group of texts.

    For tokenizers that drop white space and never join tokens across it. If the
    tokenizer only puts words in lower case, cuts them by a pattern and merges
    byte pairs, the merges of all new words are made together; words with
    unusual characters, and any words of another tokenizer, go to the tokenizer.
    """

    def __init__(self, spec: str):
        self.spec = spec
        whole = json.loads(spec)
        model, before, cut = whole["model"], whole["normalizer"] or {}, whole["pre_tokenizer"] or {}
        steps = [n["type"] for n in before.get("normalizers", [])]
        cuts = cut.get("pretokenizers", [])
        unusual = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
        self.plain = (
            model["type"] == "BPE"
            and steps == ["NFC", "Replace", "Lowercase"]
            and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
            and (cuts[0]["behavior"], cuts[0]["invert"], cuts[1]["add_prefix_space"]) == ("Removed", True, False)
            and not any(model.get(k) for k in unusual)
        )
        if self.plain:
            self.pattern = regex.compile(cuts[0]["pattern"]["Regex"])
            vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
            pairs = [(vocab[a], vocab[b], vocab[a + b], i) for i, (a, b) in enumerate(model["merges"])]
            self.merges = Merges(*np.array(pairs, np.int64).T)
            # Printable bytes stand for themselves in the vocabulary, the others for characters from 256 on.
            printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
            others = (b for b in range(256) if b not in printable)
            names = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
            self.inner = np.array([vocab[names[b]] for b in range(256)])
            self.last = np.array([vocab[names[b] + end] for b in range(256)])

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.spec)

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        out = np.full(len(words), b"", object)
        usual = np.full(len(words), self.plain)
        if self.plain and not _USUAL.fullmatch(" ".join(words)):
            usual = np.array([_USUAL.fullmatch(w) is not None for w in words], bool)
        for i in np.flatnonzero(~usual).tolist():
            out[i] = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, "<u4").tobytes()
        if usual.any():
            small = " ".join(compress(words, usual)).lower().split(" ")
            one = np.fromiter(map(str.isalpha, small), bool, len(small))
            single, cut = list(compress(small, one)), [self.pattern.findall(w) for w in compress(small, ~one)]
            tokens = list({*single, *chain.from_iterable(cut)})
            raw = "\n".join(tokens).encode().split(b"\n") if tokens else []
            lengths = np.fromiter(map(len, raw), np.int64, len(raw))
            codes = np.frombuffer(b"".join(raw), np.uint8)
            symbols = self.inner[codes]
            ends = np.cumsum(lengths) - 1
            symbols[ends] = self.last[codes[ends]]
            ids = dict(zip(tokens, self.merges.words(symbols, lengths)))
            places = np.flatnonzero(usual)
            out[places[one]] = list(map(ids.get, single))
            out[places[~one]] = [b"".join([ids[t] for t in parts]) for parts in cut]
        return out.tolist()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null texts have none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        cut = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = cut.flatten().dictionary_encode()
        each = self.words(words.dictionary.to_pylist())
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        ids, starts = np.frombuffer(b"".join(each), "<u4"), np.cumsum(sizes) - sizes
        number = words.indices.to_numpy()
        sizes = sizes[number]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        # For each id of the texts, its place among the ids of the different words.
        flat = ids[np.repeat(starts[number] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        edges = 4 * ends[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        return [flat[a:b] for a, b in zip(edges.tolist(), edges[1:].tolist())]


# Letters and signs that are the same in every normal form, and whose lower case does not depend on their neighbours.
_USUAL = regex.compile(r"[ -~¡-ıĲ-ɏ--[İ]]*", regex.V1)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most ``SLICE`` bytes in the second column, or one row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(ends, before + SLICE, side="right")))
        yield batch.slice(first, after - first)
        first = after


def token_pieces(
    docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``key``, ``piece``, ``start``, ``length``, ``ids``.

    A document is its text's token ids and then id 0, so an empty or null text
    is one piece of one token. ``ids`` holds little-endian unsigned 32-bit ids.
    The tokenizer file is read here and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    spec = docs.sparkSession.sparkContext.broadcast(spec)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(spec.value)
        end, step = b"\0\0\0\0", 4 * capacity
        for batch in (part for b in batches for part in slices(b)):
            keys, out = batch.column(0), []
            for row, ids in enumerate(words.encode(batch.column(1))):
                ids += end
                out += [(row, i, at // 4, ids[at : at + step]) for i, at in enumerate(range(0, len(ids), step))]
            rows, piece, start, ids = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [
                    keys.take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=[key, "piece", "start", "length", "ids"],
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids binary"
    return docs.select(key, text).mapInArrow(cut, schema)


def best_configurations(lengths: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations (pieces of each length) and how often to use each, rounded down.

    Solves the linear programme "fewest sequences that hold ``wanted`` pieces
    of each length" by column generation: prices of the lengths come from the
    current configurations, and a knapsack finds one worth more than a sequence.
    """
    n = len(lengths)
    columns = np.diag(capacity // lengths).astype(float)
    uses = wanted / np.diag(columns)
    for _ in range(40 * n):
        prices = np.linalg.solve(columns.T, np.ones(n))
        best = np.zeros(capacity + 1)
        choice = np.full(capacity + 1, -1)
        for room in range(int(lengths.min()), capacity + 1):
            fits = np.flatnonzero(lengths <= room)
            values = best[room - lengths[fits]] + prices[fits]
            k = int(values.argmax())
            best[room], choice[room] = (values[k], fits[k]) if values[k] > best[room - 1] else (best[room - 1], -1)
        if best[capacity] <= 1 + 1e-6:
            break
        found, room = np.zeros(n), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
                continue
            found[choice[room]] += 1
            room -= lengths[choice[room]]
        shift = np.linalg.solve(columns, found)
        ratios = np.full(n, np.inf)
        np.divide(uses, shift, out=ratios, where=shift > 1e-9)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        uses = np.maximum(uses - step * shift, 0)
        columns[:, leaves], uses[leaves] = found, step
    return [(columns[:, j].astype(int), int(uses[j] + 1e-6)) for j in range(n) if uses[j] >= 1 - 1e-6]


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, as runs ``(length, rank, n, sequence, offset)``; the best of a few plans.

    In a run, the pieces of that length with ranks ``rank`` to ``rank + n - 1``
    go to ``n`` consecutive sequences from ``sequence`` on, at ``offset``.
    """
    fewest = -(-sum(v * n for v, n in histogram.items()) // capacity)
    best: tuple[int, list] | None = None
    for share in LONG:
        plan = _plan(histogram, capacity, share)
        if best is None or plan[0] < best[0]:
            best = plan
        if best[0] == fewest:
            break
    return best[1]


def _plan(histogram: dict[int, int], capacity: int, share: int) -> tuple[int, list]:
    """Number of sequences, and the runs, when pieces over ``capacity / share`` are long."""
    runs: list[tuple[int, int, int, int, int]] = []
    left = {v: n for v, n in histogram.items() if n}
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, how many)
    sequences = 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, placed[length], n, sequence, offset))
        placed[length] += n
        left[length] -= n

    long = sorted((v for v in left if v * share > capacity), reverse=True)
    counts = np.array([left[v] for v in long], dtype=np.int64)
    if len(long):
        group = np.minimum((np.cumsum(counts) - counts) * GROUPS // counts.sum(), GROUPS - 1)
        members = [[v for v, g in zip(long, group) if g == k] for k in np.unique(group)]
        rounded = np.array([m[0] for m in members])
        wanted = np.array([sum(left[v] for v in m) for m in members], dtype=float)
        for config, times in best_configurations(rounded, wanted, capacity):
            # Sequences of one configuration, in stretches whose pieces have the same lengths so far.
            stretches = [(sequences, times, 0)]
            sequences += times
            for k in np.repeat(np.arange(len(config)), config):
                after = []
                for first, n, used in stretches:
                    for v in members[k]:
                        if n and (take := min(n, left[v])):
                            put(v, take, first, used)
                            after.append((first, take, used + v))
                            first, n = first + take, n - take
                    if n:
                        after.append((first, n, used))
                stretches = after
            for first, n, used in stretches:
                gaps[capacity - used].append((first, n))
    rooms = sorted(r for r in gaps if r)
    for v in sorted(left, reverse=True):
        while left[v]:
            room = next((r for r in rooms if r >= v), None)
            if room is None:
                each = capacity // v
                gaps[capacity].append((sequences, -(-left[v] // each)))
                sequences += -(-left[v] // each)
                room = capacity
                rooms = sorted({*rooms, capacity})
            first, n = gaps[room].pop()
            each = min(room // v, left[v])
            full = min(n, left[v] // each)
            if full < n:
                gaps[room].append((first + full, n - full))
            for i in range(each):
                put(v, full, first, capacity - room + i * v)
            gaps[room - each * v].append((first, full))
            rooms = sorted(r for r, x in gaps.items() if r and x)
    return sequences, runs


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Every row gets its own stretch of a sequence; a sequence is filled without
    gaps from 0. Other columns pass through, and input columns with these two
    names are replaced. Rows of equal length are interchangeable, so a repeated
    row simply takes one more place.
    """
    rows = stored(
        pieces.drop("sequence_id", "offset").withColumns(
            {BUCKET: F.spark_partition_id(), "__row": F.monotonically_increasing_id()}
        ),
        "pieces",
    )
    histogram = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    runs = plan_packing(histogram, capacity)
    plan = pieces.sparkSession.createDataFrame(
        runs, "length long, __first long, __n long, __sequence long, offset long"
    )
    # Rows are ranked by their numbers alone; the other columns, such as ids, join the result once.
    ranked = with_running_total(rows.select("length", BUCKET, "__row"), "length", [F.col("__row")], F.lit(1), "__rank")
    # The plan depends on the capacity only, not on the number of rows, so every task can hold it.
    placed = ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "__length")),
        (F.col("length") == F.col("__length"))
        & (F.col("__rank") >= F.col("__first"))
        & (F.col("__rank") < F.col("__first") + F.col("__n")),
    ).select("__row", (F.col("__sequence") + F.col("__rank") - F.col("__first")).alias("sequence_id"), "offset")
    own = [c for c in rows.columns if c not in (BUCKET, "__row")]
    # A hash join on the narrow side, so that the wide rows need no sort.
    return rows.join(placed.hint("shuffle_hash"), "__row").select(*own, "sequence_id", "offset")


def pack_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as possible.

    Only documents longer than a sequence are cut. ``ids_crc32`` lets a reader
    check the ids at a place. The tokenizer defaults to ``word_bpe_49k.json``
    in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(documents(spark, root), file)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
