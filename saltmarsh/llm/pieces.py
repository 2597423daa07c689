"""Offset-preserving encoding with SentencePiece models.

A text is first normalised: at every place the longest prefix that the model's
compiled character map knows is replaced, and each normalised character keeps
the place it came from. The normalised text is cut into pieces by the model's
merges, and each piece is projected back to the bytes of the original text that
it stands for.

Supported are byte-pair models with byte fallback and a space put before each
text, without user-defined symbols, whose pieces hold spaces at their start only
and no line ends; others raise a ValueError.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltmarsh.llm.merges import Merges
from saltmarsh.llm.storage import documents

SPACE = "▁"
# Words whose ids a worker remembers; then it starts afresh. The ids do not depend on it.
REMEMBERED_WORDS = 400_000
# Characters of the texts encoded together, and the most texts in such a group.
GROUP_CHARS, GROUP_TEXTS = 1 << 22, 2000

_NORMAL, _CONTROL, _BYTE = 1, 3, 6


class CharacterMap:
    """The compiled map: a double-array trie over UTF-8 bytes, then the strings that replace its keys."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.strings = compiled[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, text: bytes, at: int) -> tuple[int, str] | None:
        """Length in bytes and replacement of the longest key that ``text`` holds at ``at``."""
        node, found = self._children(self.units[0]), None
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._children(unit)
            if unit & 256:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.strings[found[1] : self.strings.index(0, found[1])].decode()


class PieceModel:
    """Encodes and decodes texts, and says which bytes of a text each piece stands for."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        pieces = proto.pieces
        normal = {p.piece: i for i, p in enumerate(pieces) if p.type == _NORMAL}
        self.bytes_from = next((i for i, p in enumerate(pieces) if p.type == _BYTE), None)
        spec = proto.normalizer_spec
        if (
            proto.trainer_spec.model_type != 2
            or proto.trainer_spec.treat_whitespace_as_suffix
            or not (spec.escape_whitespaces and spec.add_dummy_prefix)
            or self.bytes_from is None
            or any(p.type not in (_NORMAL, 2, _CONTROL, _BYTE) for p in pieces)
            or any("\n" in p or SPACE in p.lstrip(SPACE) for p in normal)
            or any(c not in normal for p in normal for c in p)
        ):
            raise ValueError("not a supported SentencePiece model")
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.squeeze = spec.remove_extra_whitespaces
        self.end = proto.trainer_spec.eos_id

        self.symbols = np.full(0x110000, -1, np.int32)
        for piece, i in normal.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        splits = [(normal.get(p[:k]), normal.get(p[k:]), i) for p, i in normal.items() for k in range(1, len(p))]
        left, right, merged = np.array([x for x in splits if None not in x], np.int64).T
        _, order = np.unique([-p.score for p in pieces], return_inverse=True)
        self.merges = Merges(left, right, merged, order[merged])

        self.surface = [self._surface(i, p) for i, p in enumerate(pieces)]
        # Characters per piece. Of a character written as bytes, the last byte counts.
        self.chars = np.array([len(p.piece) if p.type == _NORMAL else 0 for p in pieces])
        self.words: dict[str, bytes] = {}

    def _surface(self, i: int, piece) -> bytes:
        if piece.type == _BYTE:
            return bytes([i - self.bytes_from])
        return piece.piece.replace(SPACE, " ").encode() if piece.type == _NORMAL else b""

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters and its end, the byte of ``text`` it comes from."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        starts = np.concatenate(([0], np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))))
        if self.map is not None:
            raw, at, out, origin = text.encode(), 0, [], []
            while at < len(raw):
                size, new = self.map.longest(raw, at) or (0, "")
                if not size:
                    size = 1 + (raw[at] >= 0xC0) + (raw[at] >= 0xE0) + (raw[at] >= 0xF0)
                    new = raw[at : at + size].decode()
                out.append(new)
                origin += [at] * len(new)
                at += size
            text, starts = "".join(out), np.array([*origin, at])
        if SPACE in text:
            text = text.replace(SPACE, " ")
        if self.squeeze:
            space = np.array([c == " " for c in text], bool)
            keep = ~(space & np.concatenate(([True], space[:-1])))
            last = np.flatnonzero(~space)[-1] + 1 if not space.all() else 0
            keep[last:] = False
            text = "".join(compress(text, keep.tolist()))
            starts = np.append(starts[:-1][keep], starts[last])
        if text:
            text, starts = " " + text, np.concatenate((starts[:1], starts))
        return text, starts

    def _learn(self, words: list[str]) -> None:
        """Encode new words together. A word stands behind a space, unless it starts with a line end."""
        texts = [w if w.startswith("\n") else " " + w for w in words]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        symbols = self.symbols[codes]
        odd = np.flatnonzero(symbols < 0)
        if len(odd):
            spelled = [chr(c).encode() for c in codes[odd].tolist()]
            sizes = np.ones(len(codes), np.int64)
            sizes[odd] = [len(b) for b in spelled]
            ends = np.concatenate(([0], np.cumsum(sizes)))
            symbols = np.repeat(symbols, sizes)
            symbols[symbols < 0] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int32) + self.bytes_from
            edges = np.concatenate(([0], np.cumsum(lengths)))
            lengths = np.diff(ends[edges])
        self.words.update(zip(words, self.merges.words(symbols, lengths)))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text: the ids, and the first and the last-plus-one byte of the text that each stands for."""
        normal = [self.normalize(t) for t in texts]
        cut = [_words(t) for t, _ in normal]
        known = self.words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        found = [list(map(known.get, words)) for words in cut]
        new = {w for words, ids in zip(cut, found) if None in ids for w, x in zip(words, ids) if x is None}
        if new:
            self._learn(list(new))
        for words, parts, (_, starts) in zip(cut, found, normal):
            if None in parts:
                parts = [known[w] if x is None else x for w, x in zip(words, parts)]
            ids = np.frombuffer(b"".join(parts), "<u4")
            chars = self.chars[ids]
            spelled = (ids >= self.bytes_from) & (ids < self.bytes_from + 256)
            if spelled.any():
                inner = spelled & (ids >= self.bytes_from + 0x80) & (ids < self.bytes_from + 0xC0)
                chars[spelled & ~np.append(inner[1:], False)] = 1
            ends = np.cumsum(chars)
            yield ids, starts[ends - chars], starts[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids."""
        text = b"".join([self.surface[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text.removeprefix(" ")


_CHUNK = re.compile(r" +[^ \n]*|\n[^ \n]*")


def _words(text: str) -> list[str]:
    """The words of a normalised text, which no piece crosses, each without the space before it."""
    if not text:
        return []
    if "\n" in text:
        if "  " in text or " \n" in text:
            return [c[1:] if c[0] == " " else c for c in _CHUNK.findall(text)]
        text = text.replace("\n", " \n")
    elif "  " in text:
        return [c[1:] for c in _CHUNK.findall(text)]
    return text[1:].split(" ")


def groups(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in groups of bounded size, each with its first row; null texts are empty."""
    group, chars, first = [], 0, 0
    for row, value in enumerate(texts):
        text = value.as_py() or ""
        if group and (chars + len(text) > GROUP_CHARS or len(group) == GROUP_TEXTS):
            yield first, group
            group, chars, first = [], 0, row
        group.append(text)
        chars += len(text)
    if group:
        yield first, group


def encode_texts(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``ids``, ``starts``, ``ends``, ``decoded``.

    ``ids`` ends with the end id. Piece i stands for the bytes ``starts[i]`` up to
    ``ends[i]`` of the UTF-8 text; pieces that are part of one character share
    its start, and only the last of them reaches its end. ``decoded`` is the text
    that the ids stand for. Null texts count as empty, and other columns are
    ignored. The model file is read here and sent to the tasks.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceModel(model.value)
        for batch in batches:
            for first, texts in groups(batch.column(1)):
                columns, lengths, decoded = ([], [], []), [], []
                for whole, (ids, starts, ends) in zip(texts, encoder.encode(texts)):
                    size = len(whole.encode())
                    for column, values, last in zip(columns, (ids, starts, ends), (encoder.end, size, size)):
                        column.append(np.append(values, last))
                    lengths.append(len(ids) + 1)
                    decoded.append(encoder.decode(ids))
                edges = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
                lists = [
                    pa.ListArray.from_arrays(edges, pa.array(np.concatenate(c).astype(t)))
                    for c, t in zip(columns, (np.int32, np.int64, np.int64))
                ]
                keys = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [keys, *lists, pa.array(decoded, pa.string())], names=[key, "ids", "starts", "ends", "decoded"]
                )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, ids array<int>, starts array<long>, ends array<long>, decoded string"
    return docs.select(key, text).mapInArrow(run, schema)


def encode_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Encode all documents and decode them again, with digests of the ids and of the decoded text.

    ``n_bytes`` is where the last piece ends in the original text. The model
    defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(documents(spark, root), file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("ends", -1).alias("n_bytes"),
    )
