"""Document fingerprints from closed syncmers.

A run of ten characters is an anchor when, of the four runs of seven inside
it, the one with the smallest hash comes first or last. Whether a run is an
anchor depends on its own characters only, so an edit elsewhere never moves it,
and any twelve characters in a row hold at least one, so short texts keep anchors
where they are not edited. The 64 smallest anchor hashes are the document's
fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 10
INNER = 7
KEPT = 64
HASHES = 1 << 32


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value worked out once per row however often a lambda inside reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_anchors(docs: DataFrame, text: str = "text", out: str = "anchors") -> DataFrame:
    """Add ``out``: the closed syncmers of ``text`` as an array of (``place``, ``hash``).

    ``place`` is the number of the anchor's first character and ``hash`` has 32
    bits. Null texts count as empty. A text of fewer than ten characters has
    one anchor for the whole text.
    """
    return _with_found(docs, text, out, lambda place, low: F.struct(place.alias("place"), low.alias("hash")))


def with_sketch(docs: DataFrame, text: str = "text", out: str = "sketch") -> DataFrame:
    """Add ``out``: the smallest distinct hashes of the anchors of ``text``, in order."""
    hashes = _with_found(docs, text, "__hashes", lambda place, low: low)
    return hashes.withColumn(out, _smallest(F.col("__hashes"))).drop("__hashes")


def _with_found(docs: DataFrame, text: str, out: str, item: Callable[[Column, Column], Column]) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    n = F.char_length(body)
    places = F.when(n >= INNER, F.sequence(F.lit(0), n - INNER)).otherwise(F.array().cast("array<int>"))
    # In UTF-32 every character has four bytes, so a run is found without reading what is before it.
    run = lambda code, i: F.xxhash64(F.substring(code, 4 * i + 1, F.lit(4 * INNER)))
    hashed = docs.withColumn("__inner", _let(F.encode(body, "UTF-32"), lambda code: F.transform(places, lambda i: run(code, i))))
    nth = lambda i: F.get(F.col("__inner"), i)

    def anchor(first: Column, i: Column) -> Column:
        last = nth(i + RUN - INNER)
        between = F.least(*[nth(i + j) for j in range(1, RUN - INNER)])
        # The first and the last inner run cover all characters.
        low = F.xxhash64(first, last).bitwiseAND(F.lit(HASHES - 1))
        return F.when((F.least(first, last) <= between) & last.isNotNull(), item(i, low))

    whole = item(F.lit(0), F.xxhash64(body).bitwiseAND(F.lit(HASHES - 1)))
    # The text is read before ``out``, which may replace it.
    return (
        hashed.withColumn("__whole", F.array(whole))
        .withColumn(out, F.array_compact(F.transform("__inner", anchor)))
        .withColumn(out, F.when(F.size(out) > 0, F.col(out)).otherwise(F.col("__whole")))
        .drop("__inner", "__whole")
    )


def sketch(anchors: Column) -> Column:
    """The smallest distinct anchor hashes, in order."""
    return _smallest(anchors["hash"])


def _smallest(hashes: Column) -> Column:
    def distinct(hashes: Column) -> Column:
        # A bound that about four times as many hashes meet spares a long text the sorting of all others.
        bound = F.lit(4 * KEPT * HASHES) / F.size(hashes)
        few = F.array_distinct(F.filter(hashes, lambda h: h < bound))
        return _let(few, lambda few: F.when(F.size(few) >= KEPT, few).otherwise(F.array_distinct(hashes)))

    return F.slice(F.sort_array(_let(hashes, distinct)), 1, KEPT)


def as_text(sketched: Column) -> Column:
    """A sketch as a string of eight hexadecimal digits per anchor."""
    return F.array_join(F.transform(sketched, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of anchors that two documents have in common, 0 to 1, from their sketches."""
    smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, KEPT)
    common = F.size(F.array_intersect(F.array_intersect(smallest, a), b))
    return common / F.size(smallest)
