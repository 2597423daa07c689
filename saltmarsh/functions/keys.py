"""Key expressions: segments, salts, composite keys and hashed uniform values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def customer_segment(customer_id: Column | str) -> Column:
    """'VIP' when ``customer_id % 10 < 2``, else 'STD' (so customer 0 is VIP)."""
    return F.when(F.pmod(_c(customer_id), F.lit(10)) < 2, F.lit("VIP")).otherwise(F.lit("STD"))


def composite_key(*parts: Column | str, sep: str = "_") -> Column:
    """Parts joined into one string; NULL parts are skipped, as ``concat_ws`` does."""
    return F.concat_ws(sep, *[_c(p).cast("string") for p in parts])


def salt_for_row(
    key: Column | str,
    hot_keys: Iterable,
    n: int,
    row_cols: Iterable[Column | str],
) -> Column:
    """Salt in ``0..n-1`` for rows whose key is hot, 0 for every other row.

    The salt hashes the row's own values, so it is the same on every rerun and
    task retry. NULL keys are never hot.
    """
    hot = list(hot_keys)
    if n < 1:
        raise ValueError("n must be at least 1")
    if not hot or n == 1:
        return F.lit(0)
    spread = F.pmod(F.xxhash64(*[_c(c) for c in row_cols]), F.lit(n)).cast("int")
    return F.when(_c(key).isin(hot), spread).otherwise(F.lit(0))


def salt_by_key(key: Column | str, salts: Mapping, row_cols: Iterable[Column | str]) -> Column:
    """Salt in ``0..salts[key]-1`` for keys listed in ``salts``, 0 for every other row.

    ``salts`` maps each hot key to its own number of salts, so a key holding a
    third of the rows can be cut into more slices than one holding 1%.
    """
    if not salts:
        return F.lit(0)
    pairs = []
    for k, n in salts.items():
        pairs += [F.lit(k), F.lit(int(n))]
    count = F.element_at(F.create_map(*pairs), _c(key))
    spread = F.pmod(F.xxhash64(*[_c(c) for c in row_cols]), count.cast("long")).cast("int")
    return F.when(_c(key).isNotNull() & count.isNotNull(), spread).otherwise(F.lit(0))


def uniform_value(id_col: Column | str, lo: float, hi: float, seed: int, tag: str = "") -> Column:
    """Deterministic uniform double in ``[lo, hi)`` derived from a row id.

    The first 8 hex digits of ``md5(seed:tag:id)`` are read as an integer and
    scaled by 2^32, so the value depends only on the id, seed and tag.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), _c(id_col).cast("string"))
    unit = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    return F.lit(float(lo)) + unit * F.lit(float(hi - lo))
