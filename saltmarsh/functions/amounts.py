"""Amount buckets, as a native expression and as a custom Python rule."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Bucket edges and labels of the daily sales report: below 20 is low,
# 20 up to below 100 is mid, 100 and above is high; a missing amount is unknown.
DEFAULT_BOUNDS = (20.0, 100.0)
DEFAULT_LABELS = ("low", "mid", "high")
DEFAULT_NULL_LABEL = "unknown"


def bucket_amount(
    amount: Column | str,
    bounds: Sequence[float] = DEFAULT_BOUNDS,
    labels: Sequence[str] = DEFAULT_LABELS,
    null_label: str | None = DEFAULT_NULL_LABEL,
) -> Column:
    """Label an amount by half-open ranges ``[-inf, b0), [b0, b1), ..., [bn, +inf]``.

    NULL gets ``null_label`` (pass ``None`` to let NULL fall through to the
    last label). NaN compares above every number in Spark, so it lands in the
    last bucket; negative amounts land in the first.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need exactly one more label than bounds")
    amount = F.col(amount) if isinstance(amount, str) else amount
    expr = None
    if null_label is not None:
        expr = F.when(amount.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        cond = amount < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def bucket_rule(
    bounds: Sequence[float] = DEFAULT_BOUNDS,
    labels: Sequence[str] = DEFAULT_LABELS,
    null_label: str = DEFAULT_NULL_LABEL,
) -> Callable[[float | None], str]:
    """A plain-Python bucket rule for one value at a time, same ranges as ``bucket_amount``.

    The rule is built as a closure, so it travels to Python workers by value
    and needs nothing installed there.
    """
    edges = tuple(float(b) for b in bounds)
    names = tuple(labels)

    def rule(amount: float | None) -> str:
        if amount is None:
            return null_label
        if amount != amount:  # NaN sorts above every number, as in Spark
            return names[-1]
        for edge, name in zip(edges, names):
            if amount < edge:
                return name
        return names[-1]

    return rule


default_bucket_rule = bucket_rule()


def bucket_udf(amount: Column | str, rule: Callable[[float | None], str] = default_bucket_rule) -> Column:
    """Apply a custom Python bucket rule to every row through an Arrow-batched UDF.

    This is the slow path kept for rules that no native expression can state:
    rows travel to a Python worker in Arrow batches and ``rule`` runs once per
    value, receiving ``None`` for NULL and ``nan`` for NaN. Prefer
    ``bucket_amount`` for range rules.
    """

    @F.pandas_udf(StringType())
    def _apply(values: pd.Series, missing: pd.Series) -> pd.Series:
        out = [rule(None if gone else float(v)) for v, gone in zip(values, missing)]
        return pd.Series(out, dtype=object)

    amount = F.col(amount) if isinstance(amount, str) else amount
    return _apply(amount, amount.isNull())
