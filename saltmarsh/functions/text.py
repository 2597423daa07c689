"""Text expressions: readable sizes, partition values, job-name variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size units of ``human_bytes``, each 1024 times the previous one.
SIZE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")

# Job-name suffixes that mark the two variants of a job family.
OPTIMIZED_SUFFIX = "_optimized"
BASELINE_SUFFIX = "_baseline"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def human_bytes(n: Column | str) -> Column:
    """Bytes in base-1024 units with one decimal, e.g. 1280 -> '1.2 KB', 0 -> '0.0 B'.

    The unit is the largest whose size is at most ``n`` (PB at most). The value
    is rounded half-even (``bround``) before formatting, so 1.25 shows as 1.2.
    """
    value = _c(n).cast("double")
    expr = None
    for power, unit in enumerate(SIZE_UNITS[:-1]):
        cond = value < F.lit(float(1024 ** (power + 1)))
        shown = F.format_string(
            "%.1f %s", F.bround(value / F.lit(float(1024**power)), 1), F.lit(unit)
        )
        expr = F.when(cond, shown) if expr is None else expr.when(cond, shown)
    last = len(SIZE_UNITS) - 1
    top = F.format_string(
        "%.1f %s", F.bround(value / F.lit(float(1024**last)), 1), F.lit(SIZE_UNITS[last])
    )
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(top))


def partition_value(path: Column | str, name: str = "day") -> Column:
    """Value of the first path segment ``<name>=...``; NULL when there is none."""
    pattern = f"(^|/){name}=([^/]*)"
    p = _c(path)
    return F.when(p.rlike(pattern), F.regexp_extract(p, pattern, 2))


def model_family(name: Column | str) -> Column:
    """Job family: every '_optimized' removed, then every '_baseline' removed."""
    return F.replace(F.replace(_c(name), F.lit(OPTIMIZED_SUFFIX), F.lit("")), F.lit(BASELINE_SUFFIX), F.lit(""))


def model_type(name: Column | str) -> Column:
    """'optimized' when the job name ends with '_optimized', else 'baseline'."""
    return F.when(_c(name).endswith(OPTIMIZED_SUFFIX), F.lit("optimized")).otherwise(F.lit("baseline"))
