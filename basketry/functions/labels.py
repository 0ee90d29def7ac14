"""Human-readable labels for byte sizes and time spans, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Binary size units above bytes, each 1024 times the one before.
SIZE_UNITS = ("KB", "MB", "GB", "TB")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def size_label(n: Column | str) -> Column:
    """``N Bytes`` below 1024, else the value in KB, MB, GB or TB with two decimals.

    The unit is the largest whose divisor the value reaches (TB for everything from 1024^4).
    Rounding is half up; the separator is always a point.
    """
    n = _col(n).cast("long")
    label = F.concat(n.cast("string"), F.lit(" Bytes"))
    for power, unit in enumerate(SIZE_UNITS, start=1):
        scaled = F.round(n.cast("double") / float(1024 ** power), 2)
        label = F.when(n >= F.lit(1024 ** power), F.format_string(f"%.2f {unit}", scaled)).otherwise(label)
    return label


def duration_label(seconds: Column | str) -> Column:
    """``H hours M minutes S seconds``; hours do not wrap at 24 and units are always plural."""
    s = _col(seconds).cast("long")
    return F.format_string("%d hours %d minutes %d seconds",
                           F.floor(s / 3600), F.pmod(F.floor(s / 60), F.lit(60)), F.pmod(s, F.lit(60)))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, the fraction of a second truncated."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / 1_000_000).cast("long")
