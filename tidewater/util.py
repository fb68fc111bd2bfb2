"""Small helpers shared across the package."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def ship_package() -> None:
    """Let executor-side Python functions of this package travel with the
    task (pickled by value), so executors need not have it installed."""
    from pyspark import cloudpickle

    pkg = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(pkg)
    except ValueError:
        pass


def as_col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def q(name: str) -> str:
    """Quote a column name for use in ``F.col`` / SQL text."""
    return "`" + name.replace("`", "``") + "`"


def base_name(path_col) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(as_col(path_col), "/", -1)


def extension(path_col) -> Column:
    """Lower-cased text after the last '.' of the base name, '' when none."""
    name = base_name(path_col)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with fractions kept; null if either is null."""
    s, e = as_col(start), as_col(end)
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(1_000_000.0)


def safe_ratio(num, den) -> Column:
    """``num / den``, or 0 when the divisor is 0 or null-free zero."""
    n, d = as_col(num), as_col(den)
    return F.when(d == 0, F.lit(0.0)).otherwise(F.try_divide(n, d).cast("double"))


def round_half_up(col, places: int) -> Column:
    """Round half-up through decimal arithmetic, returned as double."""
    c = as_col(col)
    return F.round(c.cast("decimal(38,12)"), places).cast("double")
