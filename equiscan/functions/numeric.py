"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL.

    Done before any window or aggregate: Spark orders NaN above every number,
    so a NaN left in place would win a ``max``.
    """
    return F.nanvl(_c(col), F.lit(None).cast("double"))


def round_half_away(col: Column | str, scale: int, precision: int | None = None) -> Column:
    """Round half away from zero; with ``precision``, store as that decimal."""
    rounded = F.round(_c(col), scale)
    if precision is None:
        return rounded
    return rounded.cast(f"decimal({precision},{scale})")


def in_billions(col: Column | str) -> Column:
    """An amount in billions, as a double; NULL stays NULL."""
    return _c(col).cast("double") / F.lit(1e9)
