"""Short stand-ins for whole rows, so that long texts needn't move to compare them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Iterable[str]) -> Column:
    """128 bits over all ``columns``; null equals null and differs from every value."""
    values = [v for c in columns for v in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("second"), *values).alias("b"))
