"""Join helpers: NULL-safe composite keys and size-checked broadcasting of dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in estimated bytes, that is shipped whole to every executor.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Per-row allowance for fixed-width columns when estimating a dimension's size.
FIXED_ROW_BYTES = 64


def estimated_bytes(df: DataFrame, text_columns: Sequence[str] = ()) -> int:
    """Measured size bound of a (small) table: rows times a fixed allowance plus text bytes.

    One aggregate job; on a dimension table it reads little more than the footers and
    the text columns named.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in text_columns:
        aggs.append(F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)).alias(f"b_{c}"))
    row = df.agg(*aggs).first()
    text = sum(int(row[f"b_{c}"]) for c in text_columns)
    return int(row["n"]) * FIXED_ROW_BYTES + text


def broadcast_if_small(df: DataFrame, text_columns: Sequence[str] = (),
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured size is under ``max_bytes``.

    Beyond the bound the table stays a normal join side, so the join shuffles on its keys
    and adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if estimated_bytes(df, text_columns) <= max_bytes else df


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; the key columns appear once (left's)."""
    renamed = {k: f"__r_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    return left.join(r, cond, how).drop(*renamed.values())
