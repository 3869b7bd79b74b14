"""Broadcast a join side only after checking its estimated size in bytes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shiftledger.functions.values import total
from shiftledger.sources.workspace import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 << 20

_WORD_BYTES = 8


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of ``rows`` as a join side."""
    sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return total(sum(sizes, lit(_WORD_BYTES).cast("long")))


def is_small(n_bytes: int) -> bool:
    """Return whether a size from ``estimate_total_bytes`` is within the broadcast threshold."""
    return n_bytes <= MAX_BROADCAST_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers a full scan."""
    return is_small(df.agg(estimate_total_bytes(df)).first()[0])


def hint_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Scans it, so it should be cheap to read."""
    return broadcast(df) if fits_broadcast(df) else df


def broadcast_if_small(
    rows: DataFrame, scratch: str | None = None, otherwise: DataFrame | None = None
) -> DataFrame:
    """Materialize ``rows``, estimating their size on write, and add a broadcast hint if they fit.

    Above the threshold, return ``otherwise`` if given, else the unhinted rows for a shuffle join.
    """
    materialized, metrics = materialize_with_metrics(
        rows, {"bytes": estimate_total_bytes(rows)}, scratch
    )
    if is_small(metrics["bytes"]):
        return broadcast(materialized)
    return materialized if otherwise is None else otherwise


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in kind),
            2 * _WORD_BYTES,
        )
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(kind, ArrayType | MapType):
        # Worst case: a JSON array of single digits uses only two characters per eight-byte value.
        payload_bytes = 4 * octet_length(to_json(value)).cast("long")
    else:
        return _WORD_BYTES
    return 2 * _WORD_BYTES + coalesce(payload_bytes, lit(0))
