"""Joins and group statistics for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shiftledger.operators.broadcast import fits_broadcast
from shiftledger.sources.workspace import materialize_with_metrics

# The target salt bucket size is max(ROWS_PER_SLICE, total skewed rows / MAX_SLICES). Fewer than
# MAX_SLICES keys can then need multiple buckets, so the hot key list is always small.
ROWS_PER_SLICE = 100_000
MAX_SLICES = 100_000


def salt(identity: Sequence[str], num_salts: Column | int) -> Column:
    """Hash the ``identity`` columns to a deterministic salt that is stable across task retries."""
    return pmod(xxhash64(*identity), num_salts).cast("int").alias("salt")


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    made_of: DataFrame | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Left-join ``lookup``, which has few rows per key, salting hot keys to avoid skew.

    A hot key's rows are spread evenly over salt buckets using the ``identity`` columns, which
    distinguish rows within a key. Its lookup rows are replicated to each bucket. Detecting hot keys
    scans ``rows``, so pass a stored or materialized DataFrame. If ``rows`` is an aggregation, pass
    its stored input as ``made_of`` to count that instead.
    """
    source = rows if made_of is None else made_of
    counts = source.groupBy(*keys).agg(count("*").alias("key_rows"))
    return salted_by_counts(rows, lookup, keys, identity, counts, scratch)


def salted_by_counts(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    counts: DataFrame,
    scratch: str | None = None,
) -> DataFrame:
    """Like ``salted_lookup``, using ``counts.key_rows`` as an upper bound on rows per key."""
    keys, skewed_keys = list(keys), counts.filter(col("key_rows") > ROWS_PER_SLICE)
    skewed_keys, metrics = materialize_with_metrics(
        skewed_keys, {"rows": F.sum("key_rows")}, scratch
    )
    skewed_row_count = metrics["rows"]
    if skewed_row_count is None:
        return rows.join(lookup, keys, "left")
    num_salts = ceil(
        col("key_rows") / max(ROWS_PER_SLICE, skewed_row_count / MAX_SLICES)
    ).cast("int")
    hot_keys = broadcast(
        skewed_keys.filter(num_salts > 1).select(
            struct(*keys).alias("hot_key"), num_salts.alias("salts")
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, struct(*keys) == col("hot_key"), "left").fillna(
            1, "salts"
        )

    salted_rows = with_salt_count(rows).select(
        *rows.columns, salt(identity, col("salts"))
    )
    all_salts = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    replicated_lookup = with_salt_count(lookup).select(*lookup.columns, all_salts)
    return salted_rows.join(replicated_lookup, [*keys, "salt"], "left").drop("salt")


def broadcast_or_salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    made_of: DataFrame | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Broadcast-join a stored ``lookup`` if it is small enough, else use ``salted_lookup``."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), "left")
    return salted_lookup(rows, lookup, keys, identity, made_of, scratch)


def with_group_size(rows: DataFrame, keys: Sequence[str], member_col: str) -> DataFrame:
    """Add ``group_size`` and ``group_id`` (the minimum ``member_col``) without a window sort."""
    group_stats = rows.groupBy(*keys).agg(
        count("*").alias("group_size"), F.min(member_col).alias("group_id")
    )
    return salted_lookup(rows, group_stats, keys, [member_col])
