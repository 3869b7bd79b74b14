"""Sum values over every subtree of a large tree using time-forward processing.

See Chiang et al., "External-Memory Graph Algorithms" (1995).

Spark sorts the nodes deepest first, and a task visits each node once. A node pops its children's
totals from a priority queue and pushes its own total, keyed by its parent's position in the sort
order. Neither the nodes nor the messages need to fit in memory.
"""

from collections.abc import Iterator, Sequence
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when

from shiftledger.functions.values import or_zero, sum_columns
from shiftledger.llm.spill_queue import SpillingQueue
from shiftledger.operators.broadcast import is_small, estimate_total_bytes
from shiftledger.operators.frames import union_all
from shiftledger.sources.workspace import materialize, materialize_with_metrics

MESSAGES_IN_MEMORY = 1 << 17

# Keep pruning leaves from the tree of shard roots while a round removes more than this many.
ROOTS_PER_THINNING = 1 << 17


def subtree_totals(nodes: DataFrame, values: Sequence[str], scratch: str) -> DataFrame:
    """Replace the long columns ``values`` with their subtree sums, and add ``n_children``.

    ``node`` is a key that sorts before its ``parent``, which is null for a root. The tree must be
    partitioned into connected shards: ``shard`` is the root of the node's shard, and
    ``parent_shard`` is the root of its parent's shard.

    Totals are propagated up within all shards in parallel, then across the shard roots. Finally,
    shards that have child shards are recomputed to include the totals of those children.
    """

    def propagate_within_shards(rows: DataFrame) -> DataFrame:
        return _propagate_totals(rows.repartition("shard"), values)

    is_shard_root = col("node") == col("shard")
    backup_cols = {f"own_{name}": name for name in values}
    initial_cols = {
        "target": when(~is_shard_root, col("parent")),
        "n_children": lit(0).cast("long"),
    }
    nodes = nodes.withColumns(
        initial_cols | {backup: col(name) for backup, name in backup_cols.items()}
    )
    local_totals = materialize(propagate_within_shards(nodes), scratch)

    roots = local_totals.filter(is_shard_root).withColumn("target", col("parent_shard"))
    roots = roots.select("node", "shard", "parent", "target", "n_children", *values)
    target_shards, count = _find_target_shards(roots, scratch)
    roots = _aggregate_across_shards(roots, target_shards, count, values, scratch)

    messages = _aggregate_messages(
        roots.selectExpr("target AS shard", "parent AS target", *values), values
    )
    reset_nodes = local_totals.withColumns(
        initial_cols | {name: col(backup) for backup, name in backup_cols.items()}
    )
    recomputed = propagate_within_shards(
        union_all([reset_nodes.join(target_shards, "shard", "semi"), messages])
    )
    return (
        local_totals.join(target_shards, "shard", "anti")
        .unionByName(recomputed)
        .drop("target", *backup_cols)
    )


def _find_target_shards(roots: DataFrame, scratch: str) -> tuple[DataFrame, int]:
    """Return the roots' distinct target shards, with a broadcast hint if small, and their count."""
    shards = roots.select(col("target").alias("shard")).distinct()
    metric_exprs = {"count": F.count("*"), "bytes": estimate_total_bytes(shards)}
    shards, metrics = materialize_with_metrics(shards, metric_exprs, scratch)
    return broadcast(shards) if is_small(metrics["bytes"]) else shards, metrics["count"]


def _aggregate_across_shards(
    roots: DataFrame,
    target_shards: DataFrame,
    count: int,
    values: Sequence[str],
    scratch: str,
) -> DataFrame:
    """Compute the full subtree totals of the shard roots from their shard-local totals.

    All but ``count`` shards are leaves. Their totals are final, and Spark sums them by ``target``
    regardless of fan-in. Only the remaining pruned tree goes through a single queue.
    """
    leaves, internal = (
        roots.join(target_shards, "shard", how) for how in ("anti", "semi")
    )
    messages = _aggregate_messages(leaves.withColumn("shard", col("target")), values)
    if count > ROOTS_PER_THINNING:
        next_targets, next_count = _find_target_shards(internal, scratch)
        if count - next_count > ROOTS_PER_THINNING:
            leaf_totals = messages.select("shard", struct(*values).alias("sent"))
            updated_cols = {
                name: col(name) + or_zero(col("sent")[name]) for name in values
            }
            internal = (
                internal.join(leaf_totals, "shard", "left")
                .withColumns(updated_cols)
                .drop("sent")
            )
            internal_totals = _aggregate_across_shards(
                materialize(internal, scratch),
                next_targets,
                next_count,
                values,
                scratch,
            )
            return union_all([leaves, internal_totals])
    return union_all(
        [
            leaves,
            _propagate_totals(union_all([internal, messages]).repartition(1), values),
        ]
    )


def _aggregate_messages(senders: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return one message per ``shard`` and ``target``, with the count and sums of its senders."""
    grouped = senders.filter(col("target").isNotNull()).groupBy("shard", "target")
    return grouped.agg(F.count("*").alias("n_children"), *sum_columns(values))


def _propagate_totals(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """Propagate each node's totals to its ``target``, if any, within each partition.

    Rows with a null ``node`` are external messages. They sort first and are only enqueued.
    """
    capacity = MESSAGES_IN_MEMORY
    output_cols = ("n_children", *values)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        messages = SpillingQueue(capacity)
        for batch in batches:
            results = []
            columns = (
                batch[name].to_pylist() for name in ("node", "target", *output_cols)
            )
            for node, target, *sums in zip(*columns):
                for _, child_sums in () if node is None else messages.pop_due(node):
                    sums = list(map(add, sums, child_sums))
                if target is not None:
                    messages.push((target, sums if node is None else [1, *sums[1:]]))
                results.append(sums)
            for name, column in zip(output_cols, np.array(results, np.int64).T):
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, pa.array(column)
                )
            yield batch

    propagated = rows.sortWithinPartitions("node").mapInArrow(
        process_partition, rows.schema.toNullable()
    )
    return propagated.filter(col("node").isNotNull())
