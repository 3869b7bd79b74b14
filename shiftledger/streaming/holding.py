"""Buffer incoming lines until their delivery is admitted or refused.

Per-delivery state is stored in the ``delivery_status`` table and joined to the lines. The state
and the held lines are committed with each micro-batch, so every line is emitted exactly once.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    forall,
    lit,
    when,
)

from shiftledger.functions.values import total, sum_columns
from shiftledger.operators.broadcast import is_small, estimate_total_bytes
from shiftledger.operators.frames import union_all
from shiftledger.operators.headers import is_valid_header
from shiftledger.plans.archive import Archive
from shiftledger.schemas import DELIVERIES, FEEDS, Feed, Table
from shiftledger.sources.warehouse import Warehouse
from shiftledger.sources.workspace import materialize_with_metrics, scratch_folder
from shiftledger.streaming.job import LandingZone, StreamJob

WAITING = "waiting"
ADMITTED = "admitted"
REFUSED = "refused"

_HEADER_OK_COLUMNS = {feed: f"{feed.name}_header_ok" for feed in FEEDS}

DELIVERY_STATUS = Table(
    "delivery_status",
    DELIVERIES.keys,
    {**DELIVERIES.values, **dict.fromkeys(_HEADER_OK_COLUMNS.values(), "boolean")},
    {"status": "string", "line_count": "bigint", "held_lines": "bigint"},
)

_COUNT_COLUMNS = ("line_count", "held_lines", "new_lines")


class ResolvedLines(NamedTuple):
    """New and previously held lines, joined to their delivery's columns. None when empty."""

    admitted: DataFrame | None
    refused: DataFrame | None


def held_table(columns: dict[str, str]) -> Table:
    return Table("held_lines", columns, {})


def refused_table(columns: dict[str, str]) -> Table:
    return Table("refused_lines", columns, {})


def header_updates(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return the delivery ID and a validity flag for each header in a feed's lines."""
    header_ok = is_valid_header(feed).alias(_HEADER_OK_COLUMNS[feed])
    return lines.filter(col("line_no") == 0).select("delivery_id", header_ok)


def merge_delivery_updates(
    warehouse: Warehouse, new_lines: DataFrame, *updates: DataFrame
) -> DataFrame:
    """Merge the stored state, ``updates`` and the count of new lines into one row per delivery."""
    line_counts = new_lines.groupBy("delivery_id").agg(count("*").alias("new_lines"))
    return _aggregate_by_delivery(
        warehouse.read(DELIVERY_STATUS), line_counts, *updates
    )


def resolve_deliveries(
    warehouse: Warehouse, new_lines: DataFrame, deliveries: DataFrame
) -> ResolvedLines:
    """Update each delivery's status and hold the lines of those still waiting.

    ``deliveries`` comes from ``merge_delivery_updates``. A delivery is refused if either header is
    invalid, and admitted once it is registered and both headers are valid. Both statuses are
    final. The held lines are read only when some of them are released.
    """
    status = col("status")
    is_waiting = col("status") == WAITING
    pending_count = col("were_held") + col("new_lines")
    statuses = deliveries.withColumns(
        {"status": _derive_status(), "were_held": col("held_lines")}
    )
    counts = {
        "line_count": col("line_count") + col("new_lines"),
        "held_lines": when(is_waiting, pending_count).otherwise(0),
    }
    metric_exprs = {
        **{
            name: total(when(status == name, pending_count))
            for name in (ADMITTED, REFUSED)
        },
        "released": total(when(~is_waiting, col("were_held"))),
        "to_hold": total(when(is_waiting, col("new_lines"))),
        "bytes": estimate_total_bytes(statuses),
    }
    metrics = warehouse.replace(
        DELIVERY_STATUS, statuses.withColumns(counts), measures=metric_exprs
    )

    def filter_by_status(lines: DataFrame, target_status: str) -> DataFrame:
        matching = (
            warehouse.read(DELIVERY_STATUS)
            .filter(status == target_status)
            .select(*DELIVERIES.columns)
        )
        lookup = broadcast(matching) if is_small(metrics["bytes"]) else matching
        return lines.join(lookup, "delivery_id")

    lines, buffer_table = new_lines, held_table(dict(new_lines.dtypes))
    if metrics["released"]:
        lines = new_lines.union(warehouse.read(buffer_table))
        warehouse.replace(buffer_table, filter_by_status(lines, WAITING))
    elif metrics["to_hold"]:
        warehouse.append(buffer_table, filter_by_status(new_lines, WAITING))
    return ResolvedLines(
        *(
            filter_by_status(lines, s) if metrics[s] else None
            for s in (ADMITTED, REFUSED)
        )
    )


def feed_job(
    landing: LandingZone,
    feed: Feed,
    lines: DataFrame,
    archive_dir: str,
    process_lines: Callable[[DataFrame, Warehouse, str], None],
) -> StreamJob:
    """Build a job that processes a feed's ``lines`` once the archive shows their delivery is valid.

    Lines may arrive before their delivery and its two headers are in ``archive_dir``. They are held
    until the first batch after that, then processed or written to ``refused_lines``. That batch
    does not require new input; see ``StreamJob.wake``. ``process_lines`` also receives a scratch
    directory that is deleted after each batch, so long-running streams do not accumulate files.
    """

    def process_batch(new_lines: DataFrame, warehouse: Warehouse) -> None:
        with scratch_folder(warehouse.spark) as scratch:
            archive = Archive(warehouse.spark, archive_dir)
            deliveries = _enrich_from_archive(
                merge_delivery_updates(warehouse, new_lines), archive, scratch
            )
            admitted, refused = resolve_deliveries(warehouse, new_lines, deliveries)
            if refused is not None:
                warehouse.append(refused_table(dict(new_lines.dtypes)), refused)
            if admitted is not None:
                process_lines(admitted, warehouse, scratch)

    def trigger_if_releasable(warehouse: Warehouse) -> bool:
        if is_releasable := _can_release(
            warehouse, held_table(dict(lines.dtypes)), archive_dir
        ):
            landing.nudge(feed.archive)
        return is_releasable

    return StreamJob(lines, process_batch, reminder=trigger_if_releasable)


def _derive_status() -> Column:
    """Derive a delivery's status from its previous status, header checks and registration."""
    headers_ok = forall(
        array(*_HEADER_OK_COLUMNS.values()), lambda header_ok: header_ok
    )
    return (
        when(col("status") != WAITING, col("status"))
        .when(~headers_ok, REFUSED)
        .when(headers_ok & col("received_at").isNotNull(), ADMITTED)
        .otherwise(WAITING)
    )


def _can_release(warehouse: Warehouse, buffer_table: Table, archive_dir: str) -> bool:
    """Check whether the archive now resolves a delivery with held lines, without reading them."""
    if not warehouse.count(buffer_table):
        return False
    waiting = warehouse.read(DELIVERY_STATUS).filter(col("held_lines") > 0)
    archive = Archive(warehouse.spark, archive_dir)
    with scratch_folder(warehouse.spark) as scratch:
        enriched = _enrich_from_archive(
            waiting.withColumn("new_lines", lit(0)), archive, scratch
        )
        return not enriched.filter(_derive_status() != WAITING).isEmpty()


def _aggregate_by_delivery(*dfs: DataFrame) -> DataFrame:
    max_exprs = (
        F.max(name).alias(name) for name in (*DELIVERY_STATUS.values, "status")
    )
    return (
        union_all(dfs)
        .groupBy("delivery_id")
        .agg(*max_exprs, *sum_columns(_COUNT_COLUMNS))
    )


def _enrich_from_archive(
    deliveries: DataFrame, archive: Archive, scratch: str
) -> DataFrame:
    """Enrich unresolved deliveries from the archive, pushing their ID range down to its scans."""
    unresolved_id = when(
        coalesce("status", lit(WAITING)) == WAITING, col("delivery_id")
    )
    id_range_exprs = {"low": F.min(unresolved_id), "high": F.max(unresolved_id)}
    deliveries, id_range = materialize_with_metrics(deliveries, id_range_exprs, scratch)
    if id_range["low"] is None:
        return deliveries
    headers = (header_updates(feed, lines) for feed, lines in archive.raw_lines.items())
    updates = union_all([archive.deliveries, *headers])
    updates = updates.filter(
        col("delivery_id").between(id_range["low"], id_range["high"])
    )
    return _aggregate_by_delivery(deliveries, updates).filter(
        col("line_count") + col("new_lines") > 0
    )
