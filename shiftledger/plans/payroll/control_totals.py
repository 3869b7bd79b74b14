"""Reconcile the import's attendance minutes using control totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from shiftledger.functions.dates import month_start
from shiftledger.functions.values import total, sum_columns
from shiftledger.operators.frames import union_all
from shiftledger.operators.merge import latest_line_agg, merge_lines, pack_values
from shiftledger.plans.archive import Archive
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    ATTENDANCES,
    DAY_KEY,
    DURATIONS,
    LOAD_ORDER,
)
from shiftledger.sources.workspace import materialize, scratch_folder

_TOTAL_COLUMNS = ("opening", "received", "superseded", "overwritten", "closing")


class ImbalanceError(Exception):
    """The merged table's minutes do not reconcile with its inputs."""


def monthly_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each duration's monthly total with the import result; raise on any mismatch."""
    archive = Archive(spark, data_dir)
    stored = archive.attendances
    with scratch_folder(spark) as scratch:
        columns = [*LOAD_ORDER, *DAY_KEY, *ATTENDANCES.values]
        lines = materialize(archive.accepted(ATTENDANCE_FEED).select(columns), scratch)
        return balance(stored, lines, merge_lines(ATTENDANCES, stored, lines))


def balance(stored: DataFrame, lines: DataFrame, merged: DataFrame) -> DataFrame:
    """Check that the minutes in ``merged`` equal opening + received - superseded - overwritten.

    Movements are computed from the inputs alone, so the check is independent of the merge.
    Returns the control totals, or raises ``ImbalanceError``.
    """
    closing_totals = merged.groupBy(month_start()).agg(*sum_columns(DURATIONS))
    partial_totals = [
        _monthly_movements(stored, lines),
        closing_totals.unpivot("month_start", list(DURATIONS), "measure", "closing"),
    ]
    totals = materialize(
        union_all(partial_totals)
        .groupBy("month_start", "measure")
        .agg(*sum_columns(_TOTAL_COLUMNS))
    )
    opening, received, superseded, overwritten, closing = map(col, _TOTAL_COLUMNS)
    if mismatch := totals.filter(
        opening + received - superseded - overwritten != closing
    ).first():
        raise ImbalanceError(f"the import does not balance: {mismatch.asDict()}")
    return totals


def _monthly_movements(stored: DataFrame, lines: DataFrame) -> DataFrame:
    received = lines.groupBy(*DAY_KEY).agg(
        latest_line_agg(DURATIONS).alias("last"), *sum_columns(DURATIONS)
    )
    has_update = col("last").isNotNull()
    measures = (
        struct(
            lit(name).alias("measure"),
            total(f"stored.{name}").alias("opening"),
            total(name).alias("received"),
            total(col(name) - col(f"last.{name}")).alias("superseded"),
            total(when(has_update, col(f"stored.{name}"))).alias("overwritten"),
        )
        for name in DURATIONS
    )
    return (
        received.join(pack_values(ATTENDANCES, stored), list(DAY_KEY), "full")
        .groupBy(month_start())
        .agg(array(*measures).alias("measures"))
        .select("month_start", inline("measures"))
    )
