"""Read a dataset's archived deliveries using the import's validation, parsing and merge logic."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shiftledger.concurrency import run_concurrently
from shiftledger.functions import fields
from shiftledger.operators import headers, parse
from shiftledger.operators.broadcast import broadcast_if_small
from shiftledger.operators.frames import union_all, with_columns_evaluated_once
from shiftledger.operators.merge import (
    merge_lines,
    merge_deduplicated,
    deduplicate_lines,
)
from shiftledger.operators.rewrite import ChangeSet, UpsertBounds, stage_changes
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    ATTENDANCES,
    DELIVERIES,
    EMPLOYEE_FEED,
    EMPLOYEES,
    FEEDS,
    Feed,
    Table,
)
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.parts import PartitionScheme


class Archive(Dataset):
    """A dataset that also has ``deliveries`` and the raw lines of their files."""

    @property
    def deliveries(self) -> DataFrame:
        return self.read(DELIVERIES)

    @property
    def raw_lines(self) -> dict[Feed, DataFrame]:
        return {feed: self.read(feed.archive) for feed in FEEDS}

    @cached_property
    def valid_deliveries(self) -> DataFrame:
        """Deliveries with both headers valid, broadcast to avoid skew from a large delivery."""
        return self.valid_among(lit(True))

    def valid_among(self, predicate: Column, scratch: str | None = None) -> DataFrame:
        """Return valid deliveries matching an ID predicate, which is pushed down to the scans."""
        lines = {feed: df.filter(predicate) for feed, df in self.raw_lines.items()}
        statuses = headers.with_file_statuses(self.deliveries.filter(predicate), lines)
        valid = statuses.filter(headers.is_valid_delivery())
        return broadcast_if_small(valid.select(*DELIVERIES.columns), scratch)

    def admitted(self, feed: Feed) -> DataFrame:
        """Return the raw data lines of valid deliveries."""
        return headers.admitted_lines(self.read(feed.archive), self.valid_deliveries)

    def parsed(self, feed: Feed) -> DataFrame:
        return parse.parse_lines(self.admitted(feed), feed)

    def accepted(self, feed: Feed) -> DataFrame:
        return parse.accepted(self.parsed(feed))

    @cached_property
    def feed_dates(self) -> DataFrame:
        """The distinct ``attendance_date`` values in the raw attendance feed."""
        return broadcast_if_small(
            self._written_dates().select("attendance_date").distinct()
        )

    def within_reach(self, table: Table) -> DataFrame:
        """Filter a daily table to the dates in the feed, usually pruning most of its history."""
        return self.read(table).join(self.feed_dates, "attendance_date", "left_semi")

    def imported(self, table: Table, by_month: bool = False) -> DataFrame:
        """Return a stored table as it would be after loading every delivery; see ``merge_lines``.

        If the feed has more rows than the table, its deduplicated rows are joined without staging.
        ``by_month`` rebalances the shuffled rows by month partition, ready for writing.
        """
        if table is EMPLOYEES:
            return merge_lines(table, self.employees, self.accepted(EMPLOYEE_FEED))

        def deduplicate_feed() -> DataFrame:
            lines = self.accepted(ATTENDANCE_FEED)
            source_lines = (
                lines if table is ATTENDANCES else parse.with_clock_times(lines)
            )
            return deduplicate_lines(table, source_lines)

        scheme = PartitionScheme(table, shards=1)
        tasks = [
            deduplicate_feed,
            lambda: self._feed_reach(scheme),
            self.count(table).first,
        ]
        updates, bounds, table_stats = run_concurrently(self.spark, tasks)
        if bounds.outnumbers(table_stats.row_count):
            return self._changed(
                table, ChangeSet(updates, bounds.parts, is_small=False), by_month
            )
        return self._changed(table, stage_changes(updates, scheme), by_month)

    def merged(self, table: Table, lines: DataFrame) -> DataFrame:
        """Return a stored table with the given feed lines upserted."""
        changes = stage_changes(
            deduplicate_lines(table, lines), PartitionScheme(table, shards=1)
        )
        return self._changed(table, changes)

    def _changed(
        self, table: Table, changes: ChangeSet, by_month: bool = False
    ) -> DataFrame:
        """Upsert changes, shuffling only affected months, or none if the changes are broadcast."""
        scheme = PartitionScheme(table, shards=1)
        stored = self.read(table)
        is_affected = scheme.within(changes.parts)
        merged = merge_deduplicated(
            table, stored.filter(is_affected), changes.rows, changes.is_small
        )
        if by_month and not changes.is_small:
            merged = (
                merged.withColumn("part", scheme.part())
                .hint("rebalance", "part")
                .drop("part")
            )
        unaffected = stored.filter(~is_affected).withColumn(
            "merge_result", lit("untouched")
        )
        return union_all([merged, unaffected])

    def _written_dates(self) -> DataFrame:
        """Return the line ``count`` per raw date string, parsing each distinct string only once."""
        position = ATTENDANCE_FEED.fields.index("attendance_date")
        raw_date = fields.field_at(col("line_text"), position).alias("text")
        date_counts = self.read(ATTENDANCE_FEED.archive).groupBy(raw_date).count()
        parsed_date = fields.to_date(fields.line_text(col("text")))
        return with_columns_evaluated_once(
            date_counts, {"attendance_date": parsed_date}
        ).dropna()

    def _feed_reach(self, scheme: PartitionScheme) -> UpsertBounds:
        """Return the count of dated lines and their partitions, collecting one row per month."""
        counts = dict(
            self._written_dates().groupBy(scheme.part()).sum("count").collect()
        )
        return UpsertBounds(sum(counts.values()), sorted(counts))
