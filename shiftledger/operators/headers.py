"""Validate file headers before loading. A delivery is accepted only if both headers are valid."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shiftledger.functions.fields import line_text
from shiftledger.operators.frames import union_all
from shiftledger.schemas import ATTENDANCE_FEED, EMPLOYEE_FEED, FEEDS, Feed


def with_file_statuses(
    deliveries: DataFrame, lines_by_feed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Add each file's status to the deliveries: ok, missing, other_layout or wrong_header.

    The filter on line 0 is pushed down to the scans, so only row groups with a header are read.
    """
    headers = union_all(
        feed_lines.filter(col("line_no") == 0).select(
            "delivery_id", _header_status(feed).alias(_status_column_name(feed))
        )
        for feed, feed_lines in lines_by_feed.items()
    )
    status_cols = [_status_column_name(feed) for feed in FEEDS]
    statuses = headers.groupBy("delivery_id").agg(
        *(F.max(name).alias(name) for name in status_cols)
    )
    return deliveries.join(statuses, "delivery_id", "left").fillna(
        "missing", status_cols
    )


def is_valid_header(feed: Feed) -> Column:
    return line_text(col("line_text")) == feed.header


def check_headers(
    lines_by_feed: Mapping[Feed, DataFrame], delivery_ids: Collection[int]
) -> dict[Feed, dict[int, bool]]:
    """Return header validity by feed and delivery ID for a small set of deliveries."""
    header_filter = (col("line_no") == 0) & col("delivery_id").isin(list(delivery_ids))
    results = union_all(
        df.filter(header_filter).select(
            lit(feed.name).alias("feed"),
            "delivery_id",
            is_valid_header(feed).alias("is_right"),
        )
        for feed, df in lines_by_feed.items()
    ).collect()
    return {
        feed: {
            delivery_id: is_valid
            for name, delivery_id, is_valid in results
            if name == feed.name
        }
        for feed in lines_by_feed
    }


def file_status(feed: Feed) -> Column:
    return col(_status_column_name(feed))


def is_valid_delivery() -> Column:
    return (file_status(EMPLOYEE_FEED) == "ok") & (file_status(ATTENDANCE_FEED) == "ok")


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") > 0)


def admitted_lines(lines: DataFrame, valid_deliveries: DataFrame) -> DataFrame:
    """Return the data lines of valid deliveries, joined with their delivery's columns."""
    return data_lines(lines).join(valid_deliveries, "delivery_id")


def _status_column_name(feed: Feed) -> str:
    return f"{feed.name}_status"


def _header_status(feed: Feed) -> Column:
    text = line_text(col("line_text"))
    return (
        when(text == feed.header, "ok")
        .when(text.isin([other.header for other in FEEDS]), "other_layout")
        .otherwise("wrong_header")
    )
