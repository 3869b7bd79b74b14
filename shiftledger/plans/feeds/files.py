"""File-level checks to run before loading."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    inline,
    lit,
    struct,
    xxhash64,
)

from shiftledger.functions.fields import line_text
from shiftledger.functions.values import or_zero
from shiftledger.operators import headers
from shiftledger.operators.frames import union_all, with_columns_evaluated_once
from shiftledger.operators.positions import FILE, stretch, with_position
from shiftledger.plans.archive import Archive
from shiftledger.schemas import FEEDS
from shiftledger.sources.workspace import materialize

_HASH_COLUMNS = ("hash_a", "hash_b")


def check_feed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the presence, header validity and data line count of each file in each delivery."""
    archive = Archive(spark, data_dir)
    file_structs = (
        struct(
            lit(feed.name).alias("feed"),
            col(feed.file_column).alias("file_name"),
            headers.file_status(feed).alias("status"),
        )
        for feed in FEEDS
    )
    statuses = headers.with_file_statuses(archive.deliveries, archive.raw_lines).select(
        "delivery_id",
        inline(array(*file_structs)),
        headers.is_valid_delivery().alias("delivery_valid"),
    )
    return statuses.join(
        _all_data_lines(archive).groupBy(*FILE).count(), FILE, "left"
    ).select(
        "delivery_id",
        "feed",
        "file_name",
        "status",
        or_zero("count").alias("data_lines"),
        "delivery_valid",
    )


def feed_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data lines that the import reads from each feed, including rejected lines."""
    archive = Archive(spark, data_dir)
    return union_all(
        archive.admitted(feed).agg(
            lit(feed.name).alias("feed"), count("*").alias("lines_read")
        )
        for feed in FEEDS
    )


def repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate files, which have the same data lines in the same order.

    A file's fingerprint is its line count plus a 128-bit hash of its lines' text and positions.
    Computing positions requires a shuffle, so an order-independent first pass rules out unique
    files without one. Only the hashes of the remaining lines are shuffled, never their text.
    """
    text_lines = with_columns_evaluated_once(
        _all_data_lines(Archive(spark, data_dir)), {"text": line_text(col("line_text"))}
    )
    line_hashes = text_lines.select(
        *FILE,
        "line_no",
        stretch(),
        *(xxhash64(lit(name), "text").alias(name) for name in _HASH_COLUMNS),
    )
    segments = materialize(
        line_hashes.groupBy(*FILE, "stretch").agg(
            count("*").alias("lines"), *_xor_hashes()
        )
    )
    hash_window = Window.partitionBy("feed", "data_lines", *_HASH_COLUMNS)
    file_hashes = segments.groupBy(*FILE).agg(
        F.sum("lines").alias("data_lines"), *_xor_hashes()
    )
    candidates = file_hashes.withColumn("alike", count("*").over(hash_window)).filter(
        col("alike") > 1
    )
    fingerprints = _ordered_fingerprints(
        line_hashes, segments.join(candidates, FILE, "left_semi")
    )

    duplicate_window = Window.partitionBy(
        "feed", "data_lines", *_HASH_COLUMNS, "fingerprint"
    )
    return file_hashes.join(fingerprints, FILE, "left").select(
        *FILE,
        "data_lines",
        F.min("delivery_id").over(duplicate_window).alias("original_delivery_id"),
        count("*").over(duplicate_window).alias("copy_count"),
    )


def _ordered_fingerprints(line_hashes: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute an order-sensitive ``fingerprint`` for each file in ``segments``."""
    return (
        with_position(line_hashes, segments)
        .withColumns({name: xxhash64(name, "position") for name in _HASH_COLUMNS})
        .groupBy(*FILE)
        .agg(struct(*_xor_hashes()).alias("fingerprint"))
    )


def _xor_hashes() -> list[Column]:
    return [bit_xor(name).alias(name) for name in _HASH_COLUMNS]


def _all_data_lines(archive: Archive) -> DataFrame:
    return union_all(
        headers.data_lines(lines).withColumn("feed", lit(feed.name))
        for feed, lines in archive.raw_lines.items()
    )
