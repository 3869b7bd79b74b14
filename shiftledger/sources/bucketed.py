"""Save bucketed copies of the stored tables for shuffle-free joins."""

from shiftledger.schemas import STORED_TABLES
from shiftledger.sources.dataset import CATALOG_PREFIX, Dataset


def save_bucketed(dataset: Dataset, database: str, buckets: int) -> str:
    """Copy the four stored tables into a catalog database and return its dataset location.

    Exports and audits join the daily tables on employee and date. Bucketing on those join keys
    shuffles the tables once here instead of in every job. Each bucket is one file, sorted by
    date so that date filters can skip data. Fails if a table already exists.
    """
    dataset.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
    )
    for table in STORED_TABLES:
        keys = list(reversed(table.keys))
        writer = dataset.read(table).repartition(buckets, *keys).write.format("parquet")
        writer.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(
            f"{database}.{table.name}"
        )
    return f"{CATALOG_PREFIX}{database}"
