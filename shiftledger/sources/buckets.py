"""Read and write bucketed Parquet files.

Spark only supports bucketing through its catalog, so each read or write registers a temporary
external table and drops it afterwards, leaving the catalog unchanged.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shiftledger.sources.filesystem import escape_wildcards
from shiftledger.sources.workspace import unique_name

# Files are also sorted by these keys, so that date filters can skip data.
BUCKET_KEYS = ("attendance_date", "employee_id")


def write_buckets(
    spark: SparkSession,
    writer: DataFrameWriter,
    buckets: int,
    path: str,
    keys: Sequence[str] = BUCKET_KEYS,
) -> None:
    """Write bucketed, sorted Parquet to the new folder ``path``, with one bucket per file."""
    with _temporary_table_name(spark) as name:
        bucketed_writer = writer.bucketBy(buckets, *keys).sortBy(*keys)
        bucketed_writer.saveAsTable(name, format="parquet", path=path)


def read_buckets(
    spark: SparkSession,
    ddl: str,
    buckets: int,
    root_uri: str,
    folders: Sequence[str],
    keys: Sequence[str] = BUCKET_KEYS,
) -> DataFrame:
    """Read folders under the fully qualified ``root_uri`` as a table, one partition per bucket."""
    location = f"{escape_wildcards(root_uri)}/{{{','.join(folders)}}}"
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({ddl}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS LOCATION '{escaped}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. External tables keep their files."""
    name = unique_name("shiftledger").replace("-", "_")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
