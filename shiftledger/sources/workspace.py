"""Working folders shared by all executors, and materialized tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shiftledger.sources.filesystem import FileSystem
from shiftledger.sources.measures import MetricValues, MetricExprs, write_with_metrics

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared working folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shiftledger-"))
    return sc.getCheckpointDir()


def unique_name(stem: str) -> str:
    return f"{stem}-{uuid.uuid4().hex}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use as a default output location."""
    return f"{shared_folder(spark)}/{unique_name(prefix)}"


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a temporary folder, deleted on exit. Its underscore prefix hides it from readers."""
    folder = f"{parent or shared_folder(spark)}/{unique_name('_scratch')}"
    try:
        yield folder
    finally:
        FileSystem(spark, folder).remove(folder)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query ends.

    A job with several materialized steps then only needs enough local disk for its largest step.
    """
    return setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def reuse_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily skip the shuffle for inputs co-partitioned on a subset of the join keys."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def materialize(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Evaluate a DataFrame once and truncate its lineage by writing it out and reading it back.

    The files last as long as ``scratch``, or until the application exits if none is given.
    """
    spark = rows.sparkSession
    path = f"{scratch or shared_folder(spark)}/{unique_name('rows')}"
    materialized_df = write_table(rows, path)
    if scratch is None:
        FileSystem(spark, path).remove(path, at_exit=True)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, measures: MetricExprs | None, scratch: str | None = None
) -> tuple[DataFrame, MetricValues]:
    """Like ``materialize``, but also return the values of ``measures`` without an extra job."""
    return write_with_metrics(
        rows, measures, lambda observed_df: materialize(observed_df, scratch)
    )


def write_table(
    rows: DataFrame, path: str, folder_column: str | None = None, shuffle: bool = True
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    reader = rows.sparkSession.read.schema(rows.schema)
    if folder_column:
        write_partitioned(rows, path, folder_column, shuffle)
        return reader.parquet(path).select(*rows.columns)
    rows.write.parquet(path)
    return reader.parquet(path)


def write_partitioned(
    rows: DataFrame, path: str, column: str, shuffle: bool = True
) -> None:
    """Write a new Parquet table partitioned by ``column``.

    Without ``shuffle``, every task may write a file to every partition. With it, a small partition
    gets one file, while a large one is still split across tasks.
    """
    (rows.hint("rebalance", column) if shuffle else rows).write.partitionBy(
        column
    ).parquet(path)


def save_result(
    rows: DataFrame,
    name: str,
    output_dir: str | None,
    folder_column: str | None = None,
    shuffle: bool = True,
) -> DataFrame:
    """Write a job's result as table ``name`` in ``output_dir``, which defaults to a new folder."""
    folder = output_dir or new_folder_path(rows.sparkSession, name)
    return write_table(rows, table_path(folder, name), folder_column, shuffle)


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"
