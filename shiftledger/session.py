"""SparkSession setup for the CLI and tests. The jobs accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Feed lines compress about 5:1 and parsing is CPU-bound, so small files are worth
    # splitting across all cores. Large inputs are still split at maxPartitionBytes.
    "spark.sql.files.openCostInBytes": "512k",
    # The daily tables join one-to-one. On small partitions, a hash join is faster than sort-merge.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # An import generates more classes than the default codegen cache holds, and regenerated
    # classes have to be JIT-compiled again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("shiftledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
