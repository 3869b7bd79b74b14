"""General DataFrame helpers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, explode

from shiftledger.schemas import Table


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns in order, evaluating each once per row regardless of later use.

    Predicate pushdown inlines a ``withColumn`` expression into every filter condition, and
    collapsed projections can generate methods too large for the JVM to compile. Exploding a
    single-element array adds a generator, which acts as a barrier to both optimizations.
    """
    for name, column in columns.items():
        df = df.withColumn(name, explode(array(column)))
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def iter_batches(df: DataFrame, batch_size: int) -> Iterator[tuple[Row, ...]]:
    """Iterate over rows, such as deliveries or export requests, in batches on the driver."""
    return batched(df.toLocalIterator(), batch_size)


def create_small_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a single-partition DataFrame with the table's schema from a few driver-side rows."""
    arrow_table = pa.table(
        {name: [row[name] for row in rows] for name in table.columns}
    )
    return spark.createDataFrame(arrow_table, table.ddl).coalesce(1)


def create_empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)
