"""Select the most frequent rows of a frequency table without sorting it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log2

_STEPS_PER_DOUBLING = 4


def most_frequent(counts: DataFrame, count_col: str, max_rows: int) -> DataFrame:
    """Return the rows above the lowest ``count_col`` threshold that keeps at most ``max_rows``.

    Thresholds are log-scale bucket boundaries. ``counts`` should be materialized.
    """
    bucket_expr = floor(log2(count_col) * _STEPS_PER_DOUBLING)
    cumulative_rows = 0
    for bucket, n_rows in sorted(
        counts.groupBy(bucket_expr).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return counts.filter(bucket_expr > bucket)
    return counts
