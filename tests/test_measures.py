"""Check that metrics are collected during writes without triggering extra Spark jobs."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when
from shiftledger.sources import measures
from shiftledger.sources.measures import to_counter, tally
from shiftledger.sources.workspace import materialize_with_metrics
from tests.support import (
    counting_work,
)


@pytest.mark.parametrize("rows", [0, 50_000])
def test_tally_returns_exact_counts_without_extra_job(spark, rows):
    key = when(col("id") % 3 > 0, col("id") * col("id") % 5003)
    with counting_work(spark) as job_metrics:
        _, metrics = materialize_with_metrics(
            spark.range(0, rows, 1, 7), {"keys": tally(key)}
        )

    assert to_counter(metrics["keys"]) == Counter(
        n * n % 5003 for n in range(rows) if n % 3
    )
    assert job_metrics.jobs == 1


def test_tally_over_key_limit_raises_instead_of_approximating(spark, monkeypatch):
    monkeypatch.setattr(measures, "MAX_TALLY_KEYS", 10)
    _, metrics = materialize_with_metrics(
        spark.range(1000), {"keys": tally(col("id") % 11)}
    )
    with pytest.raises(OverflowError):
        to_counter(metrics["keys"])
