"""Collect metrics during a write to avoid a second scan of the data.

Metrics are observed in the write stage. Spark counts only one attempt per task there, so they stay
exact when tasks are retried. They are delivered as a listener event, which may be dropped under
load; in that case they are recomputed in a separate job.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, struct

# Aggregate expressions and their computed values, keyed by metric name.
MetricExprs = Mapping[str, Column]
MetricValues = dict[str, Any]

# The maximum number of distinct items that approx_top_k can track.
MAX_TALLY_KEYS = 1_000_000

# How long to wait for observed metrics after a write before treating them as lost.
OBSERVATION_TIMEOUT_SECONDS = 30


def write_with_metrics[T](
    rows: DataFrame, measures: MetricExprs | None, write_fn: Callable[[DataFrame], T]
) -> tuple[T, MetricValues]:
    """Write ``rows`` with ``write_fn`` and return its result and the values of ``measures``.

    Lost metrics are recomputed from the written data if ``write_fn`` returns it. Otherwise ``rows``
    is evaluated again, so it must be deterministic.
    """
    if not measures:
        return write_fn(rows), {}
    observation = Observation()
    exprs = [expr.alias(name) for name, expr in measures.items()]
    result = write_fn(rows.observe(observation, *exprs))
    fallback_df = result if isinstance(result, DataFrame) else rows
    return (
        result,
        _await_observation(observation) or fallback_df.agg(*exprs).first().asDict(),
    )


def tally(key: Column) -> Column:
    """Build a metric that counts rows by a low-cardinality key, such as month. See ``to_counter``.

    Observations do not support grouping, but ``approx_top_k`` is exact within its capacity.
    """
    capacity = lit(MAX_TALLY_KEYS)
    counts = call_function("approx_top_k", key, capacity, capacity)
    return struct(F.count(key).alias("total"), counts.alias("counts"))


def to_counter(tally_result: Row) -> Counter:
    """Convert a ``tally`` result to exact counts, excluding null keys."""
    counts = Counter(
        {key: count for key, count in tally_result.counts if key is not None}
    )
    if counts.total() != tally_result.total:
        raise OverflowError(
            f"a tally cannot count more than {MAX_TALLY_KEYS} different keys"
        )
    return counts


def _await_observation(observation: Observation) -> MetricValues | None:
    """Return the observed metrics, or None on timeout. ``Observation.get`` can block forever."""
    results = []
    thread = Thread(target=lambda: results.append(observation.get), daemon=True)
    thread.start()
    thread.join(OBSERVATION_TIMEOUT_SECONDS)
    return results[0] if results else None
