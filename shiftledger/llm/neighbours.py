"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Spark range-partitions and sorts the Hilbert keys of all vectors and queries to get their exact
positions on every curve. Each curve is split into ranges with equal numbers of vectors. A query
searches the ranges that overlap its window on every curve, and the candidates are merged and ranked
by exact inner product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shiftledger.llm.arrays import expand_counts, from_lists, find_runs, to_lists
from shiftledger.llm.hilbert import HilbertCurves
from shiftledger.operators.broadcast import broadcast_if_small
from shiftledger.operators.frames import union_all
from shiftledger.operators.ranking import with_running_aggregates
from shiftledger.sources.workspace import materialize, scratch_folder

# A range with more queries than this is replicated, and its queries are salted across the copies.
QUERIES_PER_RANGE = 1 << 14

_ROWS_PER_BATCH = 512
_ROW_KEYS = ["vec_id", "lot", "is_query"]
_CELL_KEYS = ["curve", "range", "copy"]
_CANDIDATES_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the nearest neighbour search.

    The curves are fitted on at most ``sample_size`` vectors. ``reach`` is the window radius: the
    number of vectors covered on either side of a query. By default it is estimated by running a
    brute-force search for ``trial_queries`` sampled queries and taking the smallest radius that
    achieves the target ``recall``. The range size is the radius clamped to ``rows_per_range``.
    """

    curves: int = 16
    rows_per_range: tuple[int, int] = (256, 1024)
    sample_size: int = 8192
    trial_queries: int = 256
    recall: float = 0.95
    reach: int | None = None
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a one-based ``rank``,
    ``vec_id`` and the exact ``score``. Ties go to the smaller ID. A query never matches its own ID.

    Rows are dropped if the ID or vector is null, or if the vector is zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows with the same ID are deduplicated,
    keeping the best score. Other columns are ignored, and an empty input returns no rows.
    """
    with scratch_folder(vectors.sparkSession) as scratch:
        vectors, queries = _filter_valid_vectors(vectors), materialize(
            _filter_valid_vectors(queries), scratch
        )
        norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
        n_vectors, dimensions, max_norm = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        n_queries, query_dimensions = queries.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        if not (n_vectors and n_queries):
            return _merge_top_k(
                vectors.sparkSession.createDataFrame([], _CANDIDATES_SCHEMA), k
            )

        space = _SearchSpace(max(dimensions, query_dimensions), k)
        sample = space.read(_sample_rows(vectors, n_vectors, config.sample_size))[1]
        curves = HilbertCurves(sample, max_norm, config.curves, config.seed)
        positions = materialize(
            _compute_curve_positions(vectors, queries, space, curves, scratch), scratch
        )
        reach = config.reach
        if reach is None:
            ground_truth = _brute_force_search(
                vectors, _sample_rows(queries, n_queries, config.trial_queries), space
            )
            reach = _estimate_window_radius(ground_truth, positions, config.recall)

        min_rows, max_rows = config.rows_per_range
        assignments = _assign_cells(
            positions, reach, min(max(reach, min_rows), max_rows), n_vectors, scratch
        )
        cell_rows = (
            _union_vectors_and_queries(vectors, queries)
            .join(assignments, _ROW_KEYS)
            .select("*", inline("cells"))
        )
        return materialize(_merge_top_k(_searched(cell_rows, space), k))


@dataclass(frozen=True)
class _SearchSpace:
    dimensions: int
    k: int

    def read(self, rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        lengths, values = from_lists(rows["vector"])
        matrix = np.zeros((len(lengths), self.dimensions))
        matrix[np.arange(self.dimensions) < lengths[:, None]] = values
        return rows["vec_id"].to_numpy(), matrix

    def search_range(self, rows: pa.Table) -> pa.Table:
        ids, matrix = self.read(rows)
        is_query = rows["is_query"].to_numpy()
        return pa.table(
            self.best(
                ids[is_query], matrix[is_query], ids[~is_query], matrix[~is_query]
            )
        )

    def best(self, query_ids, queries, ids, matrix) -> pa.RecordBatch:
        """Return the top k matches per query. Candidates are selected by matrix product, then
        rescored in a fixed summation order so that equal vectors tie regardless of position.
        """
        candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        n_candidates = min(
            self.k + len(ids) - len(find_runs(np.sort(ids))[0]), len(ids)
        )
        tolerance = 1e-12 * np.linalg.norm(matrix, axis=1).max(initial=0)
        for start in range(0, len(query_ids) if len(ids) else 0, _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            scores = queries[batch] @ matrix.T
            is_self_match = query_ids[batch, None] == ids
            scores[is_self_match] = -np.inf
            threshold = np.partition(scores, -n_candidates, axis=1)[:, -n_candidates]
            threshold -= tolerance * np.linalg.norm(queries[batch], axis=1)
            query_idx, row_idx = np.nonzero(
                (scores >= threshold[:, None]) & ~is_self_match
            )
            exact_scores = np.zeros(len(row_idx))
            for query_values, vector_values in zip(
                queries[batch].T.copy(), matrix.T.copy()
            ):
                exact_scores += query_values[query_idx] * vector_values[row_idx]
            candidates.append((query_ids[batch][query_idx], ids[row_idx], exact_scores))
        return _select_top_k(*map(np.concatenate, zip(*candidates)), self.k)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_non_zero = exists("embedding", lambda x: x != 0)
    return rows.filter(col("vec_id").isNotNull() & is_finite & is_non_zero).select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )


def _sample_rows(rows: DataFrame, count: int, size: int) -> pa.Table:
    """Deterministically sample at most ``size`` of the ``count`` input rows."""
    row_hash = shiftrightunsigned(xxhash64("vec_id", "vector"), 1)
    # Prefilter so only the lowest hashes are sorted. Fall back to all rows if duplicates leave none.
    sample = (
        rows.filter(row_hash / 2.0**63 < 2 * size / count)
        .orderBy(row_hash)
        .limit(size)
        .toArrow()
    )
    return sample if len(sample) else rows.orderBy(row_hash).limit(size).toArrow()


def _brute_force_search(
    vectors: DataFrame, queries: pa.Table, space: _SearchSpace
) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield space.best(*space.read(queries), *space.read(batch))

    return _merge_top_k(vectors.mapInArrow(search, _CANDIDATES_SCHEMA), space.k)


def _union_vectors_and_queries(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Union vectors and queries, adding a hash (``lot``) to distinguish rows with the same ID."""
    tagged = (
        rows.withColumn("is_query", lit(rows is queries)) for rows in (vectors, queries)
    )
    return union_all(tagged).withColumn("lot", xxhash64("vec_id", "vector"))


def _compute_curve_positions(
    vectors: DataFrame,
    queries: DataFrame,
    space: _SearchSpace,
    curves: HilbertCurves,
    scratch: str,
) -> DataFrame:
    """Compute each row's ``position`` on each ``curve`` as an inclusive running count of vectors.

    Only keys are sorted, not vectors. Ties are broken by a hash that differs per curve.
    """

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, is_query in (
            (batch, flag) for batch in batches for flag in (False, True)
        ):
            rows = batch.filter(pc.equal(batch["is_query"], is_query))
            keys_by_curve = (
                curves.keys(space.read(rows)[1], is_query) if len(rows) else ()
            )
            for curve, keys in enumerate(keys_by_curve):
                buffers = [None, pa.py_buffer(keys.tobytes())]
                key_array = pa.Array.from_buffers(
                    pa.binary(keys.shape[1]), len(keys), buffers
                )
                curve_rows = rows.select(_ROW_KEYS).append_column(
                    "curve", pa.repeat(curve, len(rows))
                )
                yield curve_rows.append_column("key", key_array.cast(pa.binary()))

    schema = "vec_id long, lot long, is_query boolean, curve long, key binary"
    keys = materialize(
        _union_vectors_and_queries(vectors, queries).mapInArrow(compute_keys, schema),
        scratch,
    )
    keys = keys.withColumn("tie", F.hash("lot", "curve"))
    increments = {"position": (~col("is_query")).cast("long")}
    return with_running_aggregates(
        keys, ["curve"], ["key", "tie"], increments, scratch=scratch
    ).drop("key", "tie")


def _estimate_window_radius(
    ground_truth: DataFrame, positions: DataFrame, recall: float
) -> int:
    """Return the smallest window radius that achieves ``recall`` on a small ground-truth set.

    A query-neighbour pair counts as found if it falls within the window on any curve.
    """
    endpoints = ground_truth.select(
        "query_id", col("vec_id").alias("found_id")
    ).withColumn("is_query", explode(lit([True, False])))
    endpoints = endpoints.withColumn(
        "vec_id",
        when(endpoints.is_query, endpoints.query_id).otherwise(endpoints.found_id),
    )
    distances = (
        positions.join(broadcast(endpoints), ["vec_id", "is_query"])
        .groupBy("query_id", "found_id", "curve")
        .agg((F.max("position") - F.min("position")).alias("distance"))
        .groupBy("query_id", "found_id")
        .agg(F.min("distance").alias("distance"))
        .toArrow()["distance"]
    )
    return int(np.quantile(distances, recall, method="higher")) if len(distances) else 0


def _assign_cells(
    positions: DataFrame, reach: int, rows_per_range: int, n_vectors: int, scratch: str
) -> DataFrame:
    """Assign ``cells`` on every curve: a vector's own range, or all ranges in a query's window.

    Hot ranges are replicated to limit skew. Each copy gets all of the range's vectors and a subset
    of its queries.
    """
    is_query = col("is_query")
    position = col("position")
    radius = when(is_query, reach).otherwise(0)
    bounds = greatest(position - radius, lit(0)), least(
        position + radius, lit(n_vectors)
    )
    ranges = sequence(*(floor(bound / rows_per_range) for bound in bounds))
    assignments = positions.withColumn("range", explode(ranges))

    required_copies = ceil(F.count("*") / QUERIES_PER_RANGE).alias("copies")
    hot_ranges = (
        assignments.filter(is_query)
        .groupBy("curve", "range")
        .agg(required_copies)
        .filter("copies > 1")
    )
    copies = coalesce("copies", lit(1))
    all_salts = sequence(lit(0), copies - 1)
    salts = when(is_query, array(pmod("lot", copies))).otherwise(all_salts)
    return (
        assignments.join(
            broadcast_if_small(hot_ranges, scratch), ["curve", "range"], "left"
        )
        .withColumn("copy", explode(salts))
        .groupBy(*_ROW_KEYS)
        .agg(collect_set(struct(*_CELL_KEYS)).alias("cells"))
    )


def _searched(placed: DataFrame, space: _SearchSpace) -> DataFrame:
    cells = placed.select(*_CELL_KEYS, "vec_id", "vector", "is_query").groupBy(
        *_CELL_KEYS
    )
    return cells.applyInArrow(lambda rows: space.search_range(rows), _CANDIDATES_SCHEMA)


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return one row per query, sorted by query ID, with its top ``k`` distinct IDs and scores."""
    order = np.lexsort((ids, -scores, query_ids))
    by_pair = np.lexsort((ids[order], query_ids[order]))
    order = order[
        np.sort(by_pair[find_runs(query_ids[order[by_pair]], ids[order[by_pair]])[0]])
    ]
    starts, counts = find_runs(query_ids[order])
    counts = np.minimum(counts, k)
    query_idx, ranks = expand_counts(counts)
    top_idx = order[starts[query_idx] + ranks]
    list_columns = {
        "vec_ids": to_lists(counts, ids[top_idx]),
        "scores": to_lists(counts, scores[top_idx]),
    }
    return pa.record_batch({"query_id": query_ids[order[starts]], **list_columns})


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists in a streaming pass, keeping only its running top ``k``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            (counts, ids), (_, scores) = from_lists(combined["vec_ids"]), from_lists(
                combined["scores"]
            )
            top_k = _select_top_k(
                np.repeat(combined["query_id"].to_numpy(), counts), ids, scores, k
            )
            top_k = top_k.cast(batch.schema)
            pending = [top_k[-1:]]
            yield top_k[:-1]
        yield from pending

    by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
    merged = by_query.mapInArrow(merge, _CANDIDATES_SCHEMA)
    return merged.select("*", posexplode("vec_ids").alias("nth", "vec_id")).select(
        "query_id",
        (col("nth") + 1).alias("rank"),
        "vec_id",
        col("scores")[col("nth")].alias("score"),
    )
