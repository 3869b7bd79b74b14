import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from shiftledger.llm import hilbert, neighbours, queries
from shiftledger.llm.neighbours import SearchConfig, nearest_neighbours
from tests.llm.corpus import stored, table
from tests.support import collect_sorted

VECTORS_SCHEMA = pa.schema({"vec_id": "int64", "embedding": pa.list_(pa.float32())})


def recall(results, rows, query_ids, k):
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows], float)
    index_by_id = {vec_id: n for n, vec_id in enumerate(ids)}
    ground_truth = set()
    for query in query_ids:
        ranked = ids[np.lexsort((ids, -matrix @ matrix[index_by_id[query]]))]
        ground_truth |= {(query, vec_id) for vec_id in ranked[ranked != query][:k]}

    assert [row[:2] for row in results] == [
        (q, n + 1) for q in sorted(query_ids) for n in range(k)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    exact_scores = [
        matrix[index_by_id[query]] @ matrix[index_by_id[vec_id]]
        for query, _, vec_id, _ in results
    ]
    assert np.allclose([row[3] for row in results], exact_scores, rtol=1e-12)
    return len(
        ground_truth & {(query, vec_id) for query, _, vec_id, _ in results}
    ) / len(ground_truth)


def test_narrow_windows_find_clustered_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_RANGE", 3)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 24)).repeat(25, axis=0) + 0.1 * rng.normal(
        size=(1500, 24)
    )
    rows = list(
        enumerate(
            (points / np.linalg.norm(points, axis=1)[:, None]).astype("f4").tolist()
        )
    )
    vectors = table(spark, VECTORS_SCHEMA, rows)
    config = SearchConfig(curves=4, rows_per_range=(50, 50), reach=15)

    result_df = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 10, config
    )
    assert recall(collect_sorted(result_df), rows, range(0, 1500, 20), 10) >= 0.9


def test_hilbert_search_reaches_high_recall_with_under_10_percent_of_comparisons(
    spark, tmp_path, monkeypatch
):
    rng, count = np.random.default_rng(0), 100_000
    points = rng.normal(size=(1000, 32)).repeat(100, axis=0) + 0.2 * rng.normal(
        size=(count, 32)
    )
    points = rng.permutation(points / np.linalg.norm(points, axis=1)[:, None]).astype(
        "f4"
    )
    pq.write_table(
        pa.table([range(count), list(points)], VECTORS_SCHEMA), tmp_path / "v", 10_000
    )
    vectors = spark.read.parquet(str(tmp_path / "v"))
    query_ids = range(0, count, 100)
    nearest = {q: np.argpartition(points @ -points[q], 20)[:21] for q in query_ids}
    ground_truth = {
        (q, vec_id)
        for q, vec_ids in nearest.items()
        for vec_id in vec_ids
        if vec_id != q
    }
    comparisons = []
    original_search = neighbours._searched

    def search_spy(assigned_df, space):
        pair_count = count_if("is_query") * count_if(~col("is_query"))
        cells = assigned_df.groupBy("curve", "range", "copy").agg(
            pair_count.alias("pairs")
        )
        comparisons.append(cells.agg(F.sum("pairs")).first()[0])
        return original_search(assigned_df, space)

    def measure_recall(config):
        result_df = nearest_neighbours(
            vectors, vectors.filter("vec_id % 100 = 0"), 20, config
        )
        return len(
            ground_truth & set(collect_sorted(result_df, "query_id", "vec_id"))
        ) / len(ground_truth)

    def make_random_keys(cells, bits):
        return np.random.default_rng(int(cells.sum())).integers(
            0, 256, cells.T.shape, np.uint8
        )

    monkeypatch.setattr(neighbours, "_searched", search_spy)
    assert measure_recall(SearchConfig()) >= 0.9
    monkeypatch.setattr(hilbert, "hilbert_keys", make_random_keys)
    assert measure_recall(SearchConfig(curves=4, reach=600)) < 0.2
    assert comparisons[0] < comparisons[1] < count * len(query_ids) / 10


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    rows = [
        *(
            (0, [1, 0]),
            (0, [1, 0]),
            (5, [2, 1]),
            (5, [2, 1]),
            (4, [2, -1]),
            (3, [-3]),
            (2, [9, 9]),
        ),
        *enumerate(invalid_vectors, 10),
        (None, [7, 7]),
    ]
    vectors = table(spark, VECTORS_SCHEMA, rows)
    result_df = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert collect_sorted(result_df) == [
        (0, 1, 2, 9.0),
        (0, 2, 4, 2.0),
        (0, 3, 5, 2.0),
        (0, 4, 3, -3.0),
    ]


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        vectors = table(spark, VECTORS_SCHEMA, rows)
        assert collect_sorted(nearest_neighbours(vectors, vectors, 3)) == []


def test_recall_on_sample_data(spark, large_sample_dir):
    rows = stored(large_sample_dir, "embeddings", *VECTORS_SCHEMA.names)
    results = collect_sorted(queries.embedding_neighbours(spark, large_sample_dir))
    assert (
        recall(results, rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20)
        >= 0.9
    )
