"""End-to-end pipeline tests on a synthetic corpus with a made-up toxic word."""

import random
from importlib import import_module

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, udf

import corpus_pipeline
from shiftledger.sources.workspace import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, random_text
from tests.support import collect_sorted


def write_side_tables(folder, labels, benchmark_items):
    for name, rows, schema in (
        ("labels", labels, {"doc_id": "int64", "toxic": "int32"}),
        ("benchmark", benchmark_items, {"item_id": "int64", "text": "string"}),
    ):
        records = [dict(zip(schema, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)), folder / f"{name}.parquet"
        )


def test_package_is_not_importable_on_test_workers(spark):
    import_udf = udf(lambda name: import_module(name).__name__)
    with pytest.raises(PythonException, match="not on this worker"):
        spark.range(1).select(import_udf(lit("shiftledger"))).collect()


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [random_text(rng, 80) for _ in range(100)]
    benchmark_text = random_text(rng, 25)
    texts = {
        **dict(enumerate(clean_texts)),
        **{
            n: f"{random_text(rng, 40)} blarg {random_text(rng, 40)}"
            for n in range(100, 140)
        },
        **{200: None, 201: "", 202: "12 34 ?"},
        **{300: clean_texts[1], 301: f"{clean_texts[2]} w1"},
        400: f"{random_text(rng, 50)} {benchmark_text}",
        None: random_text(rng, 9000),
    }
    rows = [
        (doc_id, text, "w", rng.choice(["a", "b", None]))
        for doc_id, text in texts.items()
    ]
    write_side_tables(
        tmp_path, [(n, int(n >= 100)) for n in range(130)], [(1, benchmark_text)]
    )
    docs = documents(spark, [*rows, rows[5]])

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, str(tmp_path)))
        assert output_df.columns == docs.columns
        docs, ids_by_stage[name] = output_df, [
            doc_id for (doc_id,) in collect_sorted(output_df, "doc_id")
        ]

    ids_with_duplicate = [None, *sorted([5, *range(100)])]
    assert ids_by_stage["toxicity"] == [
        *ids_with_duplicate,
        200,
        201,
        202,
        300,
        301,
        400,
    ]
    assert ids_by_stage["language"] == [*ids_with_duplicate, 300, 301, 400]
    assert ids_by_stage["near_duplicates"] == [None, *range(100), 400]
    assert ids_by_stage["decontamination"] == [None, *range(100)]
    assert set(ids_by_stage["mixing"]) <= set(ids_by_stage["decontamination"])
    assert max(map(ids_by_stage["mixing"].count, ids_by_stage["mixing"])) == 2


def test_empty_input_tables_produce_empty_output(spark, tmp_path):
    write_side_tables(tmp_path, [], [])
    pq.write_table(DOCUMENTS_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (mixed_df.columns, mixed_df.count()) == (DOCUMENTS_SCHEMA.names, 0)
