"""Test that operators return the same results when no table is small enough to broadcast.

The conversations are synthetic.
"""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from shiftledger.llm import incidence, lookups, packets, token_counts
from shiftledger.llm.chat import render_per_speaker
from shiftledger.llm.jaccard import jaccard_join
from shiftledger.llm.kneser_ney import score_documents, train_language_model
from shiftledger.llm.queries import mix_plan
from shiftledger.operators import broadcast, skew
from tests.llm.corpus import documents, make_document_rows, random_text, table
from tests.llm.test_token_counts import reference_token_counts, tokenizer_file
from tests.support import collect_sorted, session_settings

TURNS_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int32", "role": "string", "text": "string"}
)
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def lower_size_thresholds(monkeypatch):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 10)
    monkeypatch.setattr(lookups, "MAX_MAPPED_BYTES", -1)
    monkeypatch.setattr(lookups, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(packets, "RECORDS_IN_MEMORY", 200)


@pytest.mark.parametrize(
    "learnt", [slice(None, None, 2), slice(0)], ids=["half", "none"]
)
def test_scores_match_when_model_is_too_large_to_memory_map(spark, monkeypatch, learnt):
    rng = random.Random(0)
    rows = make_document_rows(
        [random_text(rng, rng.randrange(200), 60) for _ in range(80)]
    )
    docs = documents(spark, rows)
    training_docs = documents(spark, rows[learnt])
    expected = collect_sorted(
        score_documents(docs, train_language_model(training_docs))
    )

    lower_size_thresholds(monkeypatch)
    model = train_language_model(training_docs)
    assert [(order.table.fits, bool(order.table.arrays)) for order in model] == [
        (False, True)
    ] * 3
    assert collect_sorted(score_documents(docs, model)) == [
        pytest.approx(row) for row in expected
    ]


def test_remote_model_shuffles_only_large_ngram_orders(spark, monkeypatch, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.large.link./models", tmp_path.as_uri())
    rng = random.Random(0)
    docs = documents(
        spark, make_document_rows([random_text(rng, 100, 20) for _ in range(80)])
    )
    expected = collect_sorted(
        score_documents(docs, train_language_model(docs, order=2))
    )

    monkeypatch.setattr(lookups, "MAX_MAPPED_BYTES", 2000)
    model = train_language_model(docs, order=2, folder="viewfs://large/models")
    assert [bool(order.table.arrays) for order in model] == [True, False]
    assert collect_sorted(score_documents(docs, model)) == [
        pytest.approx(row) for row in expected
    ]


def test_large_model_reads_texts_in_chunks_without_shuffling_them(
    spark, monkeypatch, capsys
):
    rng = random.Random(0)
    docs = documents(
        spark, make_document_rows([random_text(rng, 300, 20) for _ in range(80)])
    ).coalesce(1)
    lower_size_thresholds(monkeypatch)
    scored = score_documents(docs, train_language_model(docs, order=1))

    file_metadata = [pq.read_metadata(path) for path in scored.inputFiles()]
    text_metadata = [
        meta for meta in file_metadata if "rows" in meta.schema.to_arrow_schema().names
    ]
    assert sum(meta.num_rows for meta in text_metadata) > len(text_metadata)
    assert all(meta.num_row_groups == meta.num_rows for meta in text_metadata)
    scored.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "hashes" not in plan


def test_long_conversation_is_salted_without_changing_output(
    spark, monkeypatch, capsys
):
    long_conversation = [
        (7, turn // 3 if turn < 60 else 99, "abc"[turn % 3], f"t{turn}")
        for turn in range(90)
    ]
    turns = table(
        spark,
        TURNS_SCHEMA,
        [*long_conversation, (None, 0, None, "hi"), (1, 0, "system", "alone")],
    )
    expected = sorted(map(str, render_per_speaker(turns, turns_per_part=4).collect()))

    lower_size_thresholds(monkeypatch)
    rendered = render_per_speaker(turns, turns_per_part=4)
    assert sorted(map(str, rendered.collect())) == expected
    rendered.explain()
    assert "salt" in capsys.readouterr().out


def test_mix_plan_with_skewed_source_is_unchanged_without_broadcast(spark, monkeypatch):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 1 + n % 9), "w", f"s{n % 7}" if n % 3 else None)
        for n in range(90)
    ]
    docs = documents(spark, rows)
    expected = collect_sorted(mix_plan(docs))

    lower_size_thresholds(monkeypatch)
    assert collect_sorted(mix_plan(docs)) == expected


def test_skewed_long_pre_token_is_salted_across_partitions(spark, monkeypatch):
    hot_token = "-" * 80
    original_join = token_counts.salted_by_counts
    partition_ids = set()

    def join_spy(*args):
        joined = original_join(*args)
        hot_rows = joined.filter(col("pre_token") == hot_token)
        partition_ids.update(hot_rows.select(spark_partition_id()).collect())
        return joined

    lower_size_thresholds(monkeypatch)
    monkeypatch.setattr(token_counts, "salted_by_counts", join_spy)
    rows = [
        (doc_id, f"text {doc_id}" if doc_id % 3 else hot_token) for doc_id in range(900)
    ]
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        counts = collect_sorted(
            token_counts.count_tokens(documents(spark, rows), tokenizer_file())
        )
    assert counts == reference_token_counts(rows) and len(partition_ids) > 4


def test_heavily_duplicated_text_is_not_shuffled_on_a_single_key(
    spark, monkeypatch, capsys
):
    rng = random.Random(0)
    original_rows_fn = incidence._rows
    reread_counts = []
    duplicate_text = random_text(rng, 30)

    def rows_spy(texts, *args):
        texts.explain()
        reread_counts.append(texts.count())
        return original_rows_fn(texts, *args)

    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(incidence, "_rows", rows_spy)
    rows = [
        (n, random_text(rng, 30) if n % 3 else duplicate_text) for n in range(90)
    ] + [(90, f"{duplicate_text} end")]
    with session_settings(spark, NO_AQE_OR_BROADCAST_CONF):
        components = collect_sorted(
            jaccard_join(documents(spark, rows)), "doc_id", "component_id"
        )

    assert components == [
        (n, n if n % 3 else 0) for n, _ in rows
    ] and reread_counts == [2]
    shuffles = re.findall(r"hashpartitioning.*", capsys.readouterr().out)
    assert shuffles and all("doc_id" in keys for keys in shuffles)
