import os
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shiftledger.llm import queries, token_counts
from shiftledger.llm.token_counts import count_tokens
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_document_rows,
    random_text,
    stored,
)
from tests.support import collect_sorted


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return sort_rows(
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("max_common", [0, 20])
def test_counts_match_reference_tokenizer_for_each_join_strategy(spark, max_common):
    edge_case_text = "It's  they'll\n\n  'S <|endoftext|> <|endoftext|>x 12,5²    "
    rows = make_document_rows([edge_case_text, random_text(random.Random(0), 5000)])
    counts = count_tokens(documents(spark, rows), tokenizer_file(), max_common)
    assert collect_sorted(counts) == reference_token_counts(rows)


def test_task_disables_tokenizer_parallelism(monkeypatch):
    observed_settings = []

    def fake_encode(pre_tokens, add_special_tokens):
        observed_settings.append(os.environ["TOKENIZERS_PARALLELISM"])
        return pre_tokens

    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")
    monkeypatch.setattr(
        token_counts, "text_column", lambda compute, *_: compute(pa.array(["a"]))
    )
    token_counts._count_pieces(
        SimpleNamespace(value=SimpleNamespace(encode_batch_fast=fake_encode))
    )
    assert observed_settings == ["false"]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(count_tokens(documents(spark, []), tokenizer_file())) == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_file("word_bpe_49k.json"))


def test_counts_match_reference_tokenizer_on_sample_data(spark, sample_dir):
    expected = reference_token_counts(stored(sample_dir, "documents", "doc_id", "text"))
    actual = collect_sorted(queries.document_token_counts(spark, sample_dir))
    assert actual == [(*row, row[-1] > 1024) for row in expected]
