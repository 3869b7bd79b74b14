"""Check the vectorized kernels against pure-Python reference implementations."""

import mmap
import os
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftledger.llm.hilbert import hilbert_keys
from shiftledger.llm.pre_tokens import PreTokenizer
from shiftledger.llm.sparse_product import least_connected, count_overlaps
from shiftledger.llm.text import (
    PUNCTUATION_TABLE,
    WHITESPACE_TABLE,
    Words,
    chunks,
    shingle_hashes,
)
from tests.llm.corpus import plain_words, spaced_words

PIECES = [
    *"aAzstrevmld1 '!\n\t\x00\x1c\x85 é社²🙂_",
    "  ",
    "abcdefgh",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.just("oftext|>")
    | st.lists(st.sampled_from(PIECES)).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.mark.parametrize(
    ("folding", "split"),
    [(WHITESPACE_TABLE, spaced_words), (PUNCTUATION_TABLE, plain_words)],
    ids=["spaces", "punctuation"],
)
@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_shingles_are_equal(folding, split, texts):
    words = Words(pa.array([None, *texts], pa.string())[1:], folding)
    expected = [split(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.strings().to_pylist() == sum(expected, [])

    shingles = [
        tuple(tokens[i : i + 3]) for tokens in expected for i in range(len(tokens))
    ]
    hashes = shingle_hashes(words.hashes(), words.offsets, 3).tolist()
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


@settings(deadline=None, max_examples=500)
@given(texts=TEXTS)
def test_pre_token_encoding_matches_full_text_encoding(tokenizer, texts):
    pre_tokens, counts = PreTokenizer(tokenizer).split(pa.array(texts, pa.string()))
    for text, text_pre_tokens in zip(
        texts, np.split(np.array(pre_tokens.to_pylist(), object), counts.cumsum())
    ):
        ids = [
            token
            for pre_token in text_pre_tokens
            for token in tokenizer.encode(pre_token).ids
        ]
        assert ids == tokenizer.encode(text or "").ids
        if "<|" not in (text or ""):
            assert len(text_pre_tokens) == len(
                tokenizer.pre_tokenizer.pre_tokenize_str(text or "")
            )


def test_special_tokens_do_not_span_text_boundaries(tokenizer):
    pre_tokens, counts = PreTokenizer(tokenizer).split(pa.array(["<|end", "oftext|>"]))
    assert (pre_tokens.to_pylist(), counts.tolist()) == (
        ["<|", "end", "oftext", "|>"],
        [2, 2],
    )


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["aaaa", None, "b" * 50, "cc", "dd", "e" * 7])
    assert [(chunk.start, chunk.stop) for chunk in chunks(texts, 8)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)), np.uint8)
    padding = -cells.shape[1] * bits % 8
    keys = [
        int.from_bytes(key.tobytes()) >> padding for key in hilbert_keys(cells.T, bits)
    ]

    assert sorted(keys) == list(range(len(cells)))
    assert set(
        np.abs(np.diff(cells[np.argsort(keys)].astype(int), axis=0)).sum(axis=1)
    ) == {1}


def test_blocked_sparse_product_matches_dense_product():
    matrix = np.random.default_rng(0).random((40, 3000)) < 0.05
    left = np.arange(40) < 25
    right = np.arange(40) >= 10
    overlaps = count_overlaps(matrix.sum(axis=1), np.nonzero(matrix)[1], left, right)
    assert (overlaps == matrix[left].astype(int) @ matrix[right].T).all()


def test_permuted_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(200)
    adjacency = np.zeros((201, 201), bool)
    adjacency[chain[:-1], chain[1:]] = True
    all_nodes = np.ones(201, bool)
    assert least_connected(adjacency, all_nodes, all_nodes).tolist() == [0] * 200 + [
        200
    ]


def test_memory_freed_during_batch_is_released_to_os():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    for _ in chunks(pa.array(["a"])):
        # The retained blocks fragment the heap so the allocator cannot trim it automatically.
        retained_blocks = [b"x" * (1 << 15) + bytes([n % 256]) for n in range(4000)][
            ::100
        ]
        rss_during_batch = get_rss_bytes()
    assert retained_blocks and rss_during_batch - get_rss_bytes() > 50 << 20
