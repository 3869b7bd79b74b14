import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit

from shiftledger.llm.fingerprints import (
    CHARACTER_PATTERN,
    EMPTY_SLOT,
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_document_rows,
    random_text,
    stored,
)

SPARK_SEED = 42


def chained_hash(*values: int | bytes) -> int:
    digest = SPARK_SEED
    for value in values:
        content = value.to_bytes(8, "little") if isinstance(value, int) else value
        digest = xxhash.xxh64_intdigest(content, digest)
    return digest


def reference_fingerprint(text: str | None, sketch: OrderMinHash) -> str:
    symbols = re.findall(sketch.symbol.replace(r"\z", r"\Z"), text or "", re.ASCII)
    assert "".join(symbols) == (text or "")
    hashes = [chained_hash(symbol.encode()) for symbol in symbols]
    slots = [[] for _ in range(sketch.slots)]
    occurrences = Counter()
    for position in range(len(symbols)):
        kmer = (
            chained_hash(*hashes[max(position + 1 - sketch.k, 0) : position + 1][::-1])
            >> 32
            << 32
        )
        rank = (
            chained_hash(kmer, occurrences[kmer].to_bytes(4, "little"))
            if occurrences[kmer]
            else kmer
        )
        rank = rank >> 32 ^ 1 << 31
        occurrences[kmer] += 1
        slots[((rank + 1) * sketch.slots - 1) >> 32].append((rank, position, kmer))

    def hash_slot(candidates):
        acc = []
        for _, kmer in sorted(
            entry[1:] for entry in sorted(candidates)[: sketch.tuple_size]
        ):
            acc = [chained_hash(*acc, kmer)]
        return f"{acc[0] >> 32:08x}" if acc else EMPTY_SLOT

    return "".join(map(hash_slot, slots))


def compute_similarities(spark, text, other_texts, sketch=OrderMinHash(slots=256)):
    pairs = documents(spark, enumerate(other_texts)).withColumn("first", lit(text))
    pairs = with_fingerprint(
        with_fingerprint(pairs, sketch=sketch), "first", "of_first", sketch
    )
    rows = pairs.select(
        "doc_id", fingerprint_similarity("fingerprint", "of_first")
    ).collect()
    return [similarity for _, similarity in sorted(rows)]


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(2, 4, 5, CHARACTER_PATTERN)]
)
def test_fingerprints_match_reference(spark, sample_dir, sketch):
    rows = make_document_rows(
        text for (text,) in stored(sample_dir, "documents", "text")[:60]
    )
    docs = documents(spark, rows)
    result_df = with_fingerprint(docs, sketch=sketch)

    assert result_df.columns == [*docs.columns, "fingerprint"]
    assert sort_rows(
        map(tuple, result_df.select("doc_id", "fingerprint").collect())
    ) == sort_rows(
        (doc_id, reference_fingerprint(text, sketch)) for doc_id, text in rows
    )


def test_similarity_decreases_as_edit_rate_increases(spark):
    rng = random.Random(1)
    text = random_text(rng, 4000)

    def apply_edits(edit_rate):
        return "".join(
            rng.choice(["", "#", f"#{c}"]) if rng.random() < edit_rate else c
            for c in text
        )

    other_texts = [
        text,
        *map(apply_edits, (0.001, 0.005, 0.02, 0.05)),
        random_text(rng, 4000),
    ]
    identical, *edited, unrelated = compute_similarities(spark, text, other_texts)
    assert (identical, unrelated) == (1, 0)
    assert edited == sorted(set(edited), reverse=True) and 0.9 < edited[0] < 1


def test_detects_reordering_and_repetition_unlike_standard_minhash(spark):
    rng = random.Random(2)
    passages = [random_text(rng, 500) for _ in range(8)]
    text = " ".join(passages)
    reordered_text = " ".join(reversed(passages))

    (unordered,) = compute_similarities(
        spark, text, [reordered_text], OrderMinHash(tuple_size=1, slots=256)
    )
    reordered, doubled = compute_similarities(
        spark, text, [reordered_text, f"{text} {text}"]
    )
    assert unordered > 0.9 and reordered < 0.25
    assert doubled == pytest.approx(0.5**2, abs=0.1)


def test_null_empty_and_short_texts(spark):
    assert compute_similarities(spark, "", [None, "", "a"]) == [1, 1, 0]
    assert compute_similarities(spark, "社", ["社", "員"]) == [1, 0]
    assert (
        spark.range(1)
        .select(fingerprint_similarity(lit(None), lit(EMPTY_SLOT)))
        .first()[0]
        is None
    )
    assert with_fingerprint(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        OrderMinHash(slots=0)


def test_suffix_of_long_repetitive_text_affects_similarity(spark):
    text = "0 " * 200_000
    identical, extended = compute_similarities(
        spark, text, [text, text + random_text(random.Random(3), 30_000)]
    )
    assert identical == 1 and 0.4 < extended < 0.9


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    with_fingerprint(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all(") == 1
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "Arrow"))
