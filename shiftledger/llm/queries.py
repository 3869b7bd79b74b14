"""Queries that run the corpus operators on a directory of tables with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    lit,
    sha2,
    size,
    sort_array,
)

from shiftledger.llm.chat import render_per_speaker
from shiftledger.llm.decontamination import find_contamination
from shiftledger.llm.documents import in_fold
from shiftledger.llm.jaccard import jaccard_join
from shiftledger.llm.kneser_ney import score_documents, train_language_model
from shiftledger.llm.language import (
    LanguageProfiles,
    identify_languages,
    learn_profiles,
)
from shiftledger.llm.licenses import scan_licenses
from shiftledger.llm.mixing import copies_per_row, cyclic_weights, plan_mix
from shiftledger.llm.neighbours import nearest_neighbours
from shiftledger.llm.token_counts import count_tokens
from shiftledger.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from shiftledger.sources.workspace import table_path

# Documents excluded from training, as (number of folds, held-out fold).
LANGUAGE_HOLD_OUT = (5, 0)
TOXICITY_HOLD_OUT = (3, 1)
PERPLEXITY_HOLD_OUT = (10, 0)

TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

# Far more than fits in any context window. Longer conversations are split across several rows.
TURNS_PER_ROW = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def language_profiles(docs: DataFrame) -> LanguageProfiles:
    return learn_profiles(docs.filter(~in_fold(*LANGUAGE_HOLD_OUT)))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train_toxicity(docs, labels.filter(~in_fold(*TOXICITY_HOLD_OUT)))


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of all words with cyclic weights 3, 1, 2, using a source at most twice."""
    return plan_mix(docs, cyclic_weights((3, 1, 2)), volume=1.5, max_repeats=2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-gram benchmark overlaps, and the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant, with that speaker's loss mask."""
    turns = read_table(spark, data_dir, "conversations")
    return render_per_speaker(turns, turns_per_part=TURNS_PER_ROW)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mix = copies_per_row(mix_plan(read_table(spark, data_dir, "documents")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, language_profiles(docs)).select(
        "doc_id",
        in_fold(*LANGUAGE_HOLD_OUT).alias("held_out"),
        "lang_pred",
        "score",
        "margin",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's licence mentions, and list the licences mentioned or granted."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "named", F.filter("matches", lambda m: ~m.is_notice)
    ).select(
        "doc_id",
        "n_words",
        size("named").cast("long").alias("n_base"),
        array_min("named.start").alias("first_word"),
        array_max("named.start").alias("last_word"),
        array_join(sort_array(array_distinct("named.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product, using every 20th embedding as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(vectors, query_vectors, NUM_NEIGHBOURS)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% Jaccard similarity of their five-word shingles."""
    clusters = jaccard_join(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "representative_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, training on two thirds of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(docs, toxicity_model(docs, labels)).select(
        "doc_id",
        in_fold(*TOXICITY_HOLD_OUT).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a trigram model and a unigram baseline trained on 90% of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*PERPLEXITY_HOLD_OUT)
    model = train_language_model(docs.filter(~held_out), order=3)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model[0].seen).cast("long").alias("train_tokens"),
        col("unigram_log10_probability").alias("base_score"),
        col("log10_probability").alias("score"),
        "perplexity",
    )
