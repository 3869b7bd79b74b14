"""Score texts for toxicity with a sparse logistic model of hashed word n-grams and skip-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from shiftledger.functions.values import total
from shiftledger.llm.arrays import (
    GOLDEN_GAMMA,
    search_sorted_keys,
    find_runs,
    mix64,
    to_lists,
)
from shiftledger.llm.ftrl import Ftrl, sigmoid
from shiftledger.llm.packets import PacketLayout, Records, bucket_bits, coalesce_records
from shiftledger.llm.text import PUNCTUATION_TABLE, Words, chunks, text_column
from shiftledger.sources.workspace import (
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
    scratch_folder,
)

# Distances between the words of a pair: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)

# Word prefixes of these byte lengths are also features, so that inflected forms share weights.
STEM_BYTES = range(4, 9)

# Pseudo-count that smooths each feature's toxic rate towards the base rate.
_PRIOR_TEXTS = 4
# Prior log odds that a feature is independent of the label.
_NEUTRAL_LOG_ODDS = 5
_BYTES_PER_FEATURE = 1


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted 64-bit hashes of the features with nonzero weights, and those weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 10_000,
    epochs: int = 5,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on the full text of the documents labelled 0 or 1 in ``labels.toxic``.

    Samples at most ``max_per_label`` documents per label by hash of ``doc_id``, and considers
    every feature that occurs in at least two of them: words, stems, bigrams and skip-grams.

    Null IDs and labels are ignored. An ID with both labels is treated as toxic, and one with
    several texts uses the text that sorts first. With no training examples, every text scores 0.5.
    """
    spark = docs.sparkSession
    with scratch_folder(spark) as scratch, eager_shuffle_cleanup(spark):
        sample = materialize(
            _sample_training_data(docs, labels, max_per_label, scratch), scratch
        )
        text_bytes = sample.agg(F.sum(octet_length("text"))).first()[0] or 0
        sums = {name: total(name) for name in ("texts", "toxic")}
        feature_counts, sums = materialize_with_metrics(
            _count_features(sample, text_bytes), sums, scratch
        )

        n_texts, n_toxic = col("texts"), col("toxic")
        value = _feature_value(
            n_texts, n_toxic, usual=(sums["toxic"] + 1) / (sums["texts"] + 2)
        )
        # Each text's gradient is bounded by the feature value, and the labels have opposite signs.
        # Features that can never exceed the L1 penalty are pruned, which changes no weights.
        candidates = feature_counts.filter(
            value * greatest(n_toxic, n_texts - n_toxic) * epochs > learner.l1
        )
        candidates = candidates.select("feature", value.alias("value")).toArrow()
        features = candidates["feature"].to_numpy().view(np.uint64)
        order = np.argsort(features)
        # The bias is appended as a constant feature present in every text.
        features, values = features[order], np.append(
            candidates["value"].to_numpy()[order], 1.0
        )
        weights = _fit(sample, features, values, epochs, learner) * values
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(features[nonzero], weights[nonzero], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row. Empty input gives empty output.

    Null text is scored as empty. Task memory is about 60 times the size of the longest text.
    """
    return docs.select("doc_id", _score(docs, model).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.filter(_score(docs, model) < threshold)


def _feature_value(n_texts: Column, n_toxic: Column, usual: float) -> Column:
    """Compute the value of a feature that occurs in ``n_texts`` texts, ``n_toxic`` of them toxic.

    The value is the absolute log odds ratio against the base rate ``usual`` (Wang and Manning,
    2012), so that hundreds of neutral words do not outweigh the few informative ones. It is scaled
    by the posterior probability that the association is not due to chance.
    """
    toxic_rate = (n_toxic + _PRIOR_TEXTS * usual) / (n_texts + _PRIOR_TEXTS)
    toxic_log_ratio = log(toxic_rate / usual)
    clean_log_ratio = log((1 - toxic_rate) / (1 - usual))
    log_likelihood_ratio = (
        n_toxic * toxic_log_ratio + (n_texts - n_toxic) * clean_log_ratio
    )
    return F.abs(toxic_log_ratio - clean_log_ratio) / (
        1 + exp(_NEUTRAL_LOG_ODDS - log_likelihood_ratio)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every occurrence of a word, stem or word pair."""
    words = Words(texts, PUNCTUATION_TABLE)
    hashes = words.hashes()
    word_to_text = np.repeat(np.arange(len(texts), dtype=np.int32), words.counts)
    text_idx, features = [word_to_text], [hashes]
    for word_idx, stems in map(words.stems, STEM_BYTES):
        text_idx.append(word_to_text[word_idx])
        features.append(stems)
    for distance in PAIR_DISTANCES:
        same_text = word_to_text[:-distance] == word_to_text[distance:]
        pairs = hashes[:-distance] * GOLDEN_GAMMA + hashes[distance:] + distance
        text_idx.append(word_to_text[distance:][same_text])
        features.append(mix64(pairs[same_text]))
    return np.concatenate(text_idx), np.concatenate(features)


def _match_known_features(
    texts: pa.Array, known_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) matches in ``known_features``."""
    text_idx, features = _extract_features(texts)
    matched, feature_idx = search_sorted_keys(known_features, features)
    pairs = np.sort(text_idx[matched].astype(np.int64) << 32 | feature_idx)
    return np.divmod(pairs[find_runs(pairs)[0]], 1 << 32)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    model_bc: Broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )
    bias = model.bias

    def score_chunk(texts: pa.Array) -> pa.Array:
        features, weights = model_bc.value
        text_idx, feature_idx = _match_known_features(texts, features)
        return pa.array(
            sigmoid(bias + np.bincount(text_idx, weights[feature_idx], len(texts)))
        )

    return text_column(score_chunk, "double", "text")


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_per_label: int, scratch: str
) -> DataFrame:
    """Return the sampling hash (``ticket``), label and text of each training document."""
    labelled = materialize(
        labels.select("doc_id", col("toxic").cast("int"))
        .filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("ticket", shiftrightunsigned(xxhash64("doc_id"), 1)),
        scratch,
    )
    sampled = labelled.limit(0)
    for label, row_count in labelled.groupBy("toxic").count().collect():
        # Pre-filter so that only hashes that can be among the lowest are sorted.
        below_cutoff = col("ticket") / 2.0**63 < 2 * (max_per_label + 100) / row_count
        candidates = labelled.filter((col("toxic") == label) & below_cutoff)
        sampled = sampled.union(candidates.orderBy("ticket").limit(max_per_label))
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return texts.groupBy("ticket", "toxic").agg(F.min("text").alias("text"))


def _count_features(sample: DataFrame, text_bytes: int) -> DataFrame:
    """Count the ``texts`` and ``toxic`` texts per feature, for features in at least two texts."""
    bits = bucket_bits(text_bytes // _BYTES_PER_FEATURE)
    layout = PacketLayout({"feature": np.uint64, "toxic": np.bool_}, bits)

    def extract_distinct_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Records]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                text_idx, features = _extract_features(batch["text"][chunk])
                dedup_keys = features + text_idx.astype(np.uint64)
                order = np.argsort(dedup_keys)
                unique_idx = order[find_runs(dedup_keys[order])[0]]
                is_toxic = batch["toxic"][chunk].to_numpy().astype(bool)
                yield {
                    "feature": features[unique_idx],
                    "toxic": is_toxic[text_idx[unique_idx]],
                }

    def pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in coalesce_records(extract_distinct_features(batches)):
            yield layout.pack(records, records["feature"])

    def count_bucket(bucket: pa.Table) -> pa.Table:
        records = layout.unpack(bucket)
        all_features = np.sort(records["feature"])
        toxic_features = np.sort(records["feature"][records["toxic"]])
        starts, n_texts = find_runs(all_features)
        features = all_features[starts[n_texts > 1]]
        n_toxic = toxic_features.searchsorted(
            features, "right"
        ) - toxic_features.searchsorted(features)
        return pa.table(
            {
                "feature": features.view(np.int64),
                "texts": n_texts[n_texts > 1],
                "toxic": n_toxic,
            }
        )

    packets = sample.select("toxic", "text").mapInArrow(pack_features, layout.schema)
    return packets.groupBy("bucket").applyInArrow(
        count_bucket, "feature long, texts long, toxic long"
    )


def _fit(
    sample: DataFrame,
    features: np.ndarray,
    values: np.ndarray,
    epochs: int,
    learner: Ftrl,
) -> np.ndarray:
    """Encode the sample in parallel, and stream it through the learner, shuffled for each epoch."""
    sc = sample.sparkSession.sparkContext
    features_bc = sc.broadcast(features)
    values_bc = sc.broadcast(values)
    bias_idx = len(features)

    def encode(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = _match_known_features(texts, features_bc.value)
        return to_lists(
            np.bincount(text_idx, minlength=len(texts)), feature_idx.astype(np.int32)
        )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            (np.append(active_features.values.to_numpy(), bias_idx), label)
            for batch in batches
            for active_features, label in zip(
                batch["present"], batch["toxic"].to_pylist()
            )
        )
        fitted = learner.fit(examples, values_bc.value)
        yield pa.record_batch(
            {"feature": np.flatnonzero(fitted), "weight": fitted[fitted != 0]}
        )

    active_features = text_column(encode, "array<int>", "text").alias("present")
    sparse_weights = (
        sample.select("ticket", "toxic", active_features)
        .withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
        .repartition(1)
        .sortWithinPartitions("epoch", xxhash64("ticket", "epoch"))
        .mapInArrow(train, "feature long, weight double")
        .toArrow()
    )
    weights = np.zeros(len(values))
    weights[sparse_weights["feature"].to_numpy()] = sparse_weights["weight"].to_numpy()
    return weights
