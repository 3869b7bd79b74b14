"""Build a training data mix from raw documents.

The pipeline filters out toxic documents and unrecognized languages, removes near duplicates, and
drops documents that overlap a benchmark. The remaining documents are sampled to the target weights.
"""

from pyspark.sql import DataFrame, SparkSession

from shiftledger.llm import queries
from shiftledger.llm.decontamination import drop_contaminated
from shiftledger.llm.jaccard import drop_near_duplicates
from shiftledger.llm.language import filter_by_language
from shiftledger.llm.mixing import mix_documents
from shiftledger.llm.toxicity import drop_toxic
from shiftledger.sources.workspace import materialize, scratch_folder


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together.
    If there are no labels, all documents are kept.
    """
    model = queries.toxicity_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language profile."""
    return filter_by_language(docs, queries.language_profiles(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the ``benchmark`` table.

    Documents with null or empty text are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mix plan.

    Null is treated as its own source. See ``plan_mix`` for texts without words and duplicate rows.
    """
    return mix_documents(docs, queries.mix_plan(docs))


STAGES = [
    ("toxicity", toxicity),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, preserving its columns.

    Each stage's output is materialized as Parquet in the shared work directory, so losing an
    executor recomputes at most one stage. Empty input produces an empty result.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))
