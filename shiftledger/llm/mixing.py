"""Mix sources according to target weights using balanced sampling of whole documents."""

from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shiftledger.llm.cube import NUM_CONSTRAINTS, run_flight_phase, landing
from shiftledger.llm.documents import IDENTITY_COLUMNS, attach_documents, text_key
from shiftledger.operators.frames import union_all
from shiftledger.operators.ranking import with_prefix_sum
from shiftledger.operators.skew import broadcast_or_salted_lookup
from shiftledger.sources.workspace import materialize, scratch_folder

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

UNITS_PER_BLOCK = 256

_UNIT_COLUMNS = (*IDENTITY_COLUMNS, "source")


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sum(sources, "place", lit(1), [asc_nulls_last("source")])
        weights = array(*(lit(float(weight)) for weight in cycle))
        return ranked.withColumn("weight", weights[col("place") % len(cycle)]).drop(
            "place"
        )

    return assign_weights


def named_weights(weights: dict[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get weight 0 and are never sampled."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.0,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``volume`` times the total word count is allocated to sources by weight. Each
    target is capped at ``max_repeats`` times the source's size, and the excess is redistributed by
    weight. Each document gets the integer part of its expected number of copies. The cube method
    decides whether it gets one more, keeping both the source's word count and document count on
    target. The sample depends only on the rows and ``seed``.

    Returns one row per distinct ``doc_id``, ``text_key`` and ``source``, with ``size`` (word
    count), ``n_rows`` (input row count), ``copies`` (total across those rows), and the source's
    ``source_size`` and ``target``. Null sources form their own group. Texts that are null or have
    no words are never sampled. Other columns are ignored, and empty input returns no rows.
    """
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )
    with scratch_folder(docs.sparkSession) as scratch:
        units = materialize(
            docs.select("doc_id", text_key(), "source", word_count.alias("size"))
            .groupBy(*_UNIT_COLUMNS, "size")
            .agg(F.count("*").alias("n_rows")),
            scratch,
        )
        sources = units.groupBy("source").agg(
            F.sum(col("size") * col("n_rows")).alias("source_size"),
            F.count("*").alias("n_open"),
        )
        sources = _with_targets(
            weight_fn(materialize(sources, scratch)), volume, max_repeats
        )
        # Wrap the source in a struct to make the join key null-safe.
        join_key = {"origin": struct("source")}
        sources = materialize(
            sources.withColumns(join_key).drop("source", "weight"), scratch
        )
        sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        expected = when(col("size") > 0, sampling_rate * col("n_rows")).otherwise(0.0)
        units = (
            broadcast_or_salted_lookup(
                units.withColumns(join_key), sources, ["origin"], IDENTITY_COLUMNS
            )
            .withColumns(
                {"copies": floor(expected), "chance": expected - floor(expected)}
            )
            .drop("origin")
        )
        sampled = _sample_units(units, seed, scratch)
        copies = (col("copies") + col("chance").cast("long")).alias("copies")
        return materialize(
            sampled.select(
                *_UNIT_COLUMNS, "size", "n_rows", copies, "source_size", "target"
            )
        )


def copies_per_row(plan: DataFrame) -> DataFrame:
    """Expand a plan to one row per input row, splitting copies evenly across duplicates."""
    rows = plan.withColumn("nth", explode(_index_range(col("n_rows"))))
    return rows.withColumn("copies", expr("(copies + nth) div n_rows")).drop(
        "nth", "n_rows"
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each document, with all columns, as set by ``plan``."""
    selected = plan.filter(col("copies") > 0).select(
        *_UNIT_COLUMNS, "copies", (col("n_rows") > 1).alias("repeated")
    )
    repeats = explode(_index_range(col("copies")))
    return (
        attach_documents(docs, selected, _UNIT_COLUMNS)
        .select("row", repeats)
        .select("row.*")
    )


def _index_range(number: Column) -> Column:
    return sequence(lit(0), number - 1)


def _with_targets(sources: DataFrame, volume: float, max_repeats: float) -> DataFrame:
    """Add ``target`` by raising the words per unit of weight until no more sources hit their cap."""
    cap = col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        next_estimate = (
            (volume * total_words - max_repeats * capped_words) / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        words_per_weight = next_estimate


def _sample_units(units: DataFrame, seed: int, scratch: str) -> DataFrame:
    """Resolve every inclusion probability (``chance``) to 0 or 1 using the cube method.

    The flight phase runs on blocks of undecided units, so a large source is spread over many tasks.
    Units that remain undecided are regrouped for another round until the source has a single block,
    which also goes through the landing phase.
    """
    is_undecided = (col("chance") > 0) & (col("chance") < 1)
    decided = []
    for iteration in count():
        decided.append(units.filter(~is_undecided))
        units = units.filter(is_undecided)
        if units.isEmpty():
            return union_all(decided)
        n_blocks = ceil(col("n_open") / UNITS_PER_BLOCK)
        unit_hash = xxhash64(*_UNIT_COLUMNS, lit(seed), lit(iteration))
        units = units.withColumns(
            {
                "ticket": unit_hash,
                "block": pmod(unit_hash, n_blocks),
                "n_open": n_blocks * NUM_CONSTRAINTS,
            }
        )
        updated = units.groupBy("source", "block").applyInArrow(
            _run_block_flight_phase, units.schema.simpleString()
        )
        units = materialize(updated, scratch)


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block = block.sort_by("ticket")
    sizes = block["size"].to_numpy()
    rng = np.random.default_rng(block["ticket"][0].as_py() % (1 << 64))
    probabilities = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
    if block["n_open"][0].as_py() == NUM_CONSTRAINTS:
        probabilities = landing(probabilities, sizes)
    return pa.table(
        {**dict(zip(block.column_names, block.columns)), "chance": probabilities}
    )
