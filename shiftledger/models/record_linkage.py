"""Link employee keys that belong to the same person.

Candidate pairs are scored with the Fellegi-Sunter record linkage model: each piece of evidence
adds a positive or negative weight, in bits, to the log odds of a match. Keys in a block are
compared with the block's minimum key (its anchor), so the number of pairs grows linearly rather
than quadratically. Where a name is rare enough to match on its own, unmatched keys are retried
against additional anchors.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    log2,
    overlay,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shiftledger.concurrency import run_concurrently
from shiftledger.functions import ids
from shiftledger.functions.values import clamp_non_negative, or_zero, worked
from shiftledger.operators.frames import union_all
from shiftledger.operators.graph import connected_components
from shiftledger.operators.skew import broadcast_or_salted_lookup, with_group_size
from shiftledger.plans.archive import Archive
from shiftledger.plans.identity.duplicates import NAME_KEYS, id_links, with_name_keys
from shiftledger.plans.identity.keys import with_reimported_id
from shiftledger.schemas import ATTENDANCES, DURATIONS, EMPLOYEE_FEED, NAME_FIELDS
from shiftledger.sources.workspace import materialize

# Match weights in bits. A matching name is weighted by its rarity, halved if it has a typo.
NAME_MISMATCH_BITS = {"family_key": -3.0, "given_key": -7.0}
REIMPORT_BITS = 18.0
IDENTICAL_DAY_BITS = 4.0
CONFLICTING_DAYS_BITS = -3.0

# Log odds of a match given an ID link from the source system, regardless of the employee count.
ID_LINK_ODDS_BITS = 4.0

# Penalties for keys with many links or names, which are more likely shared by several people.
BITS_PER_EXTRA_LINK = -0.75
BITS_PER_EXTRA_NAME = -2.5
EXPECTED_NAMES_PER_KEY = 2

_FULL_NAME_MISMATCH_BITS = sum(NAME_MISMATCH_BITS.values())
_PAIR_COLUMNS = ["source", "target"]


def link_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every key to a person based on names, ID links, re-imports and matching attendance.

    ``person_id`` is the person's minimum key and ``key_count`` is their number of keys. For linked
    keys, ``matched_id``, ``match_probability`` and ``evidence`` describe the highest-scoring match.
    The two placeholder keys are never linked.
    """
    archive = Archive(spark, data_dir)
    inputs = (
        _name_spellings(archive),
        _canonicalise_pairs(id_links(archive)).distinct(),
        _worked_days(archive),
    )
    spellings, links, days = run_concurrently(
        spark, (partial(materialize, df) for df in inputs)
    )
    keys = spellings.select("employee_id").distinct()
    key_count = max(keys.count(), 1)
    names = materialize(_normalised_names(spellings, key_count))

    blocks = materialize(_name_blocks(names, key_count))
    candidates = materialize(_candidate_pairs(keys, blocks, links, days))
    profiles = materialize(_build_profiles(names, links, key_count))

    def find_matches(pairs: DataFrame) -> DataFrame:
        scored = _score_pairs(_join_profiles(pairs, profiles), days, key_count)
        return materialize(scored.filter(col("bits") > 0))

    matches = _match_with_reanchoring(
        blocks.filter("is_rare"), candidates, find_matches
    )

    clusters = with_group_size(connected_components(matches), ["root"], "node")
    best_matches = (
        _symmetrise_pairs(matches)
        .groupBy("node")
        .agg(F.max(struct("bits", "other", "evidence")).alias("match"))
    )
    linked_keys = clusters.join(best_matches, "node").withColumnRenamed(
        "node", "employee_id"
    )
    return keys.join(linked_keys, "employee_id", "full").select(
        "employee_id",
        coalesce("root", "employee_id").alias("person_id"),
        coalesce("group_size", lit(1)).alias("key_count"),
        col("match.other").alias("matched_id"),
        (1 / (1 + F.pow(lit(2), -col("match.bits")))).alias("match_probability"),
        "match.evidence",
    )


def _name_spellings(archive: Archive) -> DataFrame:
    """Return every distinct name spelling recorded for each key."""
    employee_records = union_all([archive.employees, archive.accepted(EMPLOYEE_FEED)])
    return employee_records.select("employee_id", *NAME_FIELDS).distinct()


def _worked_days(archive: Archive) -> DataFrame:
    """Return the imported worked days, each with a ``signature`` hash of its date and durations."""
    signature = xxhash64("attendance_date", *map(or_zero, DURATIONS))
    days = archive.imported(ATTENDANCES).filter(worked())
    return days.select("employee_id", "attendance_date", signature.alias("signature"))


def _normalised_names(spellings: DataFrame, key_count: int) -> DataFrame:
    """Return each key's distinct normalised names, with the rarity of both name parts in bits."""
    valid_spellings = spellings.filter(~col("employee_id").isin(*ids.PLACEHOLDER_KEYS))
    names = materialize(
        with_name_keys(valid_spellings).select("employee_id", *NAME_KEYS).distinct()
    )
    for part in NAME_KEYS:
        rarity = log2(key_count / col("group_size")).alias(f"{part}_bits")
        names = with_group_size(names, [part], "employee_id").select(
            *names.columns, rarity
        )
    return names


def _name_blocks(names: DataFrame, key_count: int) -> DataFrame:
    """Block keys by name ``variant``; ``is_rare`` flags names rare enough to match on their own."""
    # Names within one typo of each other share a variant with at most one character deleted.
    full_name = concat_ws("|", *NAME_KEYS)
    variants = transform(
        sequence(lit(1), length(full_name) + 1),
        lambda pos: xxhash64(overlay(full_name, lit(""), pos, lit(1))),
    )
    is_rare = sum(col(f"{part}_bits") for part in NAME_KEYS) > math.log2(key_count)
    exploded_names = names.withColumn("variant", explode(variants))
    return exploded_names.groupBy("variant", "employee_id").agg(
        F.max(is_rare).alias("is_rare")
    )


def _candidate_pairs(
    keys: DataFrame, blocks: DataFrame, links: DataFrame, days: DataFrame
) -> DataFrame:
    """Generate the candidate pairs to score, with ``id_link`` and ``reimport`` flags."""
    name_pairs = materialize(_pair_with_min_key(blocks, ["variant"]))

    # When many keys have similar names, an identical worked day identifies the likely duplicates.
    name_groups = (
        name_pairs.groupBy("target").agg(F.min("source")).toDF("employee_id", "circle")
    )
    attendance_pairs = _pair_with_min_key(
        days.join(name_groups, "employee_id"), ["circle", "signature"]
    )

    reimports = (
        with_reimported_id(keys)
        .filter("is_taken")
        .select(
            col("employee_id").alias("source"), col("reimported_id").alias("target")
        )
    )
    candidate_sets = [
        name_pairs,
        attendance_pairs,
        reimports.withColumn("reimport", lit(True)),
        links.withColumn("id_link", lit(True)),
    ]
    return (
        _canonicalise_pairs(union_all(candidate_sets))
        .filter(col("source") != col("target"))
        .filter(~arrays_overlap(array(*_PAIR_COLUMNS), lit(list(ids.PLACEHOLDER_KEYS))))
        .groupBy(*_PAIR_COLUMNS)
        .agg(*(F.max(flag).alias(flag) for flag in ("id_link", "reimport")))
    )


def _match_with_reanchoring(
    blocks: DataFrame,
    candidates: DataFrame,
    find_matches: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the matching candidates, plus matches found among each block's remaining keys.

    Each iteration uses a block's smallest keys as anchors, removes them and their matches from the
    block, and doubles the anchor count, until every key has matched or has been an anchor.
    """
    matches = find_matches(candidates)
    anchor_count = 1
    block_window = Window.partitionBy("variant")
    while True:
        ranked = blocks.select(
            "variant",
            col("employee_id").alias("target"),
            (
                row_number().over(block_window.orderBy("employee_id")) <= anchor_count
            ).alias("is_anchor"),
            count("*").over(block_window).alias("keys"),
        )
        ranked = materialize(ranked.filter(col("keys") > 1))
        if ranked.isEmpty():
            return matches
        anchors = ranked.filter("is_anchor").select(
            "variant", col("target").alias("source")
        )
        pairs = anchors.join(ranked, "variant").filter(col("source") < col("target"))
        new_pairs = (
            pairs.select(*_PAIR_COLUMNS)
            .distinct()
            .join(candidates, _PAIR_COLUMNS, "left_anti")
        )
        new_pairs = materialize(union_all([new_pairs, candidates.limit(0)]))
        if not new_pairs.isEmpty():
            matches = matches.union(find_matches(new_pairs))
        matched_pairs = pairs.join(matches, _PAIR_COLUMNS, "left_semi")
        unmatched_keys = ranked.filter(~col("is_anchor")).join(
            matched_pairs, ["variant", "target"], "anti"
        )
        blocks = unmatched_keys.withColumnRenamed("target", "employee_id")
        anchor_count = 2 * anchor_count


def _build_profiles(names: DataFrame, links: DataFrame, key_count: int) -> DataFrame:
    """Return each key's ``names``, extra-name penalty in bits (``doubt``) and ``links`` count.

    If the penalty outweighs even the rarest name, no comparison can change the score. Those names
    are not collected, which bounds the array size.
    """
    extra_name_count = clamp_non_negative(col("group_size") - EXPECTED_NAMES_PER_KEY)
    can_affect_score = (
        col("doubt") + 2 * math.log2(key_count) > _FULL_NAME_MISMATCH_BITS
    )
    name_struct = struct(*names.drop("employee_id").columns)
    name_profiles = (
        with_group_size(names, ["employee_id"], "given_key")
        .withColumn("doubt", extra_name_count * BITS_PER_EXTRA_NAME)
        .groupBy(col("employee_id").alias("node"), "doubt")
        .agg(collect_list(when(can_affect_score, name_struct)).alias("names"))
    )
    degrees = _symmetrise_pairs(links).groupBy("node").agg(count("*").alias("links"))
    return name_profiles.join(degrees, "node", "full")


def _join_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each side's profile and ``pairs`` count, prefixed with ``source_`` or ``target_``."""
    node_stats = _symmetrise_pairs(pairs).groupBy("node").agg(count("*").alias("pairs"))
    node_stats = materialize(node_stats.join(profiles, "node", "left"))
    for side in _PAIR_COLUMNS:
        side_stats = node_stats.toDF(
            side, *(f"{side}_{name}" for name in node_stats.columns[1:])
        )
        pairs = broadcast_or_salted_lookup(pairs, side_stats, [side], _PAIR_COLUMNS)
    return materialize(pairs)


def _score_pairs(pairs: DataFrame, days: DataFrame, key_count: int) -> DataFrame:
    """Return each pair with its log odds (``bits``) and the ``evidence`` supporting a match."""
    comparisons = pairs.join(_count_common_days(pairs, days), _PAIR_COLUMNS, "left")

    def best_match_bits(source_name: Column) -> Column:
        return array_max(
            transform(
                "target_names",
                lambda target_name: _name_match_bits(source_name, target_name),
            )
        )

    prior = -math.log2(key_count)
    identical_days = col("same_days")
    common_days = col("common_days")
    name_penalty = col("source_doubt") + col("target_doubt")
    name_bits = array_max(transform("source_names", best_match_bits))
    link_penalty = (greatest("source_links", "target_links") - 1) * BITS_PER_EXTRA_LINK
    evidence = {
        "name": when(
            name_penalty.isNotNull(),
            greatest(name_bits + name_penalty, lit(_FULL_NAME_MISMATCH_BITS)),
        ),
        "id_link": when(col("id_link"), ID_LINK_ODDS_BITS - prior + link_penalty),
        "reimport": when(col("reimport"), REIMPORT_BITS),
        "attendance": when(
            identical_days * 2 > common_days, identical_days * IDENTICAL_DAY_BITS
        ).when(common_days > 0, CONFLICTING_DAYS_BITS),
    }
    match_weights = comparisons.select(
        *_PAIR_COLUMNS, *(or_zero(bits).alias(kind) for kind, bits in evidence.items())
    )
    return match_weights.select(
        *_PAIR_COLUMNS,
        sum(map(col, evidence), lit(prior)).alias("bits"),
        concat_ws("+", *(when(col(kind) > 0, kind) for kind in evidence)).alias(
            "evidence"
        ),
    )


def _name_match_bits(left: Column, right: Column) -> Column:
    return sum(
        when(left[part] == right[part], left[f"{part}_bits"])
        .when(
            levenshtein(left[part], right[part], 1) == 1,
            _rarity_bits(left, right, part) / 2,
        )
        .otherwise(mismatch_bits)
        for part, mismatch_bits in NAME_MISMATCH_BITS.items()
    )


def _rarity_bits(left: Column, right: Column, part: str) -> Column:
    """Return the rarity of the more common spelling, since a mistyped name always looks rare."""
    return least(left[f"{part}_bits"], right[f"{part}_bits"])


def _count_common_days(pairs: DataFrame, days: DataFrame) -> DataFrame:
    """Count, per pair, the days on which both keys worked and those with identical durations.

    The side that appears in more pairs may be a hot key. It is joined last, with the date in the
    join key, to spread its rows across partitions.
    """
    ordered_keys = when(
        col("source_pairs") < col("target_pairs"), array(*_PAIR_COLUMNS)
    ).otherwise(array(*reversed(_PAIR_COLUMNS)))
    return (
        pairs.select(
            *_PAIR_COLUMNS,
            ordered_keys[0].alias("quiet"),
            ordered_keys[1].alias("busy"),
        )
        .join(days.toDF("quiet", "attendance_date", "quiet_signature"), "quiet")
        .join(
            days.toDF("busy", "attendance_date", "signature"),
            ["busy", "attendance_date"],
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            count("*").alias("common_days"),
            count_if(col("signature") == col("quiet_signature")).alias("same_days"),
        )
    )


def _pair_with_min_key(df: DataFrame, blocking_columns: list[str]) -> DataFrame:
    """Pair each key in a multi-row block (``target``) with the block's minimum key (``source``)."""
    multi_row_blocks = with_group_size(df, blocking_columns, "employee_id").filter(
        col("group_size") > 1
    )
    return (
        multi_row_blocks.select("group_id", "employee_id")
        .distinct()
        .toDF(*_PAIR_COLUMNS)
    )


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {"source": least(*_PAIR_COLUMNS), "target": greatest(*_PAIR_COLUMNS)}
    )


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as ``node`` and ``other`` columns."""
    directed_edges = (
        struct(col(a).alias("node"), col(b).alias("other"))
        for a, b in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])
    )
    return pairs.select("*", inline(array(*directed_edges)))
