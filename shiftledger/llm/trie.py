"""Build a prefix trie of conversations to find shared prefixes and measure prefix-cache savings.

Each node is a distinct prefix of turns, identified by its depth and a 128-bit hash: the XOR of a
position-dependent hash of each turn. The hash is a running aggregate, so a single conversation
does not need to fit in one task, and texts are reduced to digests before any shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    lead,
    lit,
    log,
    lpad,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from shiftledger.functions.fields import or_empty
from shiftledger.llm.time_forward import subtree_totals
from shiftledger.operators.frames import union_all
from shiftledger.operators.ranking import with_running_aggregates
from shiftledger.operators.skew import salted_by_counts, broadcast_or_salted_lookup
from shiftledger.sources.workspace import (
    materialize,
    materialize_with_metrics,
    eager_shuffle_cleanup,
    scratch_folder,
)

# A new shard starts where the conversation count crosses a power of SHARD_BRANCHES, and every
# SHARD_LEVELS levels. Each shard therefore has fewer than SHARD_BRANCHES branches and fewer than
# SHARD_BRANCHES * SHARD_LEVELS nodes.
SHARD_BRANCHES = 64
SHARD_LEVELS = 4096

# Conversations with more turns than this are numbered and hashed across multiple tasks.
TURNS_IN_ONE_TASK = 4096

_TOTAL_COLUMNS = ("n_nodes", "n_leaves", "saved_chars")
_TURN_COLUMNS = ("turn", "role", "text")
_TURN_ORDER = ("turn", "role", "tied_text")
_MAX_DEPTH = (1 << 63) - 1


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per node; ``endings`` maps each ``conv_id`` to its last ``node``."""

    nodes: DataFrame
    endings: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build a trie from materialized ``turns`` (``conv_id``, ``turn``, ``role`` and ``text``).

    A conversation belongs to every node that is a prefix of it. ``conversations`` may supply
    additional ``conv_id`` values; those without turns belong only to the root. Node columns:

    - ``node`` and ``parent`` (binary keys), and ``depth`` (0 for the root);
    - ``role`` and ``n_chars``: the role and text length of the node's last turn;
    - ``n_convs`` and ``conv_id``: the count and minimum ID of its conversations;
    - ``parent_conv_id``: the parent's ``conv_id``;
    - ``n_children``: the number of direct children;
    - ``n_nodes``, ``n_leaves`` and ``saved_chars``: subtree totals, including the node itself.
      ``saved_chars`` is the number of characters saved by processing each node only once.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows
    count as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Texts may have any length. Other columns are ignored, and
    input with no conversations produces no nodes.
    """
    spark = turns.sparkSession
    conv_id_source = turns if conversations is None else conversations
    with scratch_folder(spark) as scratch, eager_shuffle_cleanup(spark):
        visits = union_all(
            [_map_turns_to_nodes(turns, scratch), _root_visits(turns, conv_id_source)]
        )
        visits = materialize(visits, scratch)
        visit_counts = visits.groupBy("node").agg(count("*").alias("key_rows"))
        hot_nodes = materialize(
            visit_counts.filter(col("key_rows") >= SHARD_BRANCHES), scratch
        )
        nodes = materialize(_build_nodes(visits, hot_nodes, scratch), scratch)
        node_totals = subtree_totals(
            _with_parents(nodes, hot_nodes, scratch), _TOTAL_COLUMNS, scratch
        )
        terminal_nodes = visits.filter("is_last").select("conv_id", "node")
        return PrefixTrie(
            materialize(node_totals.drop("shard", "parent_shard")),
            materialize(terminal_nodes),
        )


def with_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``text`` of each node's last turn.

    ``nodes`` may be any subset of the trie built from the materialized ``turns``. The root's text
    is null, and null turn texts become empty strings. Only conversations referenced by the nodes
    are sorted, as digests. Each text is then fetched once, however many nodes share it.
    """
    row = struct("*").alias("row")
    conv_key = struct("conv_id").alias("conversation")
    with scratch_folder(turns.sparkSession) as scratch:
        nodes = materialize(nodes.select(row, conv_key, "depth"), scratch)
        node_convs = nodes.select(
            "conversation", lit(True).alias("is_named")
        ).distinct()
        node_convs, all_turns = materialize(node_convs, scratch), _normalize_turns(
            turns
        )
        conv_turns = broadcast_or_salted_lookup(
            all_turns, node_convs, ["conversation"], ["turn", "text"], scratch=scratch
        )
        conv_turns = materialize(
            conv_turns.filter("is_named").select("conversation.*", *_TURN_COLUMNS),
            scratch,
        )

        digests = materialize(_hash_turns(conv_turns, scratch)[0], scratch)
        depth_increment = {"depth": lit(1)}
        numbered_turns = with_running_aggregates(
            digests, ["conv_id"], _TURN_ORDER, depth_increment, scratch=scratch
        )
        numbered_turns = numbered_turns.select(conv_key, "depth", "digest")
        node_digests = materialize(
            nodes.join(numbered_turns, ["conversation", "depth"], "left"), scratch
        )
        texts = materialize(
            conv_turns.select(_turn_digest(), "text").distinct(), scratch
        )
        node_texts = broadcast_or_salted_lookup(
            node_digests, texts, ["digest"], ["conversation", "depth"], scratch=scratch
        )
        node_texts = node_texts.select(
            col("row").withField("text", col("text")).alias("row")
        )
        return materialize(node_texts).select("row.*")


def _node_key(depth: Column, high: Column, low: Column) -> Column:
    """Build a binary node key that sorts in reverse level order (deepest nodes first)."""
    words = (_MAX_DEPTH - depth, high, low)
    return unhex(concat(*(lpad(F.hex(word), 16, "0") for word in words)))


def _root_visits(turns: DataFrame, conv_id_source: DataFrame) -> DataFrame:
    zero = lit(0).cast("long")
    turn_flags = turns.select("conv_id", lit(1).alias("turns"))
    by_conversation = union_all([turn_flags, conv_id_source.select("conv_id")]).groupBy(
        "conv_id"
    )
    root_columns = {"depth": zero, "n_chars": zero, "node": _node_key(zero, zero, zero)}
    return by_conversation.agg((count("turns") == 0).alias("is_last")).withColumns(
        root_columns
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        *(or_empty(col(name)).alias(name) for name in ("role", "text")),
    )


def _turn_digest() -> Column:
    content = concat_ws(":", octet_length("role"), "role", "text")
    return unhex(sha2(content, 256)).alias("digest")


def _hash_turns(turns: DataFrame, scratch: str) -> tuple[DataFrame, bool]:
    """Return the turn digests and whether any conversation exceeds ``TURNS_IN_ONE_TASK``.

    ``length`` is set only for those long conversations. Text is retained only for conversations
    with duplicate turn numbers, where it is needed as a tie-breaker.
    """
    turns = _normalize_turns(turns)
    length = when(F.sum("count") > TURNS_IN_ONE_TASK, F.sum("count")).alias("length")
    long_or_tied = (
        turns.groupBy("conversation", "turn")
        .count()
        .groupBy("conversation")
        .agg(length, (F.max("count") > 1).alias("has_ties"))
        .filter(col("has_ties") | col("length").isNotNull())
    )
    long_or_tied, metrics = materialize_with_metrics(
        long_or_tied, {"long": count("length")}, scratch
    )
    flagged_turns = broadcast_or_salted_lookup(
        turns, long_or_tied, ["conversation"], ["turn", "text"], scratch=scratch
    )
    digests = flagged_turns.select(
        "conversation.conv_id",
        "turn",
        "role",
        "length",
        when(col("has_ties"), col("text")).alias("tied_text"),
        F.length("text").cast("long").alias("n_chars"),
        _turn_digest(),
    )
    return digests, metrics["long"] > 0


def _map_turns_to_nodes(turns: DataFrame, scratch: str) -> DataFrame:
    """Map each turn to its trie node. Long conversations are range-partitioned across tasks."""
    digests, has_long_convs = _hash_turns(turns, scratch)
    turn_hashes = {
        "high": xxhash64("digest", "depth"),
        "low": xxhash64("depth", "digest"),
    }

    turn_window = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    prefix_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    prefix_hashes = (
        digests.filter(col("length").isNull())
        .withColumn("depth", row_number().over(turn_window).cast("long"))
        .withColumns(
            {
                name: bit_xor(turn_hash).over(prefix_window)
                for name, turn_hash in turn_hashes.items()
            }
        )
        .withColumn("is_last", lead("depth").over(turn_window).isNull())
    )
    if has_long_convs:
        long_convs = materialize(digests.filter(col("length").isNotNull()), scratch)
        long_convs = with_running_aggregates(
            long_convs, ["conv_id"], _TURN_ORDER, {"depth": lit(1)}, scratch=scratch
        )
        long_convs = materialize(
            long_convs.withColumn("is_last", col("depth") == col("length")), scratch
        )
        long_convs = with_running_aggregates(
            long_convs, ["conv_id"], ["depth"], turn_hashes, bit_xor, scratch
        )
        prefix_hashes = prefix_hashes.unionByName(long_convs)

    parent_hashes = (
        col(name).bitwiseXOR(turn_hash) for name, turn_hash in turn_hashes.items()
    )
    return prefix_hashes.select(
        *("conv_id", "depth", "role", "n_chars", "is_last"),
        _node_key(col("depth"), col("high"), col("low")).alias("node"),
        _node_key(col("depth") - 1, *parent_hashes).alias("parent"),
    )


def _build_nodes(visits: DataFrame, hot_nodes: DataFrame, scratch: str) -> DataFrame:
    """Aggregate visits into nodes, each with its ``shard`` and contribution to the subtree totals.

    Every conversation that visits a node derives the same shard for it.
    """
    size_bucket = floor(log(float(SHARD_BRANCHES), "key_rows"))
    shard_window = Window.partitionBy(
        "conv_id", size_bucket, expr(f"depth div {SHARD_LEVELS}")
    )
    return (
        broadcast_or_salted_lookup(
            visits, hot_nodes, ["node"], ["conv_id"], scratch=scratch
        )
        .withColumn("shard", F.max("node").over(shard_window))
        .groupBy("node", "parent", "shard", "depth", "role", "n_chars")
        .agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            lit(1).cast("long").alias("n_nodes"),
            bool_and("is_last").cast("long").alias("n_leaves"),
            ((count("*") - 1) * col("n_chars")).alias("saved_chars"),
        )
    )


def _with_parents(nodes: DataFrame, hot_nodes: DataFrame, scratch: str) -> DataFrame:
    """Add ``parent_conv_id`` and ``parent_shard`` using a salted self-join.

    A node has no more children than conversations, so only ``hot_nodes`` can be skewed join keys.
    """
    parents = nodes.selectExpr(
        "node parent", "conv_id parent_conv_id", "shard parent_shard"
    )
    counts = hot_nodes.withColumnRenamed("node", "parent")
    return salted_by_counts(nodes, parents, ["parent"], ["node"], counts, scratch)
