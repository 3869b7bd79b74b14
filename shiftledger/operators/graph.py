"""Graph traversal over IDs using iterative joins.

Each iteration is checkpointed to the shared workspace, so query plans stay small and a lost
executor costs at most one iteration. Loops run to convergence, with no limit on path length.
"""

from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    least,
    lit,
    struct,
)

from shiftledger.operators.frames import union_all
from shiftledger.operators.skew import salt, salted_lookup
from shiftledger.sources.workspace import materialize, scratch_folder

# Most components converge in a few iterations. Build shortcut edges only for graphs that do not.
STEPS_BEFORE_SHORTCUTS = 5

# A node's edges are distributed across at most this many tasks.
SALTS_PER_NODE = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected ``edges`` (``source``, ``target``).

    Returns ``node``, ``degree``, ``root`` (the component's minimum ID) and ``distance`` (the
    shortest path length to the root). In each iteration, nodes whose root or distance improved
    propagate it to their neighbours. Edges of high-degree nodes are salted across tasks, and long
    chains are traversed using shortcut edges that double in length each iteration.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        directed_edges = materialize(_symmetrise_edges(edges), scratch)
        nodes = materialize(_initial_roots(directed_edges), scratch)
        weighted_edges = directed_edges.withColumn("length", lit(1))
        shortcuts = _iter_shortcuts(directed_edges, nodes, scratch)
        for step in count(1):
            if nodes.filter("improved").isEmpty():
                break
            if step >= STEPS_BEFORE_SHORTCUTS:
                weighted_edges = union_all([weighted_edges, *islice(shortcuts, 1)])
            nodes = materialize(_propagate_roots(nodes, weighted_edges), scratch)
        return materialize(nodes.select("node", "degree", "best.*"))


def find_chain_ends(successors: DataFrame) -> DataFrame:
    """Find the terminal node for each row of ``successors`` (``node``, ``next``).

    Adds ``end`` and ``hops`` by pointer jumping. Requires one row per node and no cycles.
    """
    with scratch_folder(successors.sparkSession) as scratch:
        paths = successors.withColumns(
            {"end": col("next"), "hops": lit(1), "moved": lit(True)}
        )
        paths = materialize(paths, scratch)
        while not paths.filter("moved").isEmpty():
            lookup = paths.select(
                col("node").alias("end"), struct("end", "hops").alias("on")
            )
            extended_paths = salted_lookup(paths, lookup, ["end"], ["node"]).select(
                "node",
                "next",
                coalesce("on.end", "end").alias("end"),
                coalesce(col("hops") + col("on.hops"), "hops").alias("hops"),
                col("on").isNotNull().alias("moved"),
            )
            paths = materialize(extended_paths, scratch)
        return materialize(paths.drop("moved"))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return (
        edges.filter(col("source") != col("target"))
        .select(inline(array(struct("source", "target"), reverse_edge)))
        .distinct()
        .select("*", salt(["target"], SALTS_PER_NODE))
    )


def _initial_roots(edges: DataFrame) -> DataFrame:
    """Set each node's root to the minimum ID within one hop and collect its edges' salts."""
    has_smaller_neighbour = F.min("target") < col("source")
    best = struct(
        least("source", F.min("target")).alias("root"),
        has_smaller_neighbour.cast("int").alias("distance"),
    )
    return (
        edges.groupBy("source")
        .agg(
            F.count("*").alias("degree"),
            collect_set("salt").alias("salts"),
            best.alias("best"),
            has_smaller_neighbour.alias("improved"),
        )
        .withColumnRenamed("source", "node")
    )


def _propagate_roots(nodes: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    active_nodes = nodes.filter("improved").select(
        col("node").alias("source"), explode("salts").alias("salt"), "best"
    )
    message = col("best").withField("distance", col("best.distance") + col("length"))
    messages = active_nodes.join(weighted_edges, ["source", "salt"]).select(
        col("target").alias("node"), message.alias("offer")
    )
    return (
        union_all([nodes, messages])
        .groupBy("node")
        .agg(
            F.max("degree").alias("degree"),
            F.max("salts").alias("salts"),
            least(F.min("best"), F.min("offer")).alias("best"),
            (F.min("offer") < F.min("best")).alias("improved"),
        )
    )


def _iter_shortcuts(
    edges: DataFrame, nodes: DataFrame, scratch: str
) -> Iterator[DataFrame]:
    """Lazily yield shortcut edges of length 2, 4, 8 and so on along chains of degree-2 nodes."""
    chain_nodes = nodes.filter(col("degree") == 2)
    sources = chain_nodes.select(
        col("node").alias("source"), explode("salts").alias("salt")
    )
    shortcuts = edges.join(sources, ["source", "salt"]).withColumns(
        {
            "length": lit(1),
            "after_source": col("target"),
            "before_target": col("source"),
        }
    )
    # A shortcut longer than the number of degree-2 nodes must be going around a cycle.
    for _ in range(chain_nodes.count().bit_length() - 1):
        shortcuts = materialize(_double_shortcuts(shortcuts), scratch)
        if shortcuts.isEmpty():
            return
        yield shortcuts


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut with the one starting at its target, without backtracking."""
    first = shortcuts.alias("first")
    second = shortcuts.alias("second")
    join_condition = (col("first.target") == col("second.source")) & (
        col("first.before_target") != col("second.after_source")
    )
    return first.join(second, join_condition).select(
        "first.source",
        "first.salt",
        "first.after_source",
        "second.target",
        "second.before_target",
        (col("first.length") + col("second.length")).alias("length"),
    )
