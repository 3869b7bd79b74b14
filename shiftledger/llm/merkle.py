"""Build a Merkle manifest of a corpus: a root digest and an inclusion proof for every document.

Each source has its own tree, whose root is called a *subroot*, and a top tree combines the
subroots. A node's digest is the SHA-256 of its children's concatenated lowercase hex digests.

Proofs are computed by pointer jumping. Every node points to an ancestor, initially its parent, and
stores the proof *segment* of sibling digests along that path. Each self-join appends the ancestor's
segment and doubles the distance, so a tree of height h takes log2(h) joins. Leaves are never
ancestors, so they skip the self-joins. They are stored as one row per *run* (group of siblings) and
joined once to their parents' completed paths.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    forall,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    substring,
    transform,
    when,
)

from shiftledger.operators.frames import union_all
from shiftledger.operators.ranking import with_running_aggregates, with_prefix_sum
from shiftledger.operators.skew import salted_lookup, broadcast_or_salted_lookup
from shiftledger.sources.workspace import (
    materialize,
    eager_shuffle_cleanup,
    scratch_folder,
)

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# ID of the top tree. Source trees are numbered from 0 by their subroot's position in it.
_TOP_TREE = -1

_DIGEST_CHARS = 64


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding null fields as ``-`` and all others as ``<bytes>:<value>``."""
    strings = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in strings
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


def root_from_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Compute the root digest from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step.before, digest, step.after), 256),
    )


def build_manifest(
    docs: DataFrame,
    fan_out: int = 16,
    fields: Sequence[str] = LEAF_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a Merkle tree with one leaf per row of ``docs`` and return each leaf with its proof.

    Leaves are sorted by ``doc_id`` within each source. Each run of up to ``fan_out`` nodes is
    hashed into a parent, including a trailing single-node run, until one node remains. Subroots
    are sorted by source and combined the same way.

    Returns ``doc_id``, ``source``, the zero-based ``position`` within the source, ``leaf``,
    ``subroot``, ``root``, ``proof`` and the columns in ``keep``. A proof has one step per level
    from the leaf up, with the concatenated sibling digests ``before`` and ``after`` the node.

    Null sources form their own group, and nulls sort first. Rows with the same ID are sorted by
    digest, and each duplicate row gets its own leaf. A source's only leaf is also its subroot.
    Texts of any length are read once and never shuffled. Other columns are ignored, and empty
    input returns no rows.
    """
    if fan_out < 2:
        raise ValueError("a node needs room for two children at least")
    with scratch_folder(docs.sparkSession) as scratch, eager_shuffle_cleanup(
        docs.sparkSession
    ):
        hashed = docs.select(
            struct("source").alias("origin"),
            "doc_id",
            leaf_digest(fields).alias("digest"),
            struct("doc_id", *keep).alias("kept"),
        )
        hashed = materialize(hashed, scratch)
        sources = _index_sources(hashed, scratch)
        n_sources, max_leaves = sources.agg(F.count("*"), F.max("width")).first()
        heights = [
            _tree_height(count or 0, fan_out) for count in (max_leaves, n_sources)
        ]

        leaves = _build_leaf_nodes(hashed, sources, scratch)
        leaf_runs = materialize(_runs(leaves, fan_out, "kept"), scratch)
        source_levels = _build_levels(
            _build_parent_nodes(leaf_runs, fan_out), heights[0] - 1, fan_out, scratch
        )
        subroots = _tree_roots([leaf_runs, *source_levels], fan_out).join(
            sources.drop("width"), "tree"
        )
        subroots = materialize(subroots, scratch)
        top_levels = _build_levels(
            _build_top_leaves(subroots, n_sources), heights[1], fan_out, scratch
        )
        root = (
            (_tree_roots(top_levels, fan_out) if top_levels else subroots)
            .agg(F.max("digest"))
            .first()[0]
        )

        pointers = _parent_pointers(
            union_all([*source_levels, *top_levels] or [leaf_runs.limit(0)]), fan_out
        )
        paths = _jump_to_root(pointers, max(heights[0] - 1, 0) + heights[1], scratch)
        leaf_paths = leaf_runs.withColumn("node", _parent_name(fan_out)).join(
            paths, "node", "left"
        )
        subroot_lookup = subroots.withColumnRenamed("digest", "subroot")
        runs = materialize(
            broadcast_or_salted_lookup(
                leaf_paths, subroot_lookup, ["tree"], ["run"], leaf_runs, scratch
            )
        )

    leaf_step = when(col("width") > 1, array(_proof_step())).otherwise(array())
    return runs.select("*", posexplode("members").alias("slot", "member")).select(
        "member.kept.doc_id",
        "origin.source",
        col("member.index").alias("position"),
        col("member.digest").alias("leaf"),
        "subroot",
        lit(root).cast("string").alias("root"),
        concat(leaf_step, coalesce("segment", array())).alias("proof"),
        *(col("member.kept")[name].alias(name) for name in keep),
    )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Check that each row has a valid inclusion proof for ``root``.

    Returns ``doc_id``, ``leaf`` and ``verified``. Only ``root`` needs to be trusted. Modified rows,
    unknown rows and rows with forged proofs all fail verification.
    """
    valid_leaves = manifest.filter(_has_valid_proof(root)).select("leaf").distinct()
    leaves = materialize(docs.select("doc_id", leaf_digest(fields).alias("leaf")))
    leaves = leaves.withColumn("row", monotonically_increasing_id())
    joined = salted_lookup(
        leaves, valid_leaves.withColumn("verified", lit(True)), ["leaf"], ["row"]
    )
    return joined.select(
        "doc_id", "leaf", col("verified").isNotNull().alias("verified")
    )


def find_missing_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Find documents that ``root`` commits to but that are missing from ``docs``.

    Returns ``doc_id``, ``leaf`` and ``n_missing``, the number of missing copies. Modified rows
    count as missing, and duplicate manifest entries count once.

    A row that was also removed from the manifest is still detected, because each proof determines
    its leaf's position and the digest of the next subtree. Each contiguous range of leaves without
    proofs produces one row, with a null ID and count and that subtree's digest as ``leaf``. An
    empty result therefore means the corpus is complete.
    """
    valid_entries = manifest.filter(_has_valid_proof(root))
    entries = materialize(
        valid_entries.select(
            "doc_id", "leaf", _starting_subtree_path(), _next_subtree()
        ).distinct()
    )
    root_subtree = docs.sparkSession.range(1).select(
        array().cast("array<int>").alias("place"), lit(root).alias("leaf")
    )
    expected_subtrees = union_all(
        [root_subtree, entries.select("following.*").dropna()]
    )
    missing_subtrees = expected_subtrees.join(
        entries.select("place"), "place", "anti"
    ).select("leaf")

    expected_leaves = entries.select("doc_id", "leaf", lit(1).alias("copies"))
    actual_leaves = docs.select(
        leaf_digest(fields).alias("leaf"), lit(-1).alias("copies")
    )
    missing_leaves = (
        union_all([expected_leaves, actual_leaves])
        .groupBy("leaf")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("copies").alias("n_missing"))
        .filter(col("n_missing") > 0)
    )
    return union_all([missing_leaves, missing_subtrees]).select(
        "doc_id", "leaf", "n_missing"
    )


def _has_valid_proof(root: str) -> Column:
    """Check that a manifest row's proof reaches ``root`` through internal nodes only.

    An internal node's hash input is pure hex, while a leaf's never is. Without the hex check, a
    document whose text contains a digest could be passed off as that digest's parent.
    """
    is_hex_only = forall(
        "proof", lambda step: concat(step.before, step.after).rlike(r"^[0-9a-f]*+\z")
    )
    return is_hex_only & (root_from_proof("leaf") == root)


def _first_sibling_step(side: str) -> Column:
    """Return the one-based index of the first proof step with siblings on ``side``, or null."""
    has_siblings = transform("proof", lambda step: step[side] != "")
    return nullif(array_position(has_siblings, True), lit(0)).cast("int")


def _node_path(step_index: Column) -> Column:
    """Return the path of the node at a proof step: its sibling index, then each ancestor's."""
    remaining_steps = F.slice("proof", step_index, size("proof"))
    return transform(
        remaining_steps, lambda step: (length(step.before) / _DIGEST_CHARS).cast("int")
    )


def _starting_subtree_path() -> Column:
    """Return the path (``place``) of the highest subtree starting at a leaf; empty for the root."""
    return coalesce(_node_path(_first_sibling_step("before")), array()).alias("place")


def _next_subtree() -> Column:
    """Return the path and digest of the highest subtree that starts right after a leaf.

    Both are null for the last leaf.
    """
    step_index = _first_sibling_step("after")
    path = transform(
        _node_path(step_index), lambda slot, level: slot + (level == 0).cast("int")
    )
    digest = substring(element_at("proof", step_index).after, 1, _DIGEST_CHARS)
    return struct(path.alias("place"), digest.alias("leaf")).alias("following")


def _tree_height(n_leaves: int, fan_out: int) -> int:
    return 0 if n_leaves <= 1 else 1 + _tree_height(-(-n_leaves // fan_out), fan_out)


def _index_sources(hashed: DataFrame, scratch: str) -> DataFrame:
    """Return one row per source (``origin``) with its ``tree`` ID and leaf count (``width``)."""
    leaf_counts = hashed.groupBy("origin").agg(F.count("*").alias("width"))
    indexed = with_prefix_sum(leaf_counts, "tree", lit(1), [col("origin")], scratch)
    return materialize(indexed, scratch)


def _build_leaf_nodes(hashed: DataFrame, sources: DataFrame, scratch: str) -> DataFrame:
    """Build level-0 nodes, each with a ``tree``, ``level``, ``index`` and its level's ``width``."""
    increments = {"index": lit(1)}
    ranked = with_running_aggregates(
        hashed, ["origin"], ["doc_id", "digest"], increments, scratch=scratch
    )
    joined = broadcast_or_salted_lookup(
        ranked, sources, ["origin"], ["index"], hashed, scratch
    )
    return joined.withColumns({"level": lit(0), "index": col("index") - 1})


def _build_top_leaves(subroots: DataFrame, n_sources: int) -> DataFrame:
    return subroots.select(
        lit(_TOP_TREE).cast("long").alias("tree"),
        lit(0).alias("level"),
        lit(n_sources).cast("long").alias("width"),
        col("tree").alias("index"),
        "digest",
    )


def _runs(nodes: DataFrame, fan_out: int, *extra_columns: str) -> DataFrame:
    """Group siblings into one row per ``run``, with ``members`` sorted by index."""
    members = collect_list(struct("index", "digest", *extra_columns))
    sorted_members = array_sort(
        members, lambda left, right: (left["index"] - right["index"]).cast("int")
    )
    run = expr(f"index div {fan_out}").alias("run")
    return nodes.groupBy("tree", "level", "width", run).agg(
        sorted_members.alias("members")
    )


def _build_parent_nodes(runs: DataFrame, fan_out: int) -> DataFrame:
    child_digests = array_join("members.digest", "")
    return runs.select(
        "tree",
        (col("level") + 1).alias("level"),
        expr(f"(width - 1) div {fan_out} + 1").alias("width"),
        col("run").alias("index"),
        when(col("width") > 1, sha2(child_digests, 256))
        .otherwise(child_digests)
        .alias("digest"),
    )


def _build_levels(
    nodes: DataFrame, n_levels: int, fan_out: int, scratch: str
) -> list[DataFrame]:
    """Build the sibling runs for ``n_levels`` levels from ``nodes`` up, for all trees at once."""
    levels = []
    for _ in range(n_levels):
        levels.append(
            materialize(_runs(nodes.filter(col("width") > 1), fan_out), scratch)
        )
        nodes = _build_parent_nodes(levels[-1], fan_out)
    return levels


def _tree_roots(levels: list[DataFrame], fan_out: int) -> DataFrame:
    """Return the root ``digest`` of each ``tree``."""
    top_runs = (runs.filter(col("width") <= fan_out) for runs in levels)
    return union_all(_build_parent_nodes(runs, fan_out) for runs in top_runs).select(
        "tree", "digest"
    )


def _name(tree: Column, level: Column, index: Column) -> Column:
    return struct(
        tree.cast("long").alias("tree"), level.alias("level"), index.alias("index")
    )


def _parent_name(fan_out: int) -> Column:
    """Return the node key of a run's parent. A subroot uses its leaf key in the top tree."""
    tree = col("tree")
    is_subroot = (tree != _TOP_TREE) & (col("width") <= fan_out)
    return when(is_subroot, _name(lit(_TOP_TREE), lit(0), tree)).otherwise(
        _name(tree, col("level") + 1, col("run"))
    )


def _proof_step() -> Column:
    """Return the concatenated sibling digests before and after the member at ``slot``."""
    slot = col("slot")
    digests = col("members.digest")
    return struct(
        array_join(F.slice(digests, 1, slot), "").alias("before"),
        array_join(F.slice(digests, slot + 2, size("members")), "").alias("after"),
    )


def _parent_pointers(runs: DataFrame, fan_out: int) -> DataFrame:
    """Explode runs into one row per ``node``, with a parent pointer and a one-step segment."""
    return runs.select("*", posexplode("members.index").alias("slot", "index")).select(
        _name(col("tree"), col("level"), col("index")).alias("node"),
        _parent_name(fan_out).alias("ancestor"),
        array(_proof_step()).alias("segment"),
    )


def _jump_to_root(pointers: DataFrame, depth: int, scratch: str) -> DataFrame:
    """Extend the ``segment`` of each ``node`` to the root by pointer jumping.

    The root has no pointer, so paths stop there. The join gets more skewed with each iteration:
    more nodes share an ancestor, and fewer nodes are high enough to be one.
    """
    pointers = materialize(pointers, scratch)
    distance = 1
    while distance < depth:
        can_be_ancestor = (col("node.tree") == _TOP_TREE) | (
            col("node.level") > distance
        )
        ancestors = pointers.filter(can_be_ancestor).toDF(
            "ancestor", "further", "continuation"
        )
        next_pointers = broadcast_or_salted_lookup(
            pointers, ancestors, ["ancestor"], ["node"], scratch=scratch
        ).select(
            "node",
            coalesce("further", "ancestor").alias("ancestor"),
            concat("segment", coalesce("continuation", array())).alias("segment"),
        )
        pointers = materialize(next_pointers, scratch)
        distance = 2 * distance
    return pointers.drop("ancestor")
