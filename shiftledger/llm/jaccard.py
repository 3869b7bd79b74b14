"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

Multiplying the document-shingle matrix by its transpose gives all pairwise overlaps. Length and
prefix filters determine which blocks can contain a match: two matching rows have similar sizes and
share one of their rarest columns. The row with the smallest key in each such column is its
*leader*, and the rows with the same leader form a *band* of the matrix. Each band is multiplied by
its transpose in tiles of bounded size. Tiles emit clusters and match counts, never pairs.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shiftledger.llm.arrays import from_lists
from shiftledger.llm.documents import IDENTITY_COLUMNS, attach_documents, text_key
from shiftledger.llm.incidence import (
    SimilarityRule,
    find_candidate_rows,
    profile_shingles,
)
from shiftledger.llm.sparse_product import least_connected, count_overlaps
from shiftledger.operators.broadcast import hint_if_small
from shiftledger.operators.frames import union_all
from shiftledger.operators.graph import connected_components
from shiftledger.operators.skew import salted_lookup, broadcast_or_salted_lookup
from shiftledger.sources.workspace import (
    materialize,
    eager_shuffle_cleanup,
    scratch_folder,
)

# Approximate row and entry limits per block. Each tile multiplies two blocks.
BLOCK_ROWS = 1024
BLOCK_ENTRIES = 1 << 20

# Unless links are counted, the rows of a large band are first compared with a sample of pivot rows
# that fills about 1 / _PIVOT_SHARE of a block.
_PIVOT_SHARE = 8

# Row kinds in a large band. Two _THIN rows have too few shared shingles to match each other, e.g.
# pages that are mostly the same boilerplate. _SETTLED rows are already connected to the leader.
_OPEN, _THIN, _SETTLED = _KINDS = range(3)


def jaccard_join(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule(), count_links: bool = False
) -> DataFrame:
    """Cluster documents whose shingle sets are similar, directly or transitively.

    Words are split on ASCII whitespace, with A-Z lowercased; a text shorter than a shingle counts
    as one shingle. Returns one row per input row: ``doc_id``, ``text_key``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` in the connected component), ``is_first`` (whether
    this is that document) and ``representative_id`` (the smallest ID among exact duplicates).

    Rows already known to be connected are not compared, so the cost of a near-duplicate cluster is
    linear in its size. ``count_links`` adds ``n_links``, the number of other rows that a row
    matches directly, which requires comparing every pair in the cluster.

    A text that is null or has no words matches nothing. A null ``doc_id`` sorts last. Duplicate
    rows match each other. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", text_key(), "text")
    with scratch_folder(spark) as scratch, eager_shuffle_cleanup(spark):
        profiles = texts.select(
            *IDENTITY_COLUMNS, profile_shingles(rule).alias("set")
        ).select(*IDENTITY_COLUMNS, "set.*")
        profiles = materialize(profiles, scratch)
        doc_key = struct(col("doc_id").isNull().alias("nameless"), *IDENTITY_COLUMNS)
        copies = materialize(
            profiles.filter(col("size") > 0)
            .groupBy("text_key")
            .agg(count("*").alias("copies"), F.min(doc_key).alias("first")),
            scratch,
        )

        representatives = copies.select("first.doc_id", "text_key")
        rows = materialize(
            find_candidate_rows(texts, profiles, representatives, rule, scratch),
            scratch,
        )
        bands = materialize(_assign_bands(rows, copies, rule, scratch), scratch)
        matches = _find_links(
            bands, partial(_tile_products, rows, rule), count_links, scratch
        )
        clusters = materialize(_assign_clusters(matches, copies, scratch), scratch)

        first_doc = coalesce("first", doc_key)
        joined = broadcast_or_salted_lookup(
            profiles.drop("sample"), clusters, ["text_key"], ["doc_id"]
        ).select(
            *IDENTITY_COLUMNS,
            col("size").alias("n_shingles"),
            first_doc.doc_id.alias("component_id"),
            (first_doc == doc_key).alias("is_first"),
            coalesce("representative", doc_key).doc_id.alias("representative_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return materialize(joined if count_links else joined.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest ``doc_id``.

    Rows without words match nothing, so they are all kept.
    """
    first_docs = jaccard_join(docs, rule).filter("is_first")
    has_duplicates = (count("*") > 1) & (F.max("n_shingles") > 0)
    retained_keys = materialize(
        first_docs.groupBy(*IDENTITY_COLUMNS).agg(has_duplicates.alias("repeated"))
    )
    return attach_documents(docs, retained_keys).select("row.*")


def _assign_bands(
    rows: DataFrame, copies: DataFrame, rule: SimilarityRule, scratch: str
) -> DataFrame:
    """Return each candidate row with its sorted ``leaders``, ``kind`` and ``copies``."""
    n_shared = size("columns").cast("long")
    is_thin = (100 + rule.percent) * n_shared < 2 * rule.percent * col("size")
    # Matching rows fall in the same or adjacent size classes, so assign each row to two.
    size_class = floor(log("size") / math.log(101 / rule.percent))
    probes = rows.select(
        "text_key",
        "size",
        n_shared.alias("entries"),
        when(is_thin, _THIN).otherwise(_OPEN).alias("kind"),
        explode(F.slice("columns", 1, "prefix")).alias("column"),
    ).withColumn("size_class", explode(array(size_class, size_class + 1)))
    leaders = (
        probes.groupBy("column", "size_class")
        .agg(F.min("text_key").alias("leader"), F.max("text_key").alias("last"))
        .filter(col("leader") != col("last"))
        .drop("last")
    )
    leaders = materialize(leaders, scratch)
    return (
        salted_lookup(
            probes, leaders, ["column", "size_class"], ["text_key"], scratch=scratch
        )
        .filter(col("leader").isNotNull())
        .groupBy("text_key", "entries", "kind")
        .agg(sort_array(collect_set("leader")).alias("leaders"))
        .join(copies.select("text_key", "copies"), "text_key")
    )


def _find_links(
    bands: DataFrame,
    multiply_tiles: Callable[[DataFrame], DataFrame],
    count_links: bool,
    scratch: str,
) -> DataFrame:
    """Return each row's local cluster ``root`` and match count for every tile where it has matches.

    A pair that appears in several bands is counted only in the band with the smallest leader.
    """
    members = bands.select("*", posexplode("leaders").alias("nth", "leader"))
    earlier_leaders = F.slice("leaders", 1, col("nth") if count_links else 0)
    members = members.withColumn("earlier", earlier_leaders).drop("leaders", "nth")
    large_bands = materialize(_find_large_bands(members), scratch)
    if count_links or large_bands.isEmpty():
        return materialize(
            multiply_tiles(_build_all_tiles(members, large_bands)), scratch
        )

    pivot_matches = materialize(
        multiply_tiles(_build_pivot_tiles(members, large_bands)), scratch
    )
    settled = pivot_matches.filter(col("root") == col("leader")).select(
        "leader", "text_key"
    )
    settled = settled.distinct().withColumn("settled", lit(_SETTLED))
    members = members.join(settled, ["leader", "text_key"], "left")
    members = materialize(
        members.withColumn("kind", coalesce("settled", "kind")), scratch
    )
    large_bands = materialize(_find_large_bands(members), scratch)
    return pivot_matches.union(
        materialize(multiply_tiles(_build_all_tiles(members, large_bands)), scratch)
    )


def _find_large_bands(members: DataFrame) -> DataFrame:
    """Return the bands that exceed one block, with the number of ``blocks`` per row kind."""
    load = greatest(col("entries"), lit(BLOCK_ENTRIES // BLOCK_ROWS))
    kind_loads = (
        F.sum(when(col("kind") == kind, load).otherwise(0)) for kind in _KINDS
    )
    block_counts = array(
        *(ceil(kind_load / BLOCK_ENTRIES).cast("int") for kind_load in kind_loads)
    )
    band_sizes = members.groupBy("leader").agg(
        block_counts.alias("blocks"), F.sum(load).alias("load")
    )
    return band_sizes.filter(col("load") > BLOCK_ENTRIES).drop("load")


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _build_all_tiles(members: DataFrame, large_bands: DataFrame) -> DataFrame:
    """Pair each band's blocks, except thin-thin and settled-settled. A small band is one block."""
    block_counts = coalesce("blocks", lit([1]))
    kind = when(col("blocks").isNull(), _OPEN).otherwise(col("kind"))
    first_block = _array_sum(F.slice(block_counts, 1, kind))
    n_blocks = block_counts[kind]
    block_id = first_block + pmod(xxhash64("text_key"), n_blocks)
    partner_blocks = F.filter(
        sequence(lit(0), _array_sum(block_counts) - 1),
        lambda other: (kind == _OPEN)
        | ~other.between(first_block, first_block + n_blocks - 1),
    )
    return (
        members.join(hint_if_small(large_bands), "leader", "left")
        .withColumn("partner", explode(partner_blocks))
        .withColumns(
            {
                "down": least(block_id, "partner"),
                "across": greatest(block_id, "partner"),
                "left": block_id <= col("partner"),
                "right": block_id >= col("partner"),
            }
        )
    )


def _build_pivot_tiles(members: DataFrame, large_bands: DataFrame) -> DataFrame:
    """Pair each block of a large band with the pivots: the leader and a small sample of rows."""
    n_blocks = _array_sum(col("blocks"))
    row_hash = xxhash64("text_key")
    is_pivot = (col("text_key") == col("leader")) | (
        pmod(row_hash, n_blocks * _PIVOT_SHARE) == 0
    )
    tile_ids = when(is_pivot, sequence(lit(0), n_blocks - 1)).otherwise(
        array(pmod(row_hash, n_blocks))
    )
    return (
        members.join(hint_if_small(large_bands), "leader")
        .withColumn("across", explode(tile_ids))
        .withColumns({"down": lit(0), "left": is_pivot, "right": lit(True)})
    )


def _tile_products(
    rows: DataFrame, rule: SimilarityRule, seats: DataFrame
) -> DataFrame:
    """Join rows to their tile assignments in ``seats`` and compute each tile's product."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("text_key")
        keys, sizes, copies, left, right = (
            tile[name].to_numpy()
            for name in ("text_key", "size", "copies", "left", "right")
        )
        overlaps = count_overlaps(*from_lists(tile["columns"]), left, right)
        adjacency = rule.links(overlaps, sizes[left], sizes[right]) & (
            keys[left, None] != keys[right]
        )
        adjacency &= count_overlaps(*from_lists(tile["earlier"]), left, right) == 0
        n_links = np.zeros(len(keys), np.int64)
        n_links[right] = copies[left] @ adjacency
        n_links[left] = adjacency @ copies[right]
        roots = keys[least_connected(adjacency, left, right)]
        result = {
            "leader": tile["leader"],
            "text_key": keys,
            "root": roots,
            "n_links": n_links,
        }
        return pa.table(result).filter(n_links > 0)

    tile_key = ("leader", "down", "across")
    return (
        seats.select(*tile_key, "text_key", "left", "right", "copies", "earlier")
        .join(rows.select("text_key", "size", "columns"), "text_key")
        .groupBy(*tile_key)
        .applyInArrow(
            multiply_tile, "leader long, text_key long, root long, n_links long"
        )
    )


def _assign_clusters(matches: DataFrame, copies: DataFrame, scratch: str) -> DataFrame:
    """Return the cluster's ``first`` document and ``n_links`` for each duplicated or matched text."""
    edges = matches.select(col("text_key").alias("source"), col("root").alias("target"))
    roots = connected_components(edges).select(col("node").alias("text_key"), "root")
    duplicate_counts = copies.select(
        "text_key", "first", (col("copies") - 1).alias("n_links")
    )
    texts = materialize(
        union_all([duplicate_counts, matches.select("text_key", "n_links"), roots])
        .groupBy("text_key")
        .agg(
            coalesce(F.min("root"), "text_key").alias("root"),
            F.min("first").alias("first"),
            F.sum("n_links").alias("n_links"),
        )
        .filter(col("n_links") > 0),
        scratch,
    )
    first_docs = texts.groupBy("root").agg(F.min("first").alias("first"))
    texts = texts.withColumnRenamed("first", "representative")
    return salted_lookup(
        texts, first_docs, ["root"], ["text_key"], scratch=scratch
    ).drop("root")
