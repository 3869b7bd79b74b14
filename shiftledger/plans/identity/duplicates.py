"""Detect possible duplicate employees from matching names, re-import chains and linked IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from shiftledger.functions import ids
from shiftledger.functions.names import name_key
from shiftledger.functions.values import or_zero
from shiftledger.operators.frames import union_all
from shiftledger.operators.graph import find_chain_ends, connected_components
from shiftledger.operators.parse import raw_field
from shiftledger.operators.skew import with_group_size
from shiftledger.plans.archive import Archive
from shiftledger.plans.identity.keys import with_reimported_id
from shiftledger.schemas import FEEDS
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.workspace import materialize

NAME_KEYS = ("family_key", "given_key")


def duplicate_employee_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employees whose names differ only in character width, case, spacing or Unicode form."""
    columns = ("employee_id", *NAME_KEYS)
    employees = materialize(
        with_name_keys(Dataset(spark, data_dir).employees).select(*columns)
    )
    return (
        with_group_size(employees, NAME_KEYS, "employee_id")
        .filter(col("group_size") > 1)
        .select(*columns, "group_id", "group_size")
    )


def reimport_duplicate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace duplicate chains caused by re-importing exports, which adds a check digit each time."""
    dataset = Dataset(spark, data_dir)
    successors = (
        with_reimported_id(dataset.employees)
        .filter(col("is_taken") & (col("reimported_id") != col("employee_id")))
        .select(col("employee_id").alias("node"), col("reimported_id").alias("next"))
    )
    paths = find_chain_ends(successors)
    end_nodes = paths.select(
        col("end").alias("node"), "end", lit(0).alias("hops")
    ).distinct()
    attendance_counts = dataset.attendances.groupBy(
        col("employee_id").alias("node")
    ).count()
    return (
        with_group_size(union_all([paths, end_nodes]), ["end"], "node")
        .join(attendance_counts, "node", "left")
        .select(
            col("node").alias("employee_id"),
            col("next").alias("next_id"),
            col("end").alias("last_id"),
            "hops",
            col("group_size").alias("chain_size"),
            or_zero("count").alias("attendance_rows"),
        )
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the keys that the feeds link through ID B, directly or transitively.

    The import ignores ID B, so a cluster is either one person with several keys or several
    people sharing an ID.
    """
    nodes = connected_components(id_links(Archive(spark, data_dir)))
    return with_group_size(nodes, ["root"], "node").select(
        col("node").alias("employee_id"),
        col("root").alias("cluster_id"),
        col("group_size").alias("cluster_size"),
        col("degree").alias("link_count"),
        "distance",
    )


def with_name_keys(df: DataFrame) -> DataFrame:
    """Add the match keys ``family_key`` and ``given_key``, dropping rows missing either name."""
    return df.withColumns(
        {
            "family_key": name_key(col("family_name")),
            "given_key": name_key(col("given_name")),
        }
    ).filter((col("family_key") != "") & (col("given_key") != ""))


def id_links(archive: Archive) -> DataFrame:
    """Return one edge per accepted line from its key (``source``) to its ID B (``target``).

    Self-loops, placeholder keys and targets without the key prefix are excluded.
    """
    source, target = col("source"), col("target")
    edges = union_all(
        archive.accepted(feed).select(
            col("employee_id").alias("source"),
            trim(raw_field(feed, "employee_id_b")).alias("target"),
        )
        for feed in FEEDS
    )
    is_placeholder = source.isin(*ids.PLACEHOLDER_KEYS) | target.isin(
        *ids.PLACEHOLDER_KEYS
    )
    return edges.filter(
        target.startswith(ids.KEY_PREFIX) & (source != target) & ~is_placeholder
    )
