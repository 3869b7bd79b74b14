"""Copy the tables for a test environment, with employee keys and names masked."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    lpad,
    sha2,
    substring,
    when,
)

from shiftledger.concurrency import run_concurrently
from shiftledger.functions.fields import or_empty
from shiftledger.operators.frames import union_all
from shiftledger.operators.parse import parse_lines, raw_field
from shiftledger.operators.ranking import with_prefix_sum
from shiftledger.operators.skew import broadcast_or_salted_lookup
from shiftledger.plans.archive import Archive
from shiftledger.schemas import (
    DAY_KEY,
    DELIVERIES,
    FEEDS,
    LINE_KEY,
    NAME_FIELDS,
    STORED_TABLES,
    TIMESTAMPS,
    Feed,
    Table,
)
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.filesystem import FileSystem
from shiftledger.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_folder_path,
    scratch_folder,
    table_path,
)

# Placeholder secret for trying out the job. It provides no security.
EXAMPLE_SECRET = "test-copy-1"

# An alias is this prefix plus a hex number. Together they fill the maximum key length.
ALIAS_PREFIX = "HZ"
ALIAS_DIGITS = 6

_MASKED_TABLES = (*STORED_TABLES, *(feed.archive for feed in FEEDS))


class TooManyKeysError(OverflowError):
    """There are more keys than available aliases."""


def masked_test_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str = EXAMPLE_SECRET,
) -> DataFrame:
    """Copy the stored tables and both feeds with keys and names masked; return the copy's rows."""
    folder = output_dir or new_folder_path(spark, "masked")
    write_masked_copy(spark, data_dir, folder, secret)
    dataset = Dataset(spark, folder)
    rows = union_all(
        dataset.read(t).withColumn("table_name", lit(t.name)) for t in _MASKED_TABLES
    )
    value_columns = (name for table in STORED_TABLES for name in table.values)
    return rows.select(
        "table_name", *DAY_KEY, *LINE_KEY, "line_text", *value_columns, *TIMESTAMPS
    )


def write_masked_copy(
    spark: SparkSession, data_dir: str, folder: str, secret: str
) -> None:
    """Stage the masked tables and the deliveries, then publish them as a new ``folder``.

    Keys are numbered in order of their hash, keyed with ``secret``, and names are replaced by
    hashes. Joins therefore still work, and importing the copy is equivalent to masking the imported
    original. Lines that would not load may contain arbitrary data, so they are blanked. Neither the
    secret nor the key-to-alias mapping is written to the copy or retained after the call.
    """
    archive = Archive(spark, data_dir)
    fs = FileSystem(spark, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    parent_dir = fs.uri(folder).rpartition("/")[0]
    with scratch_folder(spark) as scratch, scratch_folder(spark, parent_dir) as staging:
        rows_by_table = {
            table: _with_masked_names(archive.read(table), secret)
            for table in STORED_TABLES
        }
        for feed in FEEDS:
            rows_by_table[feed.archive] = materialize(
                _mask_lines(archive, feed, secret), scratch
            )
        aliases = _assign_aliases(union_all(rows_by_table.values()), secret, scratch)

        def write_table(table: Table) -> None:
            rows = broadcast_or_salted_lookup(
                rows_by_table[table],
                aliases,
                ["employee_id"],
                table.keys,
                None,
                scratch,
            )
            rows = rows.withColumn("employee_id", col("alias"))
            if "line_text" in table.values:
                rows = rows.withColumn(
                    "line_text", concat_ws(",", "alias", "line_text")
                )
            rows.select(*table.columns).write.parquet(
                table_path(staged_dir, table.name)
            )

        staged_dir = f"{staging}/copy"
        archive.deliveries.write.parquet(table_path(staged_dir, DELIVERIES.name))
        run_concurrently(
            spark, (partial(write_table, table) for table in _MASKED_TABLES)
        )
        fs.rename(staged_dir, folder)


def _digest(text: Column, secret: str) -> Column:
    return sha2(concat(lit(f"{secret}|"), text), 256)


def _with_masked_names(rows: DataFrame, secret: str) -> DataFrame:
    def mask_name(name: Column) -> Column:
        return when(name != "", substring(_digest(name, secret), 1, 12)).otherwise(name)

    return rows.withColumns(
        {name: mask_name(col(name)) for name in NAME_FIELDS if name in rows.columns}
    )


def _mask_lines(archive: Archive, feed: Feed, secret: str) -> DataFrame:
    """Mask each line's text. Accepted lines omit the first field and carry ``employee_id``."""
    valid_deliveries = archive.valid_deliveries.select(
        "delivery_id", lit(True).alias("is_loaded")
    )
    lines = parse_lines(
        archive.read(feed.archive).join(valid_deliveries, "delivery_id", "left"), feed
    )
    overrides = {
        "employee_id_b": lit(""),
        **{name: or_empty(col(name)) for name in NAME_FIELDS},
    }
    text_without_key = concat_ws(
        ",", *(overrides.get(name, raw_field(feed, name)) for name in feed.fields[1:])
    )
    is_header = col("is_loaded") & (col("line_no") == 0)
    is_accepted = col("is_loaded") & (col("line_no") > 0) & col("reason").isNull()
    text = (
        when(is_accepted, text_without_key)
        .when(is_header, col("line_text"))
        .otherwise("")
    )
    key = when(is_accepted, col("employee_id"))
    masked = _with_masked_names(lines, secret)
    return masked.select(*LINE_KEY, key.alias("employee_id"), text.alias("line_text"))


def _assign_aliases(rows: DataFrame, secret: str, scratch: str) -> DataFrame:
    keys = materialize(rows.select("employee_id").dropna().distinct(), scratch)
    order_by = [_digest(col("employee_id"), secret)]
    digits = lpad(F.hex(col("earlier") + 1), ALIAS_DIGITS, "0")
    aliases = with_prefix_sum(keys, "earlier", lit(1), order_by, scratch).select(
        "employee_id", concat(lit(ALIAS_PREFIX), digits).alias("alias")
    )
    aliases, metrics = materialize_with_metrics(aliases, {"keys": count("*")}, scratch)
    if metrics["keys"] >= 16**ALIAS_DIGITS:
        raise TooManyKeysError(
            f"{metrics['keys']} keys, but {16**ALIAS_DIGITS - 1} aliases"
        )
    return aliases
