"""Join filtering decisions computed on narrow tables back to the full documents.

A document is identified by a composite key of ``doc_id`` and a hash of its text. Rows with the same
ID but different text are therefore different documents. Key comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, struct, xxhash64

from shiftledger.operators.broadcast import hint_if_small

IDENTITY_COLUMNS = ("doc_id", "text_key")


def text_key() -> Column:
    return xxhash64("text").alias("text_key")


def in_fold(n_folds: int, fold_index: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold_index``.

    Evaluates to false for a null ID.
    """
    fold = crc32(col("doc_id").cast("string")) % n_folds
    return fold.eqNullSafe(fold_index)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in the materialized table ``excluded``."""
    return _filter_by_identity(docs, excluded, "anti")


def keep_documents(docs: DataFrame, included: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is in the materialized table ``included``."""
    return _filter_by_identity(docs, included, "semi")


def attach_documents(
    docs: DataFrame, selected: DataFrame, keys: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Join each row of the materialized table ``selected`` to its document, as the struct ``row``.

    Rows where the ``repeated`` column is true are deduplicated on ``keys``. The other documents
    need no shuffle if ``selected`` is small enough to broadcast.
    """

    def join_documents(decisions: DataFrame) -> DataFrame:
        joined = _pack_rows(docs, keys).join(
            hint_if_small(decisions).alias("decision"), _join_conditions(keys)
        )
        return joined.select("row", "decision.*")

    unique_docs = join_documents(selected.filter(~col("repeated")))
    duplicates = selected.filter("repeated")
    if duplicates.isEmpty():
        return unique_docs
    return unique_docs.union(join_documents(duplicates).dropDuplicates(list(keys)))


def _filter_by_identity(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    packed = _pack_rows(docs, IDENTITY_COLUMNS)
    doc_keys = hint_if_small(doc_keys.select(*IDENTITY_COLUMNS))
    return packed.join(
        doc_keys.alias("decision"), _join_conditions(IDENTITY_COLUMNS), how
    ).select("row.*")


def _pack_rows(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the input columns into one struct to avoid column name collisions."""
    key_columns = [text_key() if key == "text_key" else key for key in keys]
    return docs.select(struct("*").alias("row"), *key_columns).alias("document")


def _join_conditions(keys: Sequence[str]) -> list[Column]:
    return [col(f"document.{key}").eqNullSafe(col(f"decision.{key}")) for key in keys]
