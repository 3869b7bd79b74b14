"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "text_key",
    "size",
    "score",
    "copies",
    "p",
    "n_words",
    "rank",
    "first",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "?!",
    "One",
    "ÄB äb x 社員　ID 🙂 a\x00b",
    "x" * 5000,
    "same " * 300,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_document_rows(texts) -> list[tuple]:
    """Build rows for ``texts`` and the edge cases, plus a duplicate row, duplicate ID and null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a taken ID"),
        (None, "a text without an ID"),
    ]


def table(spark, schema: pa.Schema, rows):
    """Create a three-partition DataFrame with conflicting extra columns. Omitted fields are null."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(spark, rows):
    return table(spark, DOCUMENTS_SCHEMA, rows)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
