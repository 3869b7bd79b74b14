"""Detect lines with invalid UTF-8 in text files before a reader silently alters them."""

from collections.abc import Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, lit

from shiftledger.concurrency import run_concurrently
from shiftledger.functions.encoding import valid_utf8_prefix_length
from shiftledger.operators.frames import union_all
from shiftledger.sources.filesystem import FileSystem
from shiftledger.sources.text_reader import scan_files
from shiftledger.sources.workspace import new_folder_path, save_result, scratch_folder

FILES_PER_SCAN = 1000


class EncodingCheckResult(NamedTuple):
    """Two saved tables, each with ``file_name`` and a consecutive, zero-based ``line_no``.

    ``damaged`` holds invalid lines, with the raw ``line_bytes`` and ``bad_offset``, the byte offset
    of the first error. ``sound`` holds valid lines, with their ``line_text``. Both preserve any CR
    and omit the terminating LF.
    """

    damaged: DataFrame
    sound: DataFrame


def split_by_encoding_validity(
    spark: SparkSession,
    input_dir: str,
    names: Sequence[str],
    output_dir: str | None = None,
) -> EncodingCheckResult:
    """Split lines by UTF-8 validity into ``damaged_lines`` and ``sound_lines`` in ``output_dir``.

    Overlong encodings, surrogates, truncated sequences and values above U+10FFFF are invalid. A
    replacement character present in the source is valid. Files are read once, in parallel splits,
    and may have any header. Raises ``FileNotFoundError`` if a file is missing.
    """
    fs, names = FileSystem(spark, input_dir), list(dict.fromkeys(names))
    if missing := [name for name in names if not fs.is_file(f"{input_dir}/{name}")]:
        raise FileNotFoundError(f"{input_dir} lacks {', '.join(missing)}")
    with scratch_folder(spark) as scratch:

        def scan_batch(batch: Sequence[str]) -> DataFrame:
            lines, _ = scan_files(spark, input_dir, dict(enumerate(batch)), scratch)
            file_name = lit(list(batch)).cast("array<string>")[col("delivery_id")]
            return lines.select(file_name.alias("file_name"), "line_no", "line_text")

        lines = union_all(map(scan_batch, list(batched(names, FILES_PER_SCAN)) or [()]))
        is_valid = is_valid_utf8("line_text")
        line_bytes = col("line_text").cast("binary")
        error_columns = {
            "bad_offset": valid_utf8_prefix_length(line_bytes),
            "line_bytes": line_bytes,
        }
        tables = {
            "damaged_lines": lines.filter(~is_valid)
            .withColumns(error_columns)
            .drop("line_text"),
            "sound_lines": lines.filter(is_valid),
        }
        output_dir = output_dir or new_folder_path(spark, "sifted")
        writes = (
            partial(save_result, df, name, output_dir) for name, df in tables.items()
        )
        return EncodingCheckResult(*run_concurrently(spark, writes))
