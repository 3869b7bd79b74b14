"""Check that the set-based merge is equivalent to sequential row-by-row upserts."""

import random
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftledger.operators.merge import merge_deduplicated, deduplicate_lines
from shiftledger.schemas import EMPLOYEES, LINE_KEY, Table
from tests.support import arrow_table, collect_sorted

LINES = Table(
    "lines",
    {"received_at": "timestamp_ntz", **LINE_KEY},
    EMPLOYEES.keys | EMPLOYEES.values,
)

# Delivery 3 arrived first; deliveries 1 and 2 have the same timestamp.
RECEIVED_AT = {
    1: datetime(2024, 6, 2),
    2: datetime(2024, 6, 2),
    3: datetime(2024, 6, 1),
}

keys = st.sampled_from("abcd")
values = st.tuples(
    st.sampled_from(["x", None]),
    st.sampled_from(["y", None]),
    st.sampled_from([1, None]),
)
stamps = st.sampled_from([None, datetime(2020, 1, 1), datetime(2030, 1, 1)])


def merge_sequentially(existing: dict, lines: list[tuple]) -> list[tuple]:
    target = dict(existing)
    for received_at, _, _, key, *new_values in sorted(lines, key=lambda line: line[:3]):
        created_at = target[key][1] if key in target else received_at
        target[key] = (new_values, created_at, received_at)
    return [(key, *row[0], *row[1:]) for key, row in sorted(target.items())]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(keys, st.tuples(values, stamps, stamps)),
    st.lists(
        st.tuples(st.sampled_from(list(RECEIVED_AT)), keys, values, st.booleans()),
        min_size=6,
    ),
    st.integers(0, 3),
)
def test_merge_matches_sequential_upserts_regardless_of_batching(
    spark, existing, updates, broadcast_index
):
    lines = [
        (RECEIVED_AT[d], d, line_no, key, *new_values)
        for line_no, (d, key, new_values, _) in enumerate(updates)
    ]
    first_batch = [
        line for line, (*_, in_first_batch) in zip(lines, updates) if in_first_batch
    ]
    second_batch = [line for line in lines if line not in first_batch]

    target_df = spark.createDataFrame(
        arrow_table(
            EMPLOYEES, [(key, *row[0], *row[1:]) for key, row in existing.items()]
        ),
        EMPLOYEES.ddl,
    )
    for index, batch in enumerate((first_batch, second_batch, first_batch)):
        batch_df = spark.createDataFrame(arrow_table(LINES, batch), LINES.ddl)
        target_df = merge_deduplicated(
            EMPLOYEES,
            target_df,
            deduplicate_lines(EMPLOYEES, batch_df),
            index == broadcast_index,
        )
    assert collect_sorted(target_df, *EMPLOYEES.columns) == merge_sequentially(
        existing, lines
    )


@pytest.mark.parametrize("line_step", [1, 1 << 30, 1 << 52])
def test_hash_aggregate_deduplication_matches_default(spark, capsys, line_step):
    rng = random.Random(line_step)
    lines = [
        (
            RECEIVED_AT[d],
            d,
            n * line_step,
            f"{n // 7}",
            rng.choice(["x", None]),
            "y",
            n % 3 or None,
        )
        for n, d in enumerate(rng.choices(list(RECEIVED_AT), k=2000))
    ]
    lines = spark.createDataFrame(arrow_table(LINES, lines), LINES.ddl)
    hash_agg_df = deduplicate_lines(
        EMPLOYEES, lines.selectExpr("*", "delivery_id % 3 AS load_rank")
    )

    assert collect_sorted(hash_agg_df) == collect_sorted(
        deduplicate_lines(EMPLOYEES, lines)
    )
    hash_agg_df.explain()
    assert re.findall(r"\w+Aggregate", capsys.readouterr().out)[-1] == "HashAggregate"
