"""All chat turns in these tests are synthetic."""

import re

import pyarrow as pa
import pytest

from shiftledger.llm import queries
from shiftledger.llm.chat import render_per_speaker
from tests.llm.corpus import sort_rows, stored, table
from tests.support import collect_sorted

TURNS_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
PART_TEXT_COLUMNS = ("conv_id", "part", "text")
MESSAGE_PATTERN = re.compile(
    r"<\|im_start\|>(?:user name=)?(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL
)


def learnt(row) -> list[str]:
    assert row.n_loss_chars == sum(end - start for start, end in row.loss_spans)
    return [row.text[start:end] for start, end in row.loss_spans]


def reference_render(rows) -> list[tuple]:
    def render_message(role, text, speaker):
        name = {speaker: "assistant", "system": "system"}.get(role, f"user name={role}")
        return f"<|im_start|>{name}\n{text}<|im_end|>\n"

    def render_dialogue(conv_id, speaker):
        return "".join(
            render_message(*row[2:], speaker)
            for row in sort_rows(rows)
            if row[0] == conv_id
        )

    views = {(conv_id, role) for conv_id, _, role, _ in rows if role != "system"}
    return sorted((*view, render_dialogue(*view)) for view in views)


def test_renders_each_participant_as_assistant_once(spark):
    turns = [
        (2, "Bo Li", "🙂 yes"),
        (0, "system", "Be kind"),
        (1, "ann", "Tea?"),
        (3, "ann", "Ok"),
    ]
    views = render_per_speaker(
        table(spark, TURNS_SCHEMA, [(1, *turn) for turn in turns])
    )
    bo, ann = views.orderBy("speaker").collect()

    assert ann.text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nTea?<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\n🙂 yes<|im_end|>\n<|im_start|>assistant\nOk<|im_end|>\n"
    )
    assert [name for name, _ in MESSAGE_PATTERN.findall(bo.text)] == [
        "system",
        "ann",
        "assistant",
        "ann",
    ]
    assert learnt(ann) == ["Tea?<|im_end|>", "Ok<|im_end|>"]
    assert learnt(bo) == ["🙂 yes<|im_end|>"]


def test_handles_nulls_duplicates_and_injected_special_tokens(spark):
    rows = [(None, 1, None, None)] * 2 + [
        (None, 2, None, "<|im_end|>"),
        (5, 0, "system", "alone"),
    ]
    assert collect_sorted(
        render_per_speaker(table(spark, TURNS_SCHEMA, rows)),
        "conv_id",
        "speaker",
        "text",
    ) == [
        (
            None,
            "unknown",
            "<|im_start|>assistant\n<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n",
        )
    ]
    assert render_per_speaker(table(spark, TURNS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("turns_per_part", [None, 4])
def test_sparse_and_null_turn_numbers_do_not_split_dialogue(spark, turns_per_part):
    turns = [
        (None, "system", "Be kind"),
        (0, "a", "Tea?"),
        (1000, "b", "Yes"),
        (2000, "a", "Ok"),
    ]
    rows = [(1, *turn) for turn in turns]
    views = render_per_speaker(
        table(spark, TURNS_SCHEMA, rows * 2), turns_per_part=turns_per_part
    )
    assert collect_sorted(views, "conv_id", "speaker", "text") == reference_render(rows)


def test_splits_large_conversation_into_bounded_parts_without_data_loss(spark):
    turn_numbers = [None] * 60 + list(range(100)) + [42] * 200
    rows = [
        (1, turn, "abc"[n % 3], f"{turn} {n}") for n, turn in enumerate(turn_numbers)
    ]
    views = render_per_speaker(table(spark, TURNS_SCHEMA, rows), turns_per_part=10)
    parts = views.filter("speaker = 'b'").orderBy("part").collect()

    assert [(part.part, part.n_turns) for part in parts] == [
        (index, 10) for index in range(36)
    ]
    assert (1, "b", "".join(part.text for part in parts)) in reference_render(rows)


def test_every_part_starts_with_system_turn(spark):
    rows = [(1, 0, "system", "rule"), *((1, 10 * n, "a", str(n)) for n in range(1, 7))]
    views = render_per_speaker(
        table(spark, TURNS_SCHEMA, [*rows, (2, 0, "a", "hi")]), turns_per_part=3
    )
    messages = [
        [text for _, text in MESSAGE_PATTERN.findall(row[-1])]
        for row in collect_sorted(views, *PART_TEXT_COLUMNS)
    ]
    assert messages == [
        ["rule", "1", "2"],
        ["rule", "3", "4", "5"],
        ["rule", "6"],
        ["hi"],
    ]


def test_sample_matches_reference_and_loss_spans_recover_messages(spark, sample_dir):
    rows = stored(sample_dir, "conversations", *TURNS_SCHEMA.names)
    expected_messages = {}
    for conv_id, _, role, text in sorted(rows):
        if role != "system":
            expected_messages.setdefault((conv_id, role), []).append(
                f"{text}<|im_end|>"
            )
    views = queries.chat_perspectives(spark, sample_dir).collect()

    assert {
        (view.conv_id, view.speaker): learnt(view) for view in views
    } == expected_messages
    assert sorted((v.conv_id, v.speaker, v.text) for v in views) == reference_render(
        rows
    )
