"""Render a multi-party dialogue once from the point of view of each participant."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shiftledger.operators.frames import union_all
from shiftledger.operators.ranking import with_running_aggregates
from shiftledger.operators.skew import broadcast_or_salted_lookup
from shiftledger.sources.workspace import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_TURN_COLUMNS = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a message. Defaults to the ChatML format."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    name_prefix: str = "user name="

    def header(self, role: Column, speaker: Column) -> Column:
        name = regexp_replace(self.defused(role), r"\s+", "_")
        role_label = (
            when(role == speaker, "assistant")
            .when(role == SYSTEM, SYSTEM)
            .otherwise(concat(lit(self.name_prefix), name))
        )
        return concat(lit(self.start), role_label, lit("\n"))

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, so a turn cannot inject another turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_per_speaker(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render each conversation once per speaker, who is the assistant while others are named users.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; every role except ``system`` is a
    speaker. Returns ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text``, and the loss mask:
    ``loss_spans`` are the character ranges (0-based, end-exclusive) of the speaker's own messages,
    including their end markers, and ``n_loss_chars`` is their total length.

    By default each speaker gets one row, part 0, containing the whole conversation, and a task
    holds a few copies of it in memory. Conversations with more than ``turns_per_part`` distinct
    turns are split into parts, and the first system turn is repeated at the start of later parts.

    Turns are sorted by number, nulls first, with ties broken by role and text. Identical rows are
    deduplicated. A null role becomes the speaker ``unknown``, a null text is treated as empty, and
    rows with a null ``conv_id`` form one conversation. Empty input and conversations with only
    system turns produce no rows. Other columns are ignored.
    """
    turns = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        coalesce("role", lit(UNKNOWN_SPEAKER)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns_by_part = _assign_parts(turns, turns_per_part).groupBy("conversation", "part")
    speakers = turns.filter(col("role") != SYSTEM).select(
        "conversation", col("role").alias("speaker")
    )
    speaker_parts = broadcast_or_salted_lookup(
        turns_by_part.agg(
            sort_array(collect_set(struct(*_TURN_COLUMNS))).alias("turns")
        ),
        materialize(speakers.distinct()),
        ["conversation"],
        ["part"],
        made_of=turns,
    ).filter(col("speaker").isNotNull())

    def build_message(turn: Column) -> Column:
        return struct(
            template.header(turn.role, col("speaker")).alias("header"),
            concat(template.defused(turn.text), lit(template.end)).alias("body"),
            (turn.role == col("speaker")).alias("own"),
        )

    lines = transform("messages", lambda m: concat(m.header, m.body, lit("\n")))
    rendered = speaker_parts.withColumn(
        "messages", transform("turns", build_message)
    ).select(
        "conversation.conv_id",
        "speaker",
        "part",
        size("messages").alias("n_turns"),
        array_join(lines, "").alias("text"),
        _loss_spans(col("messages")).alias("loss_spans"),
    )
    loss_chars = aggregate(
        "loss_spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return rendered.withColumn("n_loss_chars", loss_chars)


def _assign_parts(turns: DataFrame, turns_per_part: int | None) -> DataFrame:
    """Assign a ``part`` to each turn. Only conversations that need splitting get row numbers."""
    turns = turns.withColumn("part", lit(0).cast("long"))
    if turns_per_part is None:
        return turns
    is_long = (count("*") > turns_per_part).alias("is_long")
    long_conversations = materialize(
        turns.groupBy("conversation").agg(is_long).filter("is_long")
    )
    if long_conversations.isEmpty():
        return turns

    flagged = broadcast_or_salted_lookup(
        turns, long_conversations, ["conversation"], _TURN_COLUMNS
    )
    deduped = materialize(flagged.filter("is_long").distinct())
    numbered = with_running_aggregates(
        deduped, ["conversation"], _TURN_COLUMNS, {"position": lit(1)}
    )
    split_turns = numbered.withColumn(
        "part", expr(f"(position - 1) div {turns_per_part}")
    )
    system_prompt = F.min(when(col("role") == SYSTEM, struct("part", *_TURN_COLUMNS)))
    repeated_prompts = (
        split_turns.groupBy("conversation")
        .agg(system_prompt.alias("prompt"), F.max("part").alias("last"))
        .select("conversation", "last", "prompt.*")
        .filter(col("part") < col("last"))
        .withColumn("part", explode(sequence(col("part") + 1, "last")))
    )
    return union_all(
        [flagged.filter(col("is_long").isNull()), split_turns, repeated_prompts]
    )


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.written + length(message.header)
        end = start + length(message.body)
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.own, appended).otherwise(acc.spans)
        return struct((end + 1).alias("written"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_state = struct(lit(0).alias("written"), empty_spans.alias("spans"))
    return aggregate(messages, initial_state, accumulate_spans, lambda acc: acc.spans)
