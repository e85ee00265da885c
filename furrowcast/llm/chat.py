"""Chat training examples from dialogues of any number of speakers, in built-in functions only.

A dialogue is rendered once for each participant. That speaker is the assistant, the others are
users with names, and the loss mask covers what the assistant says.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    isnull,
    lit,
    nullif,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from furrowcast.llm.frames import named_struct, text_or_empty
from furrowcast.operators.series import add_series_features, prior_max, running_count
from furrowcast.operators.skew import sample_range_bounds

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_MESSAGE_SORT_KEYS = ["is_unnumbered", "turn", "tie"]


@dataclass(frozen=True)
class ChatTemplate:
    """A message is `start`, its role, a line break, its text, `end` and a line break."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    assistant: str = "assistant"
    named_user: str = "user name="

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or " " in marker for marker in (self.start, self.end)):
            raise ValueError("A marker needs at least two characters and no space")

    def defused(self, text: Column) -> Column:
        """A text with a space put into each marker, so that it cannot forge a message."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int | None = None,
) -> DataFrame:
    """One example for each participant of each dialogue in (conv_id, turn, `speaker`, text).

    Returns conv_id, segment, speaker, n_turns, text and `loss_spans`: the characters,
    counted from 0 and without their `stop`, of the speaker's messages and their end markers.
    The speaker `system` keeps that role and is never a participant.

    A dialogue is rendered whole, as segment 0, so it must fit into one row. For longer ones, set
    `segment_turns`: every so many messages then make a segment, however they are numbered, and
    are rendered by a task of their own. Each later segment opens with the last system message.

    Repeated rows count once, and other ties are ordered by a hash of their content. Null turns
    come last, a null text is empty, a null or blank speaker is `unknown`, and rows without a
    conv_id form one dialogue. Other columns are ignored.
    """
    if segment_turns is not None and segment_turns < 1:
        raise ValueError(f"A segment needs at least one turn, got {segment_turns}")
    name = regexp_replace(trim(col(speaker).cast("string")), r"\s+", "_")
    messages = turns.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        coalesce(nullif(name, lit("")), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        text_or_empty().alias("content"),
    ).withColumns(
        {"is_unnumbered": isnull("turn"), "tie": xxhash64("speaker", "content")}
    )

    if segment_turns:
        placed = _assign_segments(messages, segment_turns)
    else:
        placed = messages.withColumns(
            {"segment": lit(0).cast("long"), "message": _message_struct()}
        )
    in_order = sort_array(collect_set("message")).alias("messages")
    dialogues = placed.groupBy("conv_id", "segment").agg(in_order)
    participants = array_remove(array_distinct("messages.speaker"), SYSTEM)
    rendered = transform(
        "messages", lambda said: _render_message(said, col("speaker"), template)
    )
    return (
        dialogues.withColumn("speaker", explode(participants))
        .withColumn("messages", rendered)
        .select(
            "conv_id",
            "segment",
            "speaker",
            size("messages").cast("long").alias("n_turns"),
            array_join("messages.text", "").alias("text"),
            _loss_spans(col("messages")).alias("loss_spans"),
        )
    )


def _message_struct() -> Column:
    return struct(*_MESSAGE_SORT_KEYS, "speaker", "content")


def _assign_segments(messages: DataFrame, segment_turns: int) -> DataFrame:
    """Each `message` with its `segment`, and again for each segment that it is to open."""
    features = {
        "position": running_count(lit(True)),
        "instruction": prior_max(when(col("speaker") == SYSTEM, _message_struct())),
    }
    cuts = sample_range_bounds(messages, ["conv_id", *_MESSAGE_SORT_KEYS])
    ranked = add_series_features(
        messages.distinct(), ["conv_id"], _MESSAGE_SORT_KEYS, features, cuts
    )
    n_before = col("position") - 1
    opening = when(n_before % segment_turns == 0, col("instruction"))
    return ranked.select(
        "conv_id",
        floor(n_before / segment_turns).alias("segment"),
        explode(array_compact(array(opening, _message_struct()))).alias("message"),
    )


def _render_message(
    message: Column, assistant: Column, template: ChatTemplate
) -> Column:
    """A message's text, and how many of its characters before the last line break are learned."""
    is_own = message["speaker"] == assistant
    role = (
        when(is_own, template.assistant)
        .when(message["speaker"] == SYSTEM, SYSTEM)
        .otherwise(
            concat(lit(template.named_user), template.defused(message["speaker"]))
        )
    )
    body = concat(template.defused(message["content"]), lit(template.end))
    return named_struct(
        text=concat(lit(template.start), role, lit("\n"), body, lit("\n")),
        n_learned=when(is_own, F.length(body)).otherwise(0),
    )


def _loss_spans(messages: Column) -> Column:
    def extended(so_far: Column, message: Column) -> Column:
        length = so_far["length"] + F.length(message["text"])
        span = named_struct(start=length - 1 - message["n_learned"], stop=length - 1)
        with_span = when(message["n_learned"] > 0, array_append(so_far["spans"], span))
        return named_struct(length=length, spans=with_span.otherwise(so_far["spans"]))

    no_spans = array().cast("array<struct<start: int, stop: int>>")
    return aggregate(messages, named_struct(length=lit(0), spans=no_spans), extended)[
        "spans"
    ]
