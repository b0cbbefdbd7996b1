"""Convert multi-party conversations into training examples, one from the perspective of each participant."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.columns import floor_divide
from citeweave.llm.columns import let, named, text_of
from citeweave.operators.joins import lookup, union_all
from citeweave.operators.ordering import with_running_aggregates
from citeweave.runtime import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, a header line, the content, ``closing`` and a newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant_header: str = "assistant"
    system_header: str = "system"
    user_header: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape each delimiter in ``text`` by inserting a space, so it cannot be parsed as a message boundary."""
        for delimiter in (self.opening, self.closing):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[:1]} {delimiter[1:]}")
            )
        return text


def rotate_perspectives(
    turns: DataFrame,
    *,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    system_speakers: Collection[str] = ("system",),
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, with that speaker as the assistant and the rest as named users.

    Returns the conversation column, ``first_turn``, ``piece``, ``perspective`` (the speaker), ``n_turns``,
    ``text``, ``turn_mask`` (which turns are the speaker's) and ``mask_spans``: the half-open code point
    ranges of ``text`` to train on, each covering one of the speaker's message bodies and its closing delimiter.

    ``system_speakers`` are rendered as system messages and a null speaker as the user ``unknown``; neither
    gets a perspective. A conversation with no other speaker produces one row with a null perspective and no
    spans. Null text is treated as empty, and null conversation ids form one conversation. Rows are
    deduplicated, and ties on turn number are broken by speaker and text. Other input columns are ignored.

    To bound row size without dropping turns, a conversation with more than ``max_turns`` turns is split into
    chunks of ``max_turns``, regardless of how its turns are numbered. ``piece`` is the zero-based chunk index,
    and each chunk is rendered only for its own speakers. Null turn numbers sort first. Tied turns that span a
    chunk boundary are distributed by hash, so those chunks have approximately ``max_turns`` turns. Later chunks
    are prefixed with the conversation's initial system messages and the most recent one since; ``first_turn``
    ignores these repeated messages.
    """
    if max_turns < 1:
        raise ValueError("A part needs at least one turn.")
    turn_number = named(turn_column).cast("long")
    speaker = named(speaker_column).cast("string")
    conversation_key = F.struct(named(conversation_column).alias("conversation"))
    message = F.struct(
        turn_number.alias("turn"),
        speaker.alias("speaker"),
        text_of(text_column).alias("content"),
    )
    turn_key = F.struct(conversation_key.alias("dialogue"), turn_number.alias("turn"))
    messages = turns.select(conversation_key, turn_key, message).toDF(
        "dialogue", "place", "message"
    )
    system_speaker_array = F.lit(list(system_speakers)).cast("array<string>")

    message_counts = messages.groupBy("dialogue").count()
    long_conversations = lookup(
        messages,
        materialize(message_counts.filter(F.col("count") > max_turns).drop("count")),
        "dialogue",
    )
    overflow_turns = materialize(_find_overflow_turns(long_conversations, max_turns))
    carried_messages = _carry_forward_system_messages(
        _assign_chunks(long_conversations, overflow_turns, max_turns),
        system_speaker_array,
    )
    system_prefix, chunk_messages = (
        F.sort_array(F.collect_set(name)) for name in ("repeated", "message")
    )
    chunks = (
        union_all(
            [_assign_chunks(messages, overflow_turns, max_turns), carried_messages]
        )
        .groupBy("dialogue", "piece")
        .agg(
            F.concat(system_prefix, chunk_messages).alias("messages"),
            F.min("message.turn").alias("first_turn"),
        )
    )
    participants = F.array_except(
        F.array_compact("messages.speaker"), system_speaker_array
    )
    perspective = F.col("perspective")
    segments = F.transform(
        "messages",
        lambda message: _build_segment(
            message, perspective, system_speaker_array, template
        ),
    )
    return (
        chunks.select("*", F.explode_outer(participants).alias("perspective"))
        .withColumn("rendered", let(segments, _render_segments))
        .select(
            F.col("dialogue.conversation").alias(conversation_column),
            "first_turn",
            "piece",
            "perspective",
            F.size("messages").alias("n_turns"),
            "rendered.*",
        )
    )


def _find_overflow_turns(messages: DataFrame, max_turns: int) -> DataFrame:
    """Return the turn keys that extend past a conversation's first chunk, with ``tied`` and ``earlier`` turn counts."""
    turn_counts = materialize(
        messages.distinct().groupBy("dialogue", "place").agg(F.count("*").alias("tied"))
    )
    range_bucket = F.call_function("div", F.col("place.turn"), F.lit(max_turns))
    running_counts = with_running_aggregates(
        turn_counts, {"tied": F.sum}, ["place.turn"], range_bucket, by=["dialogue"]
    )
    return running_counts.filter(F.col("tied_so_far") > max_turns).selectExpr(
        "place", "tied", "tied_so_far - tied AS earlier"
    )


def _assign_chunks(
    messages: DataFrame, overflow_turns: DataFrame, max_turns: int
) -> DataFrame:
    rank = F.col("earlier") + F.pmod(F.xxhash64("message"), F.col("tied"))
    chunk_index = F.coalesce(floor_divide(rank, max_turns), F.lit(0)).alias("piece")
    return lookup(messages, overflow_turns, "place", "left").select(
        "dialogue", chunk_index, "message"
    )


def _carry_forward_system_messages(
    chunked_messages: DataFrame, system_speakers: Column
) -> DataFrame:
    """Return the system messages from earlier chunks to prepend to each ``piece``, in the ``repeated`` column."""
    is_system = F.coalesce(
        F.array_contains(system_speakers, F.col("message.speaker")), F.lit(False)
    )
    # Wrap the turn number in a struct so that min() does not skip nulls, which sort first.
    chunk_summaries = chunked_messages.groupBy("dialogue", "piece").agg(
        F.collect_set(F.when(is_system, F.col("message"))).alias("system"),
        F.min(F.when(~is_system, F.struct("message.turn"))).alias("first_spoken"),
    )

    def is_initial_message(message: Column) -> Column:
        return F.coalesce(
            F.struct(message["turn"].alias("turn")) <= F.col("first_spoken"),
            F.lit(True),
        )

    preceding_window = (
        Window.partitionBy("dialogue")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial = F.first(F.filter("system", is_initial_message)).over(preceding_window)
    latest = F.max(F.array_max("system")).over(preceding_window)
    inherited = chunk_summaries.withColumn(
        "inherited", F.array_compact(F.array_append(initial, latest))
    )
    return inherited.select(
        "dialogue", "piece", F.explode("inherited").alias("repeated")
    )


def _build_segment(
    message: Column,
    perspective: Column,
    system_speakers: Column,
    template: ChatTemplate,
) -> Column:
    speaker = message["speaker"]
    is_assistant = F.coalesce(speaker == perspective, F.lit(False))
    user_name = F.regexp_replace(
        template.defused(F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER))), r"\s", "_"
    )
    header = (
        F.when(is_assistant, template.assistant_header)
        .when(F.array_contains(system_speakers, speaker), template.system_header)
        .otherwise(F.concat(F.lit(template.user_header), user_name))
    )
    return F.struct(
        F.concat(F.lit(template.opening), header, F.lit("\n")).alias("head"),
        F.concat(template.defused(message["content"]), F.lit(template.closing)).alias(
            "body"
        ),
        is_assistant.alias("own"),
    )


def _render_segments(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["offset"] + F.length(segment["head"])
        end = start + F.length(segment["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment["own"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    rendered_messages = F.transform(
        segments,
        lambda segment: F.concat(segment["head"], segment["body"], F.lit("\n")),
    )
    return F.struct(
        F.concat_ws("", rendered_messages).alias("text"),
        segments["own"].alias("turn_mask"),
        F.aggregate(segments, initial_state, accumulate_spans)["spans"].alias(
            "mask_spans"
        ),
    )
