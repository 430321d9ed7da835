"""Convert multi-speaker conversations into chat training examples, one per participant.

In a participant's example, their turns take the assistant role and contribute to the loss. Other speakers
become named users, and system turns keep their role. Messages are rendered in ChatML format::

    <|im_start|>user name=ada
    Is it raining?<|im_end|>
    <|im_start|>assistant
    Not yet.<|im_end|>
"""

from copy import deepcopy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackerlake.llm.tables import split_into_chunks, sanitize_text
from trackerlake.llm.tokenizing import encode
from trackerlake.operators.joins import join_splittable, union_by_name
from trackerlake.operators.ordered import BlockedWindow
from trackerlake.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURNS_PER_PART = 512
UNKNOWN_SPEAKER = "unknown"


def render_per_speaker(
    turns: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    system_speaker: str = "system",
    id_column: str = "conv_id",
    order_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Render each conversation once per participant.

    Returns the id, ``part``, the ``speaker`` acting as the assistant, the ``messages`` (``role``, ``name``,
    ``content``), the rendered ``text``, and its ``loss_spans``: code point offsets from ``start`` to ``end``
    (exclusive) covering the speaker's message contents and their end markers.

    Conversations longer than ``turns_per_part`` turns are split into parts, numbered from 0, which bounds
    the turns a task holds without dropping any. Each part is rendered for the participants who speak in it.
    A part with only system turns is rendered once, with a null speaker and no loss spans.

    Rows are deduplicated. Turns with the same number are ordered by speaker and then by text, and null
    turn numbers sort last. A null speaker becomes ``unknown``, null text is treated as empty, and
    turns with a null id form one conversation. Text is never truncated, other columns are ignored,
    and an empty input returns no examples.
    """
    parts = _split_conversations(
        turns, turns_per_part, id_column, order_column, speaker_column, text_column
    )
    participants = F.array_remove(F.array_distinct("turns.speaker"), system_speaker)

    def to_message(turn: Column) -> Column:
        is_system = turn["speaker"] == system_speaker
        is_assistant = turn["speaker"] == F.col("speaker")
        role = (
            F.when(is_system, "system")
            .when(is_assistant, "assistant")
            .otherwise("user")
        )
        name = F.when(role == "user", turn["speaker"])
        return F.struct(
            role.alias("role"), name.alias("name"), turn["text"].alias("content")
        )

    return (
        parts.withColumn("speaker", F.explode_outer(participants))
        .withColumn("messages", F.transform("turns", to_message))
        .select(
            F.col("conversation.id").alias(id_column),
            "part",
            "speaker",
            "messages",
            F.array_join(F.transform("messages", _render_message), "").alias("text"),
            _compute_loss_spans(F.col("messages")).alias("loss_spans"),
        )
    )


def with_token_masks(examples: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``input_ids`` to each example, and a ``loss_mask`` that is true for tokens in its loss spans.

    The two turn markers are assigned new token ids if the tokenizer lacks them. A marker inside message
    content is encoded as ordinary text, so it cannot inject a turn boundary.
    """
    chat_tokenizer = deepcopy(tokenizer)
    chat_tokenizer.add_special_tokens([TURN_START, TURN_END])
    marker_ids = [
        [chat_tokenizer.token_to_id(marker)] for marker in (TURN_START, TURN_END)
    ]

    @F.arrow_udf("struct<input_ids: array<int>, loss_mask: array<boolean>>")
    def tokenize_messages(messages: pa.Array, sizes: pa.Array) -> pa.Array:
        chat_tokenizer.encode_special_tokens = True
        return pa.concat_arrays(
            [
                _tokenize(chat_tokenizer, marker_ids, chunk)
                for chunk in split_into_chunks(messages, sizes)
            ]
        )

    def to_segments(message: Column) -> Column:
        return F.struct(
            _render_header(message), message["content"], message["role"] == "assistant"
        )

    tokens = tokenize_messages(
        F.transform("messages", to_segments), F.octet_length("text")
    )
    return examples.withColumns(
        {name: tokens[name] for name in ("input_ids", "loss_mask")}
    )


def _split_conversations(
    turns: DataFrame,
    turns_per_part: int,
    id_column: str,
    order_column: str,
    speaker_column: str,
    text_column: str,
) -> DataFrame:
    """Return one row per ``conversation`` and ``part``, with its sorted ``turns``."""
    sort_columns = ["unnumbered", "turn", "speaker", "text"]
    normalized = turns.select(
        F.struct(F.col(id_column).alias("id")).alias("conversation"),
        F.isnull(order_column).alias("unnumbered"),
        F.col(order_column).alias("turn"),
        sanitize_text(
            F.coalesce(F.col(speaker_column).cast("string"), F.lit(UNKNOWN_SPEAKER))
        ).alias("speaker"),
        sanitize_text(text_column).alias("text"),
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct(*sort_columns))).alias("turns")
    long_conversations = materialize(
        normalized.groupBy("conversation")
        .count()
        .filter(F.col("count") > turns_per_part)
    )
    short_conversations = (
        normalized.join(long_conversations, "conversation", "anti")
        .groupBy("conversation")
        .agg(sorted_turns)
    )

    # Range partitioning splits a long conversation evenly regardless of turn numbering. The boundaries
    # come from random sampling, so materialize the partition ids before anything depends on them.
    repartitioned = join_splittable(
        normalized, long_conversations, ["conversation"], "semi"
    ).repartitionByRange("conversation", *sort_columns)
    with_partition_id = materialize(
        repartitioned.withColumn("range", F.spark_partition_id())
    ).distinct()
    conversation_window = BlockedWindow(["conversation"], sort_columns, F.col("range"))
    numbered = conversation_window.running(
        with_partition_id.withColumn("place", F.lit(1)), place=F.sum
    )
    part = F.floor((F.col("place") - 1) / turns_per_part).alias("part")
    return union_by_name(
        numbered.groupBy("conversation", part).agg(sorted_turns),
        short_conversations.withColumn("part", F.lit(0)),
    )


def _render_header(message: Column) -> Column:
    """Render the header line after the start marker, sanitizing the name so it cannot escape that line."""
    name = F.concat(
        F.lit("name="), F.regexp_replace(message["name"], r"[\s\v<>|]+", "_")
    )
    return F.concat(F.concat_ws(" ", message["role"], name), F.lit("\n"))


def _render_message(message: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        _render_header(message),
        message["content"],
        F.lit(f"{TURN_END}\n"),
    )


def _compute_loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + len(TURN_START) + F.length(_render_header(message))
        end = start + F.length(message["content"]) + len(TURN_END)
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == "assistant", extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        messages,
        F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]


def _tokenize(
    tokenizer: Tokenizer, marker_ids: list[list[int]], examples: pa.ListArray
) -> pa.StructArray:
    """Encode each distinct header and content once, then assemble the examples from the encoded segments."""
    headers, contents, is_assistant = examples.flatten().flatten()
    texts = pa.concat_arrays(
        [pa.array(["\n"], headers.type), headers, contents]
    ).dictionary_encode()
    segments = pa.concat_arrays(
        [
            pa.array(marker_ids, pa.list_(pa.int32())),
            encode(tokenizer, texts.dictionary),
        ]
    )
    start_index, end_index, newline_index = range(3)
    header_indices, content_indices = np.split(
        texts.indices.to_numpy()[1:] + len(marker_ids), 2
    )
    segment_indices = np.column_stack(
        np.broadcast_arrays(
            start_index, header_indices, content_indices, end_index, newline_index
        )
    )
    segment_mask = np.outer(
        is_assistant.to_numpy(zero_copy_only=False), [False, False, True, True, False]
    )

    token_ids = segments.take(segment_indices.ravel())
    loss_mask = np.repeat(
        segment_mask.ravel(), pc.list_value_length(token_ids).to_numpy()
    )
    offsets = token_ids.offsets.take(
        segment_indices.shape[1]
        * np.cumsum([0, *pc.list_value_length(examples).to_numpy()])
    )
    columns = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (token_ids.values, loss_mask)
    ]
    return pa.StructArray.from_arrays(columns, ["input_ids", "loss_mask"])
