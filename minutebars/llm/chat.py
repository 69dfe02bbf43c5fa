"""Format conversations for training and validate their role order with a finite-state machine.

The state is the previous turn's role, and the template defines the allowed transitions. After an
invalid transition, validation resumes from that turn's role so that every error is reported. Each
turn depends only on the previous role, so a long conversation is formatted in parallel blocks.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    floor,
    lag,
    lead,
    lit,
    nvl,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from minutebars.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate, Role, unescape

_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_faults": pa.int64(),
    }
)
_ROWS_PER_BATCH = 1000


def _with_turn_state(turns_df: DataFrame, block_turns: int) -> DataFrame:
    """Return each turn with its ``position``, previous role (``state``) and ``is_last`` flag."""
    turn = col("turn").cast("long")
    normalized_df = turns_df.select(
        struct(
            col("conv_id").cast("long").alias("conv_id"),
            floor(turn / block_turns).alias("number"),
        ).alias("block"),
        turn.alias("turn"),
        col("role").isNull().alias("no_role"),
        *(
            nvl(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    sort_columns = ["turn", "no_role", "role"]
    conversation_window = Window.partitionBy("block.conv_id").orderBy(
        asc_nulls_last("block.number")
    )
    blocks_df = normalized_df.groupBy("block").agg(
        count("*").alias("size"),
        F.max(struct(*sort_columns))["role"].alias("last_role"),
    )
    blocks_df = blocks_df.select(
        "block",
        "size",
        (F.sum("size").over(conversation_window) - col("size")).alias("before"),
        lag("last_role").over(conversation_window).alias("entry"),
        lead("size").over(conversation_window).isNull().alias("ends"),
    )
    block_window = Window.partitionBy("block").orderBy(*sort_columns, "text")
    row_number = F.row_number().over(block_window)
    return normalized_df.join(blocks_df, "block").select(
        "block.conv_id",
        (col("before") + row_number - 1).alias("position"),
        "role",
        "text",
        coalesce(lag("role").over(block_window), "entry").alias("state"),
        (col("ends") & (row_number == col("size"))).alias("is_last"),
    )


def _lookup_by_role(
    column_name: str,
    template: ChatTemplate,
    build_value: Callable[[Role], Column],
    fallback: Column,
) -> Column:
    for role_name, role in template.roles.items():
        fallback = when(col(column_name) == role_name, build_value(role)).otherwise(
            fallback
        )
    return fallback


def _turn_validation_error(template: ChatTemplate) -> Column:
    role, roles = col("role"), template.roles
    can_start = role.isin([name for name in roles if roles[name].may_start])
    # Any known role may follow an unknown one.
    can_start |= col("state").isNotNull()
    is_allowed = _lookup_by_role(
        "state",
        template,
        lambda previous: role.isin(list(previous.followed_by)),
        can_start,
    )
    can_end = role.isin([name for name in roles if roles[name].may_end])
    return (
        when(~role.isin(list(roles)), "unknown role")
        .when(~is_allowed, "out of order")
        .when(col("is_last") & ~can_end, "unfinished")
    )


def _build_turn_segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column | str, loss: bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(loss).alias("loss"))

    def build_role_segments(role: Role) -> Column:
        body = make_segment(text, role.loss_on_text)
        return array(
            make_segment(role.prefix),
            body,
            make_segment(role.suffix, role.loss_on_suffix),
        )

    text, (prefix, separator, suffix) = (
        template.escape(col("text")),
        template.other_role,
    )
    header = concat(lit(prefix), template.escape(col("role")), lit(separator))
    segments = _lookup_by_role(
        "role",
        template,
        build_role_segments,
        array(make_segment(header), make_segment(text), make_segment(suffix)),
    )
    segments_with_opening = array_prepend(segments, make_segment(template.opening))
    return when(col("position") == 0, segments_with_opening).otherwise(segments)


def format_turns(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    block_turns: int = 256,
) -> DataFrame:
    """Format each row of ``turns_df`` (conv_id, turn, role, text), including invalid turns.

    - ``conv_id`` and zero-based ``position``: ordered by turn, role and text, with nulls last
    - ``fault``: null, ``unknown role``, ``out of order``, or ``unfinished`` (last turn only)
    - ``segments``: structs of ``text`` and a ``loss`` flag that concatenate to the conversation

    A null role or text is treated as empty, duplicate rows are separate turns, and rows with a null
    ``conv_id`` form one conversation. ``block_turns`` sets task size without affecting the result.
    """
    return _with_turn_state(turns_df, block_turns).select(
        "conv_id",
        "position",
        _turn_validation_error(template).alias("fault"),
        _build_turn_segments(template).alias("segments"),
    )


def _summarize_conversation(
    conv_id: int | None, rows: Iterable[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_faults = 0
    for row in rows:
        formatted = "".join(segment["text"] for segment in row["segments"])
        role, text = template.parse_turn(
            formatted[0 if n_turns else len(template.opening) :]
        )
        loss_text = unescape(
            "".join(segment["text"] for segment in row["segments"] if segment["loss"])
        )
        turns_hash.update(f"{role}\n{text}\n".encode())
        loss_hash.update(loss_text.encode())
        n_turns += 1
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
        n_faults += row["fault"] is not None
    checksum_fields = turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest()
    return conv_id, n_turns, *checksum_fields, formatted_chars, n_faults


def summarize_formatted_turns(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse and checksum the output of ``format_turns`` to verify that nothing was lost or added.

    Each conversation gets ``n_turns``; ``turns_sha256`` of each role and text followed by a newline;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text included in the loss; ``formatted_chars``;
    and ``n_faults``. Hashing is sequential, so each conversation is streamed through a single task.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        summaries = (
            _summarize_conversation(*group, template)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for summary_batch in batched(summaries, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*summary_batch))), schema=_SUMMARY_SCHEMA
            )

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.mapInArrow(summarize_batches, from_arrow_schema(_SUMMARY_SCHEMA))
