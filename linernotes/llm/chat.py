"""Render conversations as training text with a loss mask, using only native Spark expressions.

Transcripts have the following format, where ``<more>`` joins consecutive turns with the same role::

    <turn>user<say>Hello<more>Anyone there?</turn>
    <turn>assistant<say>Yes</turn>

A transcript is assembled from *parts*: ``(first_role, last_role, body, loss_spans)`` structs that
each represent one or more turns, excluding the first turn's header and the last turn's footer.
"""

import re
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from linernotes.functions.expressions import let, struct_of
from linernotes.llm.arrays import (
    CHUNK_SIZE,
    chunk_array,
    prefix_sums,
    span,
    extract_substrings,
)
from linernotes.llm.columns import sanitise_text
from linernotes.operators.joins import balanced_join, filter_by_keys
from linernotes.operators.numbering import repeat_with_ids
from linernotes.sources.scratch import materialize, materialize_and_count

LARGE_CONVERSATION_THRESHOLD = 4 * CHUNK_SIZE


@dataclass(frozen=True)
class ChatTemplate:
    """The four control tags of a transcript. Each must be a distinct name in angle brackets."""

    opening: str = "<turn>"
    content: str = "<say>"
    continuation: str = "<more>"
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        if len({tag for tag in astuple(self) if re.fullmatch(r"<[^<>\\]+>", tag)}) < 4:
            raise ValueError("the tags must differ, and each be a name between < and >")

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the ``<`` of every control tag, even if already escaped."""
        return regexp_replace(text, f"<(?={self._tag_rest()})", r"<\\")

    def unescape(self, text: Column) -> Column:
        """Remove one level of escaping added by ``escape``."""
        return regexp_replace(text, rf"<\\(?={self._tag_rest()})", "<")

    def header(self, role: Column) -> Column:
        return concat(lit(self.opening), self.escape(role), lit(self.content))

    @property
    def footer(self) -> str:
        return f"{self.closing}\n"

    def _tag_rest(self) -> str:
        names = "|".join(re.escape(tag[1:]) for tag in astuple(self))
        return rf"\\*+(?:{names})"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_row: int | None = None,
) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, formatted, loss_spans)``.

    ``loss_spans`` are the code point ranges of ``formatted`` that contain text from
    ``trained_role``, excluding tags. Turns are ordered by ``turn`` with nulls last, breaking ties by
    role and text. Duplicate rows are preserved. A null role or text is treated as empty, and rows
    with a null ``conv_id`` form one conversation. Text is never truncated, other columns are
    ignored, and empty input produces empty output.

    Long conversations are rendered in parallel, in chunks of ``CHUNK_SIZE`` turn numbers, and only
    the rendered parts are merged. To split a conversation across output rows, set
    ``turns_per_row``: each range of that many turn numbers becomes a separate transcript,
    identified by a ``segment`` column. If ties or nulls put more than
    ``LARGE_CONVERSATION_THRESHOLD`` rows in one chunk, the turn numbers are too skewed to partition
    on, so the conversation's turns are first renumbered from 0, preserving their order.
    """
    role = sanitise_text("role")
    body = template.escape(sanitise_text())
    loss_spans = when(role == trained_role, array(span(lit(0), length(body))))
    turn = col("turn").cast("long")
    parts = turns.select(
        "conv_id",
        turn.alias("turn"),
        _part_struct(role, role, body, loss_spans.otherwise(array())).alias("part"),
    )
    parts = _renumber_large_conversations(parts)
    group_keys = ["conv_id"]
    if turns_per_row:
        parts = parts.withColumn("segment", floor(turn / turns_per_row))
        group_keys.append("segment")

    sorted_parts = sort_array(collect_list(struct(turn.isNull(), "turn", "part")))[
        "part"
    ]
    rendered = _concat_parts(_merge_same_role(sorted_parts, template), template).alias(
        "part"
    )
    skip_preaggregation = turn.isNull() | turn.between(0, CHUNK_SIZE - 1)
    preaggregated = (
        parts.filter(~skip_preaggregation)
        .groupBy(*group_keys, floor(turn / CHUNK_SIZE))
        .agg(F.min("turn").alias("turn"), rendered)
        .select(*parts.columns)
    )
    transcripts = (
        parts.filter(skip_preaggregation)
        .union(preaggregated)
        .groupBy(*group_keys)
        .agg(rendered)
    )
    header = template.header(col("part.first_role"))
    return transcripts.select(
        *group_keys,
        concat(header, "part.body", lit(template.footer)).alias("formatted"),
        _shift_spans(col("part.loss_spans"), length(header)).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a transcript back into its original ``(role, text)`` turns."""

    def parse_message(role_and_body: Column) -> Column:
        role = template.unescape(role_and_body[0])
        body = substring_index(role_and_body[1], template.closing, 1)
        return transform(
            split(body, re.escape(template.continuation)),
            lambda text: struct_of(role=role, text=template.unescape(text)),
        )

    messages = F.filter(
        split(formatted, re.escape(template.opening)), lambda _, index: index > 0
    )
    role_body_pairs = transform(
        messages, lambda message: split(message, re.escape(template.content))
    )
    return flatten(transform(role_body_pairs, parse_message))


def extract_trained_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract and unescape the texts covered by ``loss_spans``, in order."""
    return transform(extract_substrings(formatted, loss_spans), template.unescape)


def audit_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Compute counts and checksums from formatted chats for reconciliation with the source."""
    parsed = chats.select(
        "conv_id",
        parse_turns(col("formatted"), template).alias("turns"),
        array_join(
            extract_trained_texts(col("formatted"), col("loss_spans"), template), ""
        ).alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _renumber_large_conversations(parts: DataFrame) -> DataFrame:
    """Renumber the turns of skewed conversations from 0 using a distributed sort.

    Duplicate rows are collapsed to counts before the sort and expanded afterwards. The join key is
    wrapped in a struct to make the joins null-safe.
    """
    join_key = struct("conv_id").alias("chat")
    turn = col("turn")
    keyed = parts.select(join_key, *parts.columns)
    skewed_chunks = (
        parts.groupBy("conv_id", floor(turn / CHUNK_SIZE))
        .count()
        .filter(col("count") > LARGE_CONVERSATION_THRESHOLD)
    )
    skewed_keys, num_skewed = materialize_and_count(
        skewed_chunks.select(join_key).distinct()
    )
    if not num_skewed:
        return parts
    row_counts = materialize(
        filter_by_keys(keyed, skewed_keys, ["chat"]).groupBy(*keyed.columns).count()
    )
    sorted_rows = row_counts.orderBy("conv_id", turn.asc_nulls_last(), "part")
    numbered = materialize(repeat_with_ids(sorted_rows, "count", "number"))
    start_offsets = materialize(
        numbered.groupBy("chat").agg(F.min("number").alias("start"))
    )
    turn_index = col("number") - col("start")
    renumbered = balanced_join(numbered, start_offsets, ["chat"]).withColumn(
        "turn", turn_index
    )
    non_skewed = balanced_join(keyed, skewed_keys, ["chat"], "left_anti")
    return non_skewed.select(*parts.columns).union(renumbered.select(*parts.columns))


def _merge_same_role(parts: Column, template: ChatTemplate) -> Column:
    """Merge consecutive same-role parts per chunk. ``_concat_parts`` handles chunk boundaries."""

    def merge_part(acc: Column, part: Column) -> Column:
        previous = element_at(acc, -1)
        prefix = concat(previous["body"], lit(template.continuation))
        merged = _part_struct(
            previous["first_role"],
            part["last_role"],
            concat(prefix, part["body"]),
            concat(
                previous["loss_spans"], _shift_spans(part["loss_spans"], length(prefix))
            ),
        )
        return when(
            previous["last_role"] == part["first_role"],
            array_append(F.slice(acc, 1, size(acc) - 1), merged),
        ).otherwise(array_append(acc, part))

    def merge_chunk(chunk: Column) -> Column:
        return aggregate(
            F.slice(chunk, 2, CHUNK_SIZE), F.slice(chunk, 1, 1), merge_part
        )

    return flatten(transform(chunk_array(parts), merge_chunk))


def _concat_parts(parts: Column, template: ChatTemplate) -> Column:
    """Concatenate one or more parts into a single part, inserting control tags between them."""

    def join_parts(part_array: Column) -> Column:
        def prepend_separator(part: Column, index: Column) -> Column:
            separator = (
                when(index == 0, "")
                .when(
                    part_array[index - 1]["last_role"] == part["first_role"],
                    template.continuation,
                )
                .otherwise(
                    concat(lit(template.footer), template.header(part["first_role"]))
                )
            )
            spans = _shift_spans(part["loss_spans"], length(separator))
            return struct_of(body=concat(separator, part["body"]), loss_spans=spans)

        def concatenate(prefixed_parts: Column) -> Column:
            lengths = transform(prefixed_parts, lambda part: length(part["body"]))
            start_offsets = F.slice(prefix_sums(lengths), 1, size(prefixed_parts))
            return _part_struct(
                part_array[0]["first_role"],
                element_at(part_array, -1)["last_role"],
                array_join(prefixed_parts["body"], ""),
                flatten(
                    zip_with(prefixed_parts["loss_spans"], start_offsets, _shift_spans)
                ),
            )

        return let(transform(part_array, prepend_separator), concatenate)

    return let(parts, join_parts)


def _part_struct(
    first_role: Column, last_role: Column, body: Column, loss_spans: Column
) -> Column:
    return struct_of(
        first_role=first_role, last_role=last_role, body=body, loss_spans=loss_spans
    )


def _shift_spans(spans: Column, distance: Column) -> Column:
    return let(
        distance,
        lambda offset: transform(
            spans, lambda s: span(s["start"] + offset, s["end"] + offset)
        ),
    )
