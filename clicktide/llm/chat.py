"""Format conversations for training and parse them back, using only native Spark expressions.

The template is ChatML. Consecutive turns of one role share a message, delimited by a separator::

    <|im_start|>user
    Hello<|im_sep|>Anyone there?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Escaping prevents special token injection: wherever text contains ``<``, zero or more backslashes
and ``|``, an extra backslash is inserted, and parsing removes it. Roles are URL-encoded.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    greatest,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from clicktide.operators.timeline import Timeline, total

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_MAX_TURN = 2**63 - 1
# Characters per slot in a piece. Longer turns occupy multiple slots.
_CHARS_PER_SLOT = 2_048


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", piece_turns: int = 512
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training texts.

    Returns ``conv_id``, ``piece``, ``formatted`` and ``loss_spans``: the ``start`` and ``stop``
    code point offsets of each ``trained_role`` text. A piece holds ``piece_turns`` consecutive
    turns (fewer if they are long), so very long conversations are split across tasks; typical
    ones fit in piece 0. Concatenating a conversation's pieces in order gives a valid transcript.

    Turn numbers are used only for ordering. Null texts and roles are treated as empty, null turns
    sort last, and null ids form one conversation. Rows with duplicate turn numbers are all kept,
    ordered by role and text. Other columns are ignored.
    """
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text"))).alias(
        "turns"
    )
    pieces = (
        _assign_pieces(turns, piece_turns).groupBy("conv_id", "piece").agg(sorted_turns)
    )
    segments = transform(
        _merge_turns(col("turns")), lambda msg: _render_segments(msg, trained_role)
    )
    return pieces.withColumn("segments", flatten(segments)).select(
        "conv_id",
        "piece",
        array_join("segments.text", "").alias("formatted"),
        _compute_loss_spans(col("segments")).alias("loss_spans"),
    )


def _assign_pieces(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Assign each turn a ``piece`` based on the total slots used by preceding turns."""
    if piece_turns < 1:
        raise ValueError("a piece must be allowed at least one turn")
    normalized = turns.select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(_MAX_TURN)).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    slots = greatest(ceil(length("text") / _CHARS_PER_SLOT), lit(1))
    timeline = Timeline.of(normalized, ["conv_id"], ["turn"]).then_by("role", "text")
    with_offsets = timeline.scan(taken=total(slots).before()).rows
    return with_offsets.withColumn(
        "piece", expr(f"zeroifnull(taken) div {piece_turns}")
    )


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into messages of ``role`` and ``texts``."""

    def make_message(role: Column, texts: Column) -> Column:
        return struct(role.alias("role"), texts.alias("texts"))

    def add_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        extended = make_message(turn["role"], array_append(last["texts"], turn["text"]))
        merged = array_append(F.slice(messages, 1, size(messages) - 1), extended)
        appended = array_append(
            messages, make_message(turn["role"], array(turn["text"]))
        )
        return when(last["role"] == turn["role"], merged).otherwise(appended)

    empty = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(turns, empty, add_turn)


def _render_segments(message: Column, trained_role: str) -> Column:
    """Render a message as delimiter and escaped text segments, each with a ``trained`` flag."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    def render_turn(text: Column, index: Column) -> Column:
        header = concat(lit(START), url_encode(message["role"]), lit("\n"))
        prefix = when(index == 0, header).otherwise(SEPARATOR)
        return array(
            make_segment(prefix),
            make_segment(escape(text), message["role"] == trained_role),
        )

    body = flatten(transform(message["texts"], render_turn))
    return array_append(body, make_segment(lit(END)))


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        stop = acc["stop"] + length(segment["text"])
        span = struct(acc["stop"].alias("start"), stop.alias("stop"))
        spans = when(segment["trained"], array_append(acc["spans"], span))
        return struct(stop.alias("stop"), spans.otherwise(acc["spans"]).alias("spans"))

    empty = array().cast("array<struct<start: int, stop: int>>")
    initial = struct(lit(0).alias("stop"), empty.alias("spans"))
    return aggregate(segments, initial, add_segment)["spans"]


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted transcript into the ``role`` and ``text`` of each original turn."""

    def parse_message(message: Column) -> Column:
        header, body = (split(message, "\n", 2)[i] for i in (0, 1))
        role = url_decode(substr(header, lit(len(START) + 1)))
        texts = transform(split(body, re.escape(SEPARATOR)), unescape)
        return arrays_zip(array_repeat(role, size(texts)), texts)

    messages = array_remove(split(formatted, re.escape(END)), "")
    turns = flatten(transform(messages, parse_message))
    return turns.cast("array<struct<role: string, text: string>>")


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text of all loss spans, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring(formatted, span["start"] + 1, span["stop"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def audit_formatting(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning checksums to reconcile against the source.

    Returns per conversation: ``n_turns``, ``turns_sha256`` (of each turn's role and text, both
    followed by a line feed), ``loss_chars`` and ``loss_sha256`` (of the loss span text), and
    ``formatted_chars``. Pieces are formatted and parsed independently; a conversation's texts
    are combined only for the checksums, which cannot be computed from partial aggregates.
    """
    pieces = format_conversations(turns)
    parsed = struct(
        "piece",
        parse_turns(col("formatted")).alias("turns"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("trained"),
    )
    conversations = pieces.groupBy("conv_id").agg(
        sort_array(collect_list(parsed)).alias("pieces"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    all_turns = flatten("pieces.turns")
    loss_text = array_join("pieces.trained", "")
    lines = transform(
        all_turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return conversations.select(
        "conv_id",
        size(all_turns).cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
