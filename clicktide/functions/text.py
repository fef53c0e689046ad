"""Column expressions for tokenizing text and formatting records as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_replace,
    rtrim,
    split,
    when,
)


def tokens(line: Column) -> Column:
    """Split a line on single spaces after trimming trailing spaces.

    Leading and consecutive spaces produce empty tokens. An empty line yields one empty token;
    a line of only spaces yields none. U+0020 is the only delimiter, and case and punctuation
    are preserved.
    """
    trimmed = rtrim(line)
    only_spaces = (trimmed == "") & (line != "")
    return when(only_spaces, array()).otherwise(split(trimmed, " "))


def words(text: Column) -> Column:
    """Split text on spaces and drop empty tokens."""
    return array_remove(split(text, " "), "")


def lines(text: Column) -> Column:
    """Split text on LF or CRLF. A trailing line terminator does not add an empty line."""
    split_lines = split(regexp_replace(text, r"\r?\n?\z", ""), r"\r?\n")
    return when(text == "", array()).otherwise(split_lines)


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def prefix_with_label(label: str, line: Column) -> Column:
    """Format a line as ``label> line``, or return it unchanged if the label is empty."""
    return concat(lit(f"{label}> "), line) if label else line


def _format_nullable(value: Column) -> Column:
    return coalesce(value.cast("string"), lit("null"))


def format_event(user_id: Column, url: Column, ts_ms: Column) -> Column:
    """Format a click as ``Event{user='U', url='L', timestamp=T}``, without escaping."""
    return concat(
        lit("Event{user='"),
        _format_nullable(user_id),
        lit("', url='"),
        _format_nullable(url),
        lit("', timestamp="),
        _format_nullable(ts_ms),
        lit("}"),
    )


def format_tuple(*fields: Column) -> Column:
    """Format fields as ``(a,b,c)``, without escaping."""
    return concat(lit("("), concat_ws(",", *map(_format_nullable, fields)), lit(")"))
