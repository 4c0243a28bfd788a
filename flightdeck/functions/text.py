"""CSV lines as Spark column expressions.

A delivered file is stored one line per row, so a line is split into fields
with a quote-aware regular expression that runs inside the JVM.  The rules are
those of RFC 4180: comma separator, double-quote quoting, a doubled quote inside
quotes stands for one quote.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match, each match starting at a comma (the line gets one in
# front, so no match is ever empty and none is skipped): a quoted field,
# possibly cut off at the end of the line or followed by stray text, or an
# unquoted run up to the next comma.  Possessive quantifiers keep long quoted text
# from recursing in the regex engine.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'


def clean_line(line: Column) -> Column:
    """Drop a leading byte order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\\x{FEFF}", ""), "\r\\z", "")


def is_blank(clean: Column) -> Column:
    """True for a line that is empty once its carriage return is removed."""
    return F.length(clean) == 0


def split_fields(clean: Column) -> Column:
    """Raw field tokens of a cleaned line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), clean), F.lit(_FIELD_PATTERN), 1)


def count_fields(clean: Column) -> Column:
    """Number of fields of a cleaned line, without taking them out."""
    return F.regexp_count(F.concat(F.lit(","), clean), F.lit(_FIELD_PATTERN))


def unquote(token: Column) -> Column:
    """Remove the quotes around a field and undo doubled quotes; empty becomes NULL.

    Text between the closing quote and the comma belongs to the value.  The regular
    expression runs only for fields with more quotes than the two around them.
    """
    length = F.length(token)
    only_outer = F.locate('"', token, 2) == length
    quoted = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'
    inner = F.concat(F.replace(F.regexp_extract(token, quoted, 1), F.lit('""'), F.lit('"')),
                     F.regexp_extract(token, quoted, 2))
    return (F.when(token.isin("", '"', '""'), F.lit(None))
            .when(~token.startswith('"'), token)
            .when(only_outer, F.substring(token, F.lit(2), length - 2))
            .otherwise(F.nullif(inner, F.lit(""))))


def field_at(fields: Column, position: Column) -> Column:
    """Unquoted field at a 0-based position, NULL when the position is NULL."""
    return unquote(F.get(fields, position))
