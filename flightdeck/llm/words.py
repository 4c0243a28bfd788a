"""Words, spans and blocks shared by the text operators.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import materialize

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_array(text: Column) -> Column:
    """The words of a text, in order; an empty array for NULL or blank text."""
    return F.filter(F.split(text_or_empty(text), SPACE_RUN), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.regexp_count(text_or_empty(text), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def fold_of(doc_id: int | None, folds: int) -> int:
    """``crc32`` of the id written as text, modulo ``folds``; 0 for a missing id."""
    return 0 if doc_id is None else zlib.crc32(str(doc_id).encode()) % folds


def fold(doc_id: Column, folds: int) -> Column:
    """Column form of :func:`fold_of`."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def stored(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    return materialize(df, spark, name)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def free_name(name: str, df: DataFrame) -> str:
    """``name``, with underscores in front as needed to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
