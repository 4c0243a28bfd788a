"""Delivered monthly files, stored one text line per row.

Input columns: ``file_name``, ``line_no`` (1-based; line 1 is the header) and
``line``.  Each file is read by header name, never by position: a per-file
header summary (positions of the 35 used fields) is joined to the data lines,
and each line is split into fields inside the JVM.  Everything is row-wise
except two small per-file aggregates, so a file holding a third of all lines
costs no more than its share of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.functions import text as TX
from flightdeck.functions.values import is_bad_number, parse_strict_date
from flightdeck.operators.joins import join_checked
from flightdeck.schema import FLAG_FIELDS, FLOAT_FIELDS, USED_RAW_FIELDS
from flightdeck.session import materialize


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file that has a line 1: header names, field count and used-field positions.

    ``positions`` holds the 0-based position of each used field, in the order of
    ``USED_RAW_FIELDS`` (NULL when absent); ``missing_columns`` lists the absent
    used fields in ascending order, and ``accepted`` is true when none is absent.
    """
    clean = TX.clean_line(F.col("line"))
    header = lines.where(F.col("line_no") == 1).select("file_name", clean.alias("clean"))
    names = F.transform(TX.split_fields(F.col("clean")), TX.unquote)
    # A one-row generator, so that the 35 lookups below share one list of names.
    header = header.select("file_name", F.inline(F.array(F.struct(names.alias("names")))))
    used = F.array(*[F.lit(n) for n in USED_RAW_FIELDS])
    missing = F.array_sort(F.array_except(used, F.coalesce(F.col("names"), F.array().cast("array<string>"))))
    positions = F.array(*[
        F.when(F.array_position("names", n) > 0, (F.array_position("names", n) - 1).cast("int"))
        for n in USED_RAW_FIELDS
    ])
    return (header.select("file_name", F.size("names").alias("header_fields"), positions.alias("positions"),
                          missing.alias("missing_columns"))
            .withColumn("accepted", F.size("missing_columns") == 0))


def line_shapes(lines: DataFrame, headers: DataFrame, header_rows: int | None = None) -> DataFrame:
    """``blank`` and ``bad_fields`` of every data line, from its field count alone."""
    data = lines.where(F.col("line_no") > 1).select("file_name", TX.clean_line(F.col("line")).alias("clean"))
    joined = join_checked(data, headers.select("file_name", "header_fields", "accepted"), "file_name", "left",
                          small_rows=header_rows)
    blank = TX.is_blank(F.col("clean"))
    usable = F.coalesce(F.col("accepted"), F.lit(False)) & ~blank
    return joined.select("file_name", blank.alias("blank"), F.when(
        usable, TX.count_fields(F.col("clean")) != F.col("header_fields")).alias("bad_fields"))


def annotate_lines(lines: DataFrame, headers: DataFrame, header_rows: int | None = None) -> DataFrame:
    """Data lines (``line_no`` > 1) with their file's header summary and line checks.

    Adds ``blank``, ``accepted``, ``field_count``, ``bad_fields`` and, for lines of
    accepted files with the header's field count, ``bad_date``, ``bad_number`` and
    the 35 used raw fields as text.
    """
    data = (lines.where(F.col("line_no") > 1)
            .select("file_name", "line_no", "line", TX.clean_line(F.col("line")).alias("clean")))
    summary = headers.select("file_name", "header_fields", "positions", "accepted")
    joined = join_checked(data, summary, "file_name", "left", small_rows=header_rows)
    blank = TX.is_blank(F.col("clean"))
    # The split is emitted by a one-row generator: Catalyst cannot inline a
    # generator's output into later expressions or pushed-down filters, so each
    # line is split exactly once however many checks read its fields.
    split_once = F.inline(F.array(F.struct(
        F.when(~blank, TX.split_fields(F.col("clean"))).alias("fields"))))
    with_fields = joined.select(
        "file_name", "line_no", "line",
        blank.alias("blank"),
        F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
        "header_fields", "positions", split_once,
    ).withColumn("field_count", F.size("fields").cast("int"))
    usable = F.col("accepted") & ~F.col("blank")
    bad_fields = F.when(usable, F.col("field_count") != F.col("header_fields"))
    parsed = usable & ~bad_fields
    # The used values come out of a second generator for the same reason, as one
    # array built by a single pass over the 35 header positions; the checks and
    # typed conversions downstream then read plain array elements.
    values = F.transform(F.col("positions"), lambda p: TX.field_at(F.col("fields"), p))
    generated = F.inline(F.array(F.struct(bad_fields.alias("bad_fields"),
                                          F.when(parsed, values).alias("values"))))
    checked = (with_fields.select("file_name", "line_no", "line", "blank", "accepted",
                                  "field_count", generated)
               .withColumns({name: F.col("values")[i] for i, name in enumerate(USED_RAW_FIELDS)})
               .drop("values"))
    ok = usable & ~F.col("bad_fields")
    bad_number = F.lit(False)
    for name in FLOAT_FIELDS + FLAG_FIELDS:
        bad_number = bad_number | F.coalesce(is_bad_number(F.col(name)), F.lit(False))
    flagged = checked.withColumns({
        "bad_date": F.when(ok, parse_strict_date(F.col("FlightDate")).isNull()),
        "bad_number": F.when(ok, bad_number),
    })
    # Keep the line text only where a problem was found, for the reject output.
    problem = usable & (F.col("bad_fields") | F.col("bad_date") | F.col("bad_number"))
    return flagged.withColumn("line", F.when(problem, F.col("line")))


def raw_file_checks(lines: DataFrame, headers: DataFrame, shapes: DataFrame) -> DataFrame:
    """One row per file: accepted, missing used columns, data lines and bad field counts.

    ``shapes`` holds ``file_name``, ``blank`` and ``bad_fields`` of every data line.
    """
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
    per_file = (shapes.groupBy("file_name")
                .agg(F.count_if(~F.col("blank")).alias("data_lines"),
                     F.count_if(F.col("bad_fields")).alias("bad_fields_seen")))
    all_names = F.array(*[F.lit(n) for n in sorted(USED_RAW_FIELDS)])
    out = (files.join(headers.select("file_name", "missing_columns", "accepted"), "file_name", "left")
           .join(per_file, "file_name", "left"))
    accepted = F.coalesce(F.col("accepted"), F.lit(False))
    return out.select(
        "file_name",
        accepted.alias("accepted"),
        F.coalesce(F.col("missing_columns"), all_names).alias("missing_columns"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        F.when(accepted, F.coalesce(F.col("bad_fields_seen"), F.lit(0))).cast("long")
        .alias("bad_field_count"),
    )


def raw_line_rejects(annotated: DataFrame) -> DataFrame:
    """Lines of accepted files with at least one problem: wrong field count, bad date or bad number."""
    usable = annotated.where(F.col("accepted") & ~F.col("blank"))
    problem = F.col("bad_fields") | F.coalesce(F.col("bad_date"), F.lit(False)) | \
        F.coalesce(F.col("bad_number"), F.lit(False))
    return usable.where(problem).select(
        "file_name", "line_no", "field_count", "bad_fields", "bad_date", "bad_number")


def scan_raw_rows(annotated: DataFrame) -> DataFrame:
    """Untyped rows of the 35 used fields, one per well-formed line of an accepted file."""
    ok = annotated.where(F.col("accepted") & ~F.col("blank") & ~F.col("bad_fields"))
    return ok.select("file_name", "line_no", *USED_RAW_FIELDS)


class RawFiles:
    """The header summary and annotated lines of one set of delivered files.

    The header summary is written once (one small row per file), so that its row
    count, which decides whether it is broadcast, and the joins reuse one
    computation.  It belongs to these files as they were read: a file delivered
    later is part of the next ``RawFiles``.
    """

    def __init__(self, lines: DataFrame):
        self.lines = lines
        self.headers = materialize(file_headers(lines), lines.sparkSession, "headers")
        self.header_rows = self.headers.count()
        self.shapes = line_shapes(lines, self.headers, self.header_rows)
        self.annotated = annotate_lines(lines, self.headers, self.header_rows)

    def file_checks(self) -> DataFrame:
        return raw_file_checks(self.lines, self.headers, self.shapes)

    def line_rejects(self) -> DataFrame:
        return raw_line_rejects(self.annotated)

    def raw_rows(self) -> DataFrame:
        return scan_raw_rows(self.annotated)


def delivery_reconciliation(raw: "RawFiles") -> DataFrame:
    """Per delivered file: lines read, lines dropped (shape or date), lines with a bad number, rows kept.

    A refused file reads no lines.  ``rows_kept`` counts typed rows before the
    table-wide removal of copies, so the counts of one file add up:
    ``lines_read = lines_dropped + rows_kept``.
    """
    usable = raw.annotated.where(F.col("accepted") & ~F.col("blank"))
    per_file = usable.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("bad_fields") | F.col("bad_date")).alias("lines_dropped"),
        F.count_if(F.coalesce(F.col("bad_number"), F.lit(False))).alias("lines_bad_number"),
    )
    files = raw.file_checks().select("file_name", "accepted")
    out = files.join(per_file, "file_name", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file_name", "accepted",
        F.coalesce("lines_read", zero).alias("lines_read"),
        F.coalesce("lines_dropped", zero).alias("lines_dropped"),
        F.coalesce("lines_bad_number", zero).alias("lines_bad_number"),
        (F.coalesce("lines_read", zero) - F.coalesce("lines_dropped", zero)).alias("rows_kept"),
    )
