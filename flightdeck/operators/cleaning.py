"""From delivered files to the typed, deduplicated flight table.

``typed_flights`` turns well-formed, dated raw rows into the 40 stored columns;
``dedup_flights`` removes exact copies; only rows whose hash occurs twice are shuffled.
``refresh_months`` replaces whole year-months of a stored table with newly
cleaned rows through dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.values import (calendar_parts, delay_flag, parse_strict_date,
                                         to_flag, to_float)
from flightdeck.operators.raw_files import RawFiles
from flightdeck.schema import FLIGHT_COLUMNS, FLIGHT_NAMES, RAW_TO_FLIGHT
from flightdeck.session import materialize
from flightdeck.sources.tables import read_flights, write_flights_partitioned
from pyspark.sql import types as T

_TYPES = dict(FLIGHT_COLUMNS)
# Hashes of repeated rows are broadcast up to this many.
MAX_REPEATED = 3_000_000


def typed_columns(raw_rows: DataFrame) -> DataFrame:
    """The 40 stored columns from raw rows, keeping rows whose date does not parse (NULL ``fl_date``).

    Floats hold the field's number (NULL for anything else), flags the number
    truncated to an integer; text is kept as delivered.
    """
    cols = {}
    for raw, name in RAW_TO_FLIGHT:
        kind = _TYPES[name]
        if name == "fl_date":
            cols[name] = parse_strict_date(F.col(raw))
        elif isinstance(kind, T.FloatType):
            cols[name] = to_float(F.col(raw))
        elif isinstance(kind, T.IntegerType):
            cols[name] = to_flag(F.col(raw))
        else:
            cols[name] = F.col(raw)
    extra = [c for c in raw_rows.columns if c not in dict(RAW_TO_FLIGHT)]
    base = raw_rows.select(*extra, *[c.alias(n) for n, c in cols.items()])
    parts = calendar_parts(F.col("fl_date"))
    return base.withColumns({**parts, "is_delay": delay_flag(F.col("arr_delay"))}).select(
        *extra, *FLIGHT_NAMES)


def typed_flights(raw_rows: DataFrame) -> DataFrame:
    """The 40 stored columns of raw rows with a valid ``yyyy-MM-dd`` date; others are dropped."""
    return typed_columns(raw_rows.select(*[r for r, _ in RAW_TO_FLIGHT])).where(
        F.col("fl_date").isNotNull())


def counted_flights(flights: DataFrame) -> DataFrame:
    """Every distinct row over all 40 columns (NULLs equal, strings exact), with ``copies``, how often it occurs.

    A row whose hash occurs once has no copy and stays where it is.  Only the hashes
    and the rows of repeated ones are shuffled; if very many repeat, all rows are.
    """
    hashed = flights.select(*FLIGHT_NAMES, F.xxhash64(*FLIGHT_NAMES).alias("_hash"))
    repeated = materialize(hashed.groupBy("_hash").count().where("count > 1").select("_hash"),
                           flights.sparkSession, "repeated-hashes")

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*FLIGHT_NAMES).agg(F.count("*").alias("copies"))

    if repeated.count() > MAX_REPEATED:
        return grouped(flights)
    single = hashed.join(F.broadcast(repeated), "_hash", "left_anti")
    return single.select(*FLIGHT_NAMES, F.lit(1).cast("long").alias("copies")).unionByName(
        grouped(hashed.join(F.broadcast(repeated), "_hash", "left_semi")))


def dedup_flights(flights: DataFrame) -> DataFrame:
    """One row per distinct row over all 40 columns (NULLs equal, strings exact)."""
    return counted_flights(flights).select(*FLIGHT_NAMES)


def distinct_by_date(flights: DataFrame) -> DataFrame:
    """The rows of :func:`dedup_flights`, laid out in date ranges.

    Copies of a row share its date, carrier, flight number and origin, so ranges of
    these hold them together, and the shuffle that brings copies together also
    gives the tables' file layout.
    """
    placed = flights.repartitionByRange("fl_date", "op_carrier", "op_carrier_fl_num", "origin")
    return placed.dropDuplicates(FLIGHT_NAMES).select(*FLIGHT_NAMES)


def cleaning_row_counts(raw: RawFiles) -> DataFrame:
    """Row counts at each cleaning stage, as one row.

    The line stages and the count of distinct written rows come from one pass:
    usable lines are typed (NULL columns where a line is malformed or undated)
    and grouped by all stored columns, each group carrying its stage counts, so
    removing copies and counting stages share one shuffle.  File counts come
    from the header summary.  The single-row results are stacked and folded into
    one row, with no join.
    """
    usable = raw.annotated.where(F.col("accepted") & ~F.col("blank"))
    typed = typed_columns(usable.select(
        (~F.col("bad_fields")).alias("_parsed"),
        *[F.when(~F.col("bad_fields"), F.col(r)).alias(r) for r, _ in RAW_TO_FLIGHT]))
    groups = typed.groupBy(*FLIGHT_NAMES).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_parsed")).alias("n_parsed"))
    dated = F.col("fl_date").isNotNull()
    stages = groups.agg(
        F.sum("n").alias("lines_read"),
        F.sum("n_parsed").alias("rows_parsed"),
        F.sum(F.when(dated, F.col("n"))).alias("rows_dated"),
        F.count_if(dated).alias("rows_written"),
    )
    files = raw.lines.select("file_name").distinct().agg(F.count(F.lit(1)).alias("n"))
    accepted = raw.headers.where("accepted").agg(F.count(F.lit(1)).alias("n"))
    stage_names = ["lines_read", "rows_parsed", "rows_dated", "rows_written"]
    stacked = (files.select(F.lit("files").alias("k"), "n")
               .unionByName(accepted.select(F.lit("files_accepted").alias("k"), "n"))
               .unionByName(stages.select(F.stack(
                   F.lit(len(stage_names)), *[x for c in stage_names for x in (F.lit(c), F.col(c))])
                   .alias("k", "n"))))
    names = ["files", "files_accepted", *stage_names]
    return stacked.agg(*[F.coalesce(F.sum(F.when(F.col("k") == k, F.col("n"))), F.lit(0))
                         .cast("long").alias(k) for k in names])


def prepare_flights(spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str,
                    *, months_only: bool = False) -> dict:
    """Clean delivered files into the flight table and quarantine what was skipped.

    Writes the table partitioned by year and month (all of it, or with
    ``months_only`` only the months present in the new rows) and two reject
    outputs: files refused by the header check and problem lines with their text.
    Returns the stage counts and the (year, month) pairs written.
    """
    from pyspark.sql import Observation

    raw = RawFiles(lines)
    # The annotated lines feed three outputs; parse them once.
    raw.annotated = raw.shapes = materialize(raw.annotated, spark, "parsed-lines")
    checks = raw.file_checks()
    checks.where(~F.col("accepted")).write.mode("overwrite").parquet(rejects_path + "/files")
    rejected_lines = (raw.annotated.where(F.col("accepted") & ~F.col("blank"))
                      .where(F.col("line").isNotNull())
                      .select("file_name", "line_no", "field_count", "bad_fields", "bad_date",
                              "bad_number", "line"))
    rejected_lines.write.mode("overwrite").parquet(rejects_path + "/lines")

    # One pass over four narrow columns counts the stages and finds the months (one row per month).
    usable = raw.annotated.where(F.col("accepted") & ~F.col("blank"))
    date = parse_strict_date(F.col("FlightDate"))
    months = usable.groupBy(F.year(date).alias("year"), F.month(date).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("bad_fields")).alias("parsed")).collect()
    dated = [m for m in months if m["year"] is not None]

    written = Observation("written")
    parsed = usable.where(~F.col("bad_fields")).select(*[r for r, _ in RAW_TO_FLIGHT])
    table = distinct_by_date(typed_flights(parsed)).observe(written, F.count(F.lit(1)).alias("rows_written"))
    write_flights_partitioned(table, table_path, dynamic=months_only, in_date_ranges=True)
    return {
        "lines_read": sum(m["lines"] for m in months),
        "rows_parsed": sum(m["parsed"] for m in months),
        "rows_dated": sum(m["lines"] for m in dated),
        **written.get,
        "months": sorted((m["year"], m["month"]) for m in dated),
    }


def refresh_months(spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str) -> dict:
    """Merge newly delivered files into a stored, year/month-partitioned flight table.

    Every (year, month) present in the cleaned new rows is replaced whole;
    other months are not touched.  Rerunning with the same files gives the
    same table.
    """
    return prepare_flights(spark, lines, table_path, rejects_path, months_only=True)


def load_history(history: DataFrame, table_path: str) -> None:
    """Store a flight history as a year/month-partitioned table, replacing what was there."""
    write_flights_partitioned(history.select(*FLIGHT_NAMES), table_path)


def read_table_flights(spark: SparkSession, table_path: str) -> DataFrame:
    return read_flights(spark, table_path)


DEDUP_FLIGHTS_SQL = "SELECT DISTINCT * FROM flight_history"
