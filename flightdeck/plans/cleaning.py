"""Cleaning jobs over the delivered files (``raw_csv_lines``) and the flight history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import cleaning as C
from flightdeck.operators import refresh_impact as RI
from flightdeck.operators.raw_files import RawFiles
from flightdeck.session import ensure_checkpoint_dir, materialize, new_run_folder
from flightdeck.sources.tables import read_flights, read_table


def _raw(spark: SparkSession, folder: str) -> RawFiles:
    ensure_checkpoint_dir(spark)
    return RawFiles(read_table(spark, folder, "raw_csv_lines"))


def raw_file_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Header and line-shape check of every delivered file."""
    return _raw(spark, folder).file_checks()


def raw_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed, undated or unparsable lines of accepted files."""
    return _raw(spark, folder).line_rejects()


def scan_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Untyped rows of the 35 used fields, read by header name."""
    return _raw(spark, folder).raw_rows()


def cleaning_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each cleaning stage."""
    return C.cleaning_row_counts(_raw(spark, folder))


def dedup_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The flight history without exact copies."""
    return C.dedup_flights(read_table(spark, folder, "flight_history"))


def prepare_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the delivered files into a new partitioned flight table and return it."""
    ensure_checkpoint_dir(spark)
    out = new_run_folder(spark, "prepare-flights")
    C.prepare_flights(spark, read_table(spark, folder, "raw_csv_lines"), out + "/flights",
                      out + "/rejects")
    return read_flights(spark, out + "/flights")


def refresh_flight_months(spark: SparkSession, folder: str) -> DataFrame:
    """Store the history as a partitioned table, merge the delivered files into it, return it."""
    ensure_checkpoint_dir(spark)
    out = new_run_folder(spark, "refresh-months")
    table = out + "/flights"
    C.load_history(read_table(spark, folder, "flight_history"), table)
    C.refresh_months(spark, read_table(spark, folder, "raw_csv_lines"), table, out + "/rejects")
    return read_flights(spark, table)


def refresh_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Flights that merging the delivered files would lose, gain or change, per carrier and month.

    The stored history stays as it is.  Lost and changed flights are listed in a
    side output.
    """
    delivered = materialize(C.typed_flights(_raw(spark, folder).raw_rows()), spark, "delivered-flights")
    compared = materialize(RI.compare_flights(read_table(spark, folder, "flight_history"), delivered), spark, "compared-flights")
    RI.endangered_flights(compared).write.parquet(new_run_folder(spark, "refresh-impact") + "/flights")
    return RI.impact_report(compared)


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines read, dropped, flagged and kept."""
    from flightdeck.operators.raw_files import delivery_reconciliation as reconcile
    return reconcile(_raw(spark, folder))
