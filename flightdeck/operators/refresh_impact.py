"""What a refresh would do to the stored months, before it is run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.schema import FLIGHT_NAMES

FLIGHT_KEY = ["fl_date", "op_carrier", "op_carrier_fl_num", "origin", "dest"]


def replaced_rows(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored rows of the months that the delivery touches, whatever their carrier.

    The list of months is as short as the calendar.  As a plain filter it lets the
    scan skip the other months of a table partitioned by them.
    """
    months = delivered.select((F.col("year") * 100 + F.col("month")).alias("m")).distinct().collect()
    return history.where((F.col("year") * 100 + F.col("month")).isin([r.m for r in months]))


def compare_flights(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per flight of either side: whether it is ``stored``, ``delivered`` and ``changed``.

    A flight has changed if both sides hold it and any of its rows is on one side
    only.  Exact copies collapse before rows are shuffled, so they never matter.
    """
    sides = (replaced_rows(history, delivered).select(*FLIGHT_NAMES, F.lit(True).alias("old"))
             .unionAll(delivered.select(*FLIGHT_NAMES, F.lit(False))))
    rows = sides.groupBy(*FLIGHT_NAMES).agg(F.bool_or("old").alias("old"), F.bool_or(~F.col("old")).alias("new"))
    flights = rows.groupBy(*FLIGHT_KEY, "year", "month").agg(
        F.bool_or("old").alias("stored"), F.bool_or("new").alias("delivered"),
        F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    return flights.withColumn("changed", F.col("stored") & F.col("delivered") & F.col("differs")).drop("differs")


def impact_report(compared: DataFrame) -> DataFrame:
    """Flights per carrier, year and month that a refresh would lose, gain or change."""
    stored, delivered = F.col("stored"), F.col("delivered")
    return compared.groupBy("op_carrier", "year", "month").agg(
        F.count_if(stored).alias("stored_flights"), F.count_if(delivered).alias("new_flights"),
        F.count_if(stored & ~delivered).alias("lost"), F.count_if(~stored & delivered).alias("gained"),
        F.count_if("changed").alias("changed"))


def endangered_flights(compared: DataFrame) -> DataFrame:
    """The flights that a refresh would lose or change."""
    return compared.where(F.col("changed") | ~F.col("delivered")).select(
        *FLIGHT_KEY, F.when(F.col("changed"), "changed").otherwise("lost").alias("what"))
