"""Arrival delays of live flights, set against the past flights of their route.

Two conditions pick the past flights that were less late: an earlier date and a
smaller delay.  The days before a date fall into at most one block of each power
of two, so the past is counted per block and delay, and running counts within a
block answer every flight.  No flight is paired with single past flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.operators.flight_status import FLIGHT_KEY
from flightdeck.operators.joins import join_checked

# Days are numbered from the year 0, so the date range of four-digit years fits this many bits.
DAY_BITS = 22
_YEAR_ZERO = 719_528
_BLOCK = ["origin", "dest", "level", "block"]


def _day(date: str) -> Column:
    return F.least(F.greatest(F.unix_date(date) + _YEAR_ZERO, F.lit(1)), F.lit((1 << DAY_BITS) - 1))


def _with_levels(rows: DataFrame) -> DataFrame:
    return rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(DAY_BITS - 1))))


def past_delays(history: DataFrame) -> DataFrame:
    """Number ``n`` of stored flights per route, ``day`` and arrival delay; copies count each."""
    return (history.dropna(subset=["origin", "dest", "arr_delay"])
            .groupBy("origin", "dest", _day("fl_date").alias("day"), "arr_delay").agg(F.count("*").alias("n")))


def with_known_delay(status: DataFrame) -> DataFrame:
    """Current flights that arrived: those with a delay, unless they are cancelled or diverted."""
    gone = F.coalesce(F.col("cancelled") == 1, F.lit(False)) | F.coalesce(F.col("diverted") == 1, F.lit(False))
    return status.where(F.col("arr_delay").isNotNull() & ~gone)


def against_past(flights: DataFrame, past: DataFrame) -> DataFrame:
    """Compare each flight's delay with those of earlier dates on its route.

    ``flights`` has one row per flight key and a known ``arr_delay``; ``past`` comes
    from :func:`past_delays`.  Adds ``past_flights``, and ``smaller_perc``, the
    percentage of them with a strictly smaller delay (NULL without past flights).
    """
    asked = (_with_levels(flights.select(*FLIGHT_KEY, "arr_delay", _day("fl_date_ts").alias("day")))
             .where("shiftright(day, level) % 2 = 1").withColumn("block", F.expr("shiftright(day, level) - 1")))
    blocks = asked.select("level", "block").distinct()
    before = join_checked(_with_levels(past).withColumn("block", F.expr("shiftright(day, level)")), blocks,
                          ["level", "block"], "left_semi")
    points = (before.select(*_BLOCK, "arr_delay", "n")
              .unionByName(asked.select(*_BLOCK, "arr_delay", F.lit(0).cast("long").alias("n")))
              .groupBy(*_BLOCK, "arr_delay").agg(F.sum("n").alias("n")))
    block = Window.partitionBy(*_BLOCK)
    below = block.orderBy("arr_delay").rowsBetween(Window.unboundedPreceding, -1)
    ranked = points.select(*_BLOCK, "arr_delay", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("smaller"),
                           F.sum("n").over(block).alias("all"))
    return (asked.join(ranked, [*_BLOCK, "arr_delay"]).groupBy(*FLIGHT_KEY, "arr_delay")
            .agg(F.sum("all").alias("past_flights"), F.sum("smaller").alias("smaller"))
            .select(*FLIGHT_KEY, "arr_delay", "past_flights",
                    F.try_divide(100.0 * F.col("smaller"), F.col("past_flights").cast("double")).alias("smaller_perc")))
