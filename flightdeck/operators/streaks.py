"""Runs of consecutive delayed days per carrier and year (gaps and islands).

A carrier day is delayed when its mean arrival delay is above zero.  The daily
means come from the shared per-day aggregate, so the windows below run over at
most 366 rows per carrier-year, never over raw flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.values import day_number


def daily_arrival_delay(source: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier and flight date; ``year`` is the date's year.

    ``source`` is either flights (grouped directly, one shuffle of partial sums)
    or the shared per-day aggregate with ``arr_delay_sum`` and ``arr_delay_n``.
    Days without a non-NULL arrival delay have no row.
    """
    if "arr_delay_sum" in source.columns:
        total, count = F.sum("arr_delay_sum"), F.sum("arr_delay_n")
    else:
        total, count = F.sum(F.col("arr_delay").cast("double")), F.count("arr_delay")
    by_day = (source.groupBy("op_carrier", "fl_date")
              .agg(total.alias("s"), count.alias("n"))
              .where(F.col("n") > 0))
    return by_day.select(
        "op_carrier", F.year("fl_date").alias("year"), "fl_date",
        (F.col("s") / F.col("n").cast("double")).alias("avg_daily_arr_delay"),
    )


def delayed_days(daily_delay: DataFrame) -> DataFrame:
    """Carrier days whose mean arrival delay is strictly positive."""
    return daily_delay.where(F.col("avg_daily_arr_delay") > 0)


def _with_run_id(delayed: DataFrame) -> DataFrame:
    # Day number minus the rank of the day is constant along a run of
    # consecutive dates; partitioning by year ends every run at 31 December.
    rank = F.row_number().over(Window.partitionBy("op_carrier", "year").orderBy("fl_date"))
    return delayed.withColumn("run_id", day_number(F.col("fl_date")) - rank)


def delay_streak_days(delayed: DataFrame) -> DataFrame:
    """Every delayed day with the first date of its run and its 1-based position."""
    run = Window.partitionBy("op_carrier", "year", "run_id")
    with_start = _with_run_id(delayed).withColumn("run_start", F.min("fl_date").over(run))
    return with_start.select(
        "op_carrier", "year", "fl_date", "run_start",
        (F.datediff("fl_date", "run_start") + 1).alias("day_in_run"),
    )


def max_delay_streak(delayed: DataFrame) -> DataFrame:
    """Length of the longest run per carrier and year; years without a delayed day are absent."""
    runs = (_with_run_id(delayed)
            .groupBy("op_carrier", "year", "run_id").agg(F.count(F.lit(1)).alias("days")))
    return (runs.groupBy("op_carrier", "year")
            .agg(F.max("days").cast("int").alias("max_consec_delay_days")))


_DAILY_SQL = """
SELECT op_carrier, CAST(year(fl_date) AS INTEGER) AS year, fl_date,
       avg(arr_delay) AS avg_daily_arr_delay
FROM flight_history WHERE arr_delay IS NOT NULL GROUP BY op_carrier, fl_date
"""
DAILY_ARRIVAL_DELAY_SQL = _DAILY_SQL
DELAYED_DAYS_SQL = f"SELECT * FROM ({_DAILY_SQL}) d WHERE avg_daily_arr_delay > 0"
DELAY_STREAK_DAYS_SQL = f"""
WITH d AS ({DELAYED_DAYS_SQL}),
r AS (SELECT *, date_diff('day', DATE '1900-01-01', fl_date)
             - row_number() OVER (PARTITION BY op_carrier, year ORDER BY fl_date) AS run_id FROM d)
SELECT op_carrier, year, fl_date,
       min(fl_date) OVER (PARTITION BY op_carrier, year, run_id) AS run_start,
       CAST(date_diff('day', min(fl_date) OVER (PARTITION BY op_carrier, year, run_id), fl_date) + 1
            AS INTEGER) AS day_in_run
FROM r
"""
MAX_DELAY_STREAK_SQL = f"""
WITH s AS ({DELAY_STREAK_DAYS_SQL})
SELECT op_carrier, year, CAST(max(day_in_run) AS INTEGER) AS max_consec_delay_days
FROM s GROUP BY op_carrier, year
"""
