"""Planned connections between a carrier's flights, and how many of them broke."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.values import clock_minutes, day_number

SHORTEST, LONGEST = 30, 240  # minutes between arrival and departure


def missed_connections(flights: DataFrame) -> DataFrame:
    """Per carrier and airport, planned connections and those cancelled, of unknown outcome or missed.

    A connection is an arrival and a later departure of one carrier at the same
    airport, 30 to 240 minutes apart by schedule, that doesn't lead back to where the
    first flight came from.  ``flights`` holds one row per flight; those without
    carrier, airports or well-formed scheduled times take no part.

    Departures are matched by carrier, airport and day, so a group never holds more
    than a day of one airport's traffic, however long the history is.  Few arrivals
    have connections on two days, so few are shuffled twice.
    """
    departs = day_number(F.col("fl_date")) * 1440 + clock_minutes(F.col("crs_dep_time"))
    takes = (clock_minutes(F.col("crs_arr_time")) - clock_minutes(F.col("crs_dep_time")) + 1440) % 1440
    timed = flights.select("op_carrier", "origin", "dest", "cancelled", "diverted", "arr_delay", "dep_delay",
                           departs.alias("departs"), (departs + takes).alias("arrives")).dropna(
                               subset=["op_carrier", "origin", "dest", "arrives"])

    def day(minute):
        return F.floor(minute / 1440).cast("int")

    first = timed.select(
        "op_carrier", F.col("dest").alias("airport"), F.col("origin").alias("came_from"), "arrives",
        (F.col("arrives") + F.col("arr_delay")).alias("arrived"),
        (F.coalesce(F.col("cancelled") == 1, F.lit(False)) | F.coalesce(F.col("diverted") == 1, F.lit(False))).alias("first_off"),
        F.explode(F.array_distinct(F.array(day(F.col("arrives") + SHORTEST), day(F.col("arrives") + LONGEST)))).alias("day"))
    second = timed.select(
        "op_carrier", F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), "departs",
        (F.col("departs") + F.col("dep_delay")).alias("departed"),
        F.coalesce((F.col("cancelled") == 1), F.lit(False)).alias("second_off"), day(F.col("departs")).alias("day"))
    wait = F.col("departs") - F.col("arrives")
    pairs = first.join(second, ["op_carrier", "airport", "day"]).where(
        wait.between(SHORTEST, LONGEST) & (F.col("goes_to") != F.col("came_from")))
    off = F.col("first_off") | F.col("second_off")
    late = F.col("arrived") > F.col("departed")  # NULL when either is unknown
    return pairs.groupBy("op_carrier", "airport").agg(
        F.count("*").alias("planned"), F.count_if(off).alias("cancelled"),
        F.count_if(~off & late.isNull()).alias("unknown"), F.count_if(~off & late).alias("missed"))


MISSED_CONNECTIONS_SQL = """
WITH timed AS (
    SELECT *, TRY_CAST(crs_dep_time[1:2] AS INT) % 24 * 60 + TRY_CAST(crs_dep_time[3:4] AS INT) AS dep,
           TRY_CAST(crs_arr_time[1:2] AS INT) % 24 * 60 + TRY_CAST(crs_arr_time[3:4] AS INT) AS arr
    FROM (SELECT DISTINCT * FROM flight_history)
    WHERE regexp_full_match(crs_dep_time, '([01][0-9]|2[0-3])[0-5][0-9]|2400')
      AND regexp_full_match(crs_arr_time, '([01][0-9]|2[0-3])[0-5][0-9]|2400')
), legs AS (
    SELECT *, fl_date + to_minutes(dep) AS departs,
           fl_date + to_minutes(arr + CASE WHEN arr < dep THEN 1440 ELSE 0 END) AS arrives
    FROM timed
), pairs AS (
    SELECT a.op_carrier, a.dest AS airport,
           coalesce(a.cancelled = 1, false) OR coalesce(a.diverted = 1, false) OR coalesce(b.cancelled = 1, false) AS off,
           date_diff('minute', a.arrives, b.departs) + b.dep_delay < a.arr_delay AS late
    FROM legs a JOIN legs b ON a.op_carrier = b.op_carrier AND a.dest = b.origin AND a.origin <> b.dest
     AND b.departs BETWEEN a.arrives + INTERVAL 30 MINUTE AND a.arrives + INTERVAL 240 MINUTE
)
SELECT op_carrier, airport, count(*) AS planned, count(*) FILTER (WHERE off) AS cancelled,
       count(*) FILTER (WHERE NOT off AND late IS NULL) AS unknown, count(*) FILTER (WHERE NOT off AND late) AS missed
FROM pairs GROUP BY op_carrier, airport
"""
