"""Per-carrier delay, disruption and distance reports.

All twelve reports, and the daily arrival delays behind the streak report, roll
up from one shared aggregate: sums and non-NULL counts per carrier and flight
date (with the stored year, month and weekday carried as keys).  The flight
history is scanned once; every map task pre-aggregates, so even a carrier that
holds a third of all legs ships only a few thousand partial rows per task.  The
shared aggregate itself has at most one row per carrier and day, whatever the
size of the history.  Means are always derived from sums and counts, never from
other means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.values import clock_hour, percentage

# Time grains of the reports: all time, year, year and month, day of week.
GRAINS: dict[str, list[str]] = {
    "total": [],
    "year": ["year"],
    "month": ["year", "month"],
    "weekday": ["dayofweek"],
}

_SUMS = ["n_rows", "dep_delay_sum", "dep_delay_n", "arr_delay_sum", "arr_delay_n",
         "canc_count", "div_count", "distance_sum", "distance_n"]


def _partial_sums() -> list:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("dep_delay").cast("double")).alias("dep_delay_sum"),
        F.count("dep_delay").alias("dep_delay_n"),
        F.sum(F.col("arr_delay").cast("double")).alias("arr_delay_sum"),
        F.count("arr_delay").alias("arr_delay_n"),
        F.count_if(F.col("cancelled") == 1).alias("canc_count"),
        F.count_if(F.col("diverted") == 1).alias("div_count"),
        F.sum(F.col("distance").cast("double")).alias("distance_sum"),
        F.count("distance").alias("distance_n"),
    ]


def _add_up(names: list[str]) -> list:
    """Aggregates that add partial sums and counts; counts stay exact longs."""
    return [F.sum(n).alias(n) for n in names]


def daily_cube(flights: DataFrame) -> DataFrame:
    """Sums and counts per carrier and flight date.

    The stored ``year``, ``month`` and ``dayofweek`` ride along as keys: reports
    group by the stored columns, while streaks use the date itself.
    """
    keys = ["op_carrier", "fl_date", "year", "month", "dayofweek"]
    return flights.groupBy(*keys).agg(*_partial_sums())


def carrier_report_cube(flights_or_daily: DataFrame, *, from_daily: bool = False) -> DataFrame:
    """Sums and counts per carrier, year, month and weekday."""
    keys = ["op_carrier", "year", "month", "dayofweek"]
    if from_daily:
        return flights_or_daily.groupBy(*keys).agg(*_add_up(_SUMS))
    return flights_or_daily.groupBy(*keys).agg(*_partial_sums())


def roll_up(cube: DataFrame, grain: list[str]) -> DataFrame:
    """Add the cube's sums and counts up to ``op_carrier`` plus a grain."""
    return cube.groupBy("op_carrier", *grain).agg(*_add_up(_SUMS))


def delay_report(rolled: DataFrame, grain: list[str]) -> DataFrame:
    """Mean departure and arrival delay; an all-NULL group keeps a NULL mean."""
    return rolled.select(
        "op_carrier", *grain,
        F.try_divide("dep_delay_sum", F.col("dep_delay_n").cast("double")).alias("avg_dep_delay"),
        F.try_divide("arr_delay_sum", F.col("arr_delay_n").cast("double")).alias("avg_arr_delay"),
    )


def disruption_report(rolled: DataFrame, grain: list[str]) -> DataFrame:
    """Cancellation and diversion counts and percentages of all rows, sorted by grain and carrier."""
    return rolled.select(
        "op_carrier", *grain,
        percentage(F.col("canc_count"), F.col("n_rows")).alias("canc_perc"),
        F.col("canc_count").cast("long").alias("canc_count"),
        percentage(F.col("div_count"), F.col("n_rows")).alias("div_perc"),
        F.col("div_count").cast("long").alias("div_count"),
        F.col("n_rows").cast("long").alias("total_flights"),
    ).orderBy(*grain, "op_carrier")


def distance_report(rolled: DataFrame, grain: list[str]) -> DataFrame:
    """Total miles over non-NULL distances; groups with none are absent."""
    return (rolled.where(F.col("distance_n") > 0)
            .select("op_carrier", *grain, F.col("distance_sum").alias("total_distance"))
            .orderBy(*grain, "op_carrier"))


REPORT_KINDS = {"delay": delay_report, "disruption": disruption_report,
                "distance": distance_report}


def carrier_report(cube: DataFrame, kind: str, grain_name: str) -> DataFrame:
    """One of the twelve reports from a cube (daily or carrier/year/month/weekday)."""
    grain = GRAINS[grain_name]
    return REPORT_KINDS[kind](roll_up(cube, grain), grain)


def carrier_report_from_flights(flights: DataFrame, kind: str, grain_name: str) -> DataFrame:
    """One report straight from flights: a single shuffle of map-side partial sums."""
    grain = GRAINS[grain_name]
    sums = flights.groupBy("op_carrier", *grain).agg(*_partial_sums())
    return REPORT_KINDS[kind](sums, grain)


# Independent SQL over a view named flight_history, used by the tests to check the
# reports without the shared cube.
_DELAY_SQL = """
SELECT op_carrier{keys}, avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay
FROM flight_history GROUP BY op_carrier{keys}
"""
_DISRUPTION_SQL = """
SELECT op_carrier{keys},
       count(*) FILTER (WHERE cancelled = 1) / count(*) * 100.0 AS canc_perc,
       count(*) FILTER (WHERE cancelled = 1) AS canc_count,
       count(*) FILTER (WHERE diverted = 1) / count(*) * 100.0 AS div_perc,
       count(*) FILTER (WHERE diverted = 1) AS div_count,
       count(*) AS total_flights
FROM flight_history GROUP BY op_carrier{keys}
"""
_DISTANCE_SQL = """
SELECT op_carrier{keys}, sum(CAST(distance AS DOUBLE)) AS total_distance
FROM flight_history WHERE distance IS NOT NULL GROUP BY op_carrier{keys}
"""


def _keys(grain_name: str) -> str:
    return "".join(", " + c for c in GRAINS[grain_name])


DELAY_BY_CARRIER_SQL = _DELAY_SQL.format(keys=_keys("total"))
DELAY_BY_CARRIER_YEAR_SQL = _DELAY_SQL.format(keys=_keys("year"))
DELAY_BY_CARRIER_MONTH_SQL = _DELAY_SQL.format(keys=_keys("month"))
DELAY_BY_CARRIER_WEEKDAY_SQL = _DELAY_SQL.format(keys=_keys("weekday"))
DISRUPTION_BY_CARRIER_SQL = _DISRUPTION_SQL.format(keys=_keys("total"))
DISRUPTION_BY_CARRIER_YEAR_SQL = _DISRUPTION_SQL.format(keys=_keys("year"))
DISRUPTION_BY_CARRIER_MONTH_SQL = _DISRUPTION_SQL.format(keys=_keys("month"))
DISRUPTION_BY_CARRIER_WEEKDAY_SQL = _DISRUPTION_SQL.format(keys=_keys("weekday"))
DISTANCE_BY_CARRIER_SQL = _DISTANCE_SQL.format(keys=_keys("total"))
DISTANCE_BY_CARRIER_YEAR_SQL = _DISTANCE_SQL.format(keys=_keys("year"))
DISTANCE_BY_CARRIER_MONTH_SQL = _DISTANCE_SQL.format(keys=_keys("month"))
DISTANCE_BY_CARRIER_WEEKDAY_SQL = _DISTANCE_SQL.format(keys=_keys("weekday"))

CARRIER_REPORT_CUBE_SQL = """
SELECT op_carrier, year, month, dayofweek,
       count(*) AS n_rows,
       sum(CAST(dep_delay AS DOUBLE)) AS dep_delay_sum, count(dep_delay) AS dep_delay_n,
       sum(CAST(arr_delay AS DOUBLE)) AS arr_delay_sum, count(arr_delay) AS arr_delay_n,
       count(*) FILTER (WHERE cancelled = 1) AS canc_count,
       count(*) FILTER (WHERE diverted = 1) AS div_count,
       sum(CAST(distance AS DOUBLE)) AS distance_sum, count(distance) AS distance_n
FROM flight_history GROUP BY op_carrier, year, month, dayofweek
"""


def route_delay_by_carrier(flights: DataFrame) -> DataFrame:
    """Flights, mean delays and cancellation share per carrier and route (origin, destination).

    One hub is the origin of a large share of legs; map-side partial
    aggregation keeps that from landing on one task.
    """
    return flights.groupBy("op_carrier", "origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        percentage(F.count_if(F.col("cancelled") == 1), F.count(F.lit(1))).alias("canc_perc"),
    )


ROUTE_DELAY_BY_CARRIER_SQL = """
SELECT op_carrier, origin, dest, count(*) AS flights,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
       count(*) FILTER (WHERE cancelled = 1) / count(*) * 100.0 AS canc_perc
FROM flight_history GROUP BY op_carrier, origin, dest
"""


def route_delay_by_carrier_month(flights: DataFrame) -> DataFrame:
    """Flights, mean delays and cancellations per carrier and route for each year and month.

    Every row counts, copies and cancelled flights included; a mean leaves out
    missing delays and is NULL without any.
    """
    total, cancelled = F.count("*"), F.count_if(F.col("cancelled") == 1)
    return flights.groupBy("op_carrier", "origin", "dest", "year", "month").agg(
        total.alias("total_flights"), F.avg("dep_delay").alias("avg_dep_delay"), F.avg("arr_delay").alias("avg_arr_delay"),
        cancelled.alias("canc_count"), percentage(cancelled, total).alias("canc_perc"))


ROUTE_DELAY_BY_CARRIER_MONTH_SQL = """
SELECT op_carrier, origin, dest, year, month, count(*) AS total_flights,
       avg(dep_delay) AS avg_dep_delay, avg(arr_delay) AS avg_arr_delay,
       count(*) FILTER (WHERE cancelled = 1) AS canc_count,
       count(*) FILTER (WHERE cancelled = 1) / count(*) * 100.0 AS canc_perc
FROM flight_history GROUP BY op_carrier, origin, dest, year, month
"""


# Delay-cause columns, minutes by cause for arrivals 15 or more minutes late.
DELAY_CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay",
                "late_aircraft_delay"]


def cancellations_by_code(flights: DataFrame) -> DataFrame:
    """Cancelled flights per carrier and cancellation code (A carrier, B weather, C air system,
    D security; NULL where no code was given)."""
    return (flights.where(F.col("cancelled") == 1)
            .groupBy("op_carrier", "cancellation_code")
            .agg(F.count(F.lit(1)).alias("cancelled_flights")))


def delay_cause_minutes(flights: DataFrame) -> DataFrame:
    """Total delay minutes by cause per carrier, year and month, with the flights that carry a cause."""
    any_cause = F.lit(False)
    for c in DELAY_CAUSES:
        any_cause = any_cause | F.col(c).isNotNull()
    return flights.groupBy("op_carrier", "year", "month").agg(
        F.count_if(any_cause).alias("flights_with_cause"),
        *[F.sum(F.col(c).cast("double")).alias(f"{c}_minutes") for c in DELAY_CAUSES])


CANCELLATIONS_BY_CODE_SQL = """
SELECT op_carrier, cancellation_code, count(*) AS cancelled_flights
FROM flight_history WHERE cancelled = 1 GROUP BY op_carrier, cancellation_code
"""
DELAY_CAUSE_MINUTES_SQL = """
SELECT op_carrier, year, month,
       count(*) FILTER (WHERE carrier_delay IS NOT NULL OR weather_delay IS NOT NULL
                        OR nas_delay IS NOT NULL OR security_delay IS NOT NULL
                        OR late_aircraft_delay IS NOT NULL) AS flights_with_cause,
       sum(CAST(carrier_delay AS DOUBLE)) AS carrier_delay_minutes,
       sum(CAST(weather_delay AS DOUBLE)) AS weather_delay_minutes,
       sum(CAST(nas_delay AS DOUBLE)) AS nas_delay_minutes,
       sum(CAST(security_delay AS DOUBLE)) AS security_delay_minutes,
       sum(CAST(late_aircraft_delay AS DOUBLE)) AS late_aircraft_delay_minutes
FROM flight_history GROUP BY op_carrier, year, month
"""


def delay_hotspots(flights: DataFrame) -> DataFrame:
    """Flights, mean departure delay and share of late arrivals per origin and scheduled hour of departure.

    ``delay_perc`` is the percentage of flights with a positive arrival delay among
    those that have one.  A missing or malformed time forms a group of its own.
    """
    late, known = F.count_if(F.col("arr_delay") > 0), F.count("arr_delay")
    return flights.groupBy("origin", clock_hour(F.col("crs_dep_time")).alias("dep_hour")).agg(
        F.count("*").alias("total_flights"), F.avg("dep_delay").alias("avg_dep_delay"),
        percentage(late, known).alias("delay_perc"))


DELAY_HOTSPOTS_SQL = """
SELECT origin,
       CASE WHEN crs_dep_time = '2400' THEN 0
            WHEN regexp_full_match(crs_dep_time, '([01][0-9]|2[0-3])[0-5][0-9]')
            THEN CAST(crs_dep_time[1:2] AS INTEGER) END AS dep_hour,
       count(*) AS total_flights, avg(dep_delay) AS avg_dep_delay,
       count(*) FILTER (WHERE arr_delay > 0) / nullif(count(arr_delay), 0) * 100.0 AS delay_perc
FROM flight_history GROUP BY 1, 2
"""

# Size of a delay sketch: ranks are off by about 0.2 %, and a day's flights of most carriers are kept whole.
SKETCH_SIZE = 1600
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}


def daily_delay_sketches(flights: DataFrame) -> DataFrame:
    """Per carrier and day, the number of ``arrivals`` and a mergeable ``sketch`` of their delays.

    The sketches of any longer period add up to its percentiles, without the
    flights.  The sketch of a day without arrivals is NULL.
    """
    arrivals = F.count("arr_delay")
    return flights.groupBy("op_carrier", "fl_date", "year", "month").agg(
        arrivals.alias("arrivals"),
        F.when(arrivals > 0, F.kll_sketch_agg_float("arr_delay", SKETCH_SIZE)).alias("sketch"))


def delay_percentiles(sketches: DataFrame, grain: list[str]) -> DataFrame:
    """Approximate percentiles of the arrival delay per carrier and ``grain``, from daily sketches."""
    merged = sketches.groupBy("op_carrier", *grain).agg(
        F.sum("arrivals").alias("arrivals"), F.kll_merge_agg_float("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("op_carrier", *grain, "arrivals", *[
        F.when(F.col("arrivals") > 0, F.kll_sketch_get_quantile_float("sketch", F.lit(p))).alias(f"arr_delay_{name}")
        for name, p in PERCENTILES.items()])


def monthly_view(flights: DataFrame, live_stats: DataFrame) -> DataFrame:
    """Monthly statistics per carrier: of stored flights where these cover the month, else of the live feed.

    A month is covered once any stored flight lies in it, whatever its carrier, so
    no month mixes both sources.  ``source`` tells which one it is.
    """
    batch = flights.groupBy("op_carrier", "year", "month").agg(*_partial_sums())
    values = {"source": F.lit("batch"), "avg_dep_delay": F.try_divide("dep_delay_sum", F.col("dep_delay_n").cast("double")),
              "avg_arr_delay": F.try_divide("arr_delay_sum", F.col("arr_delay_n").cast("double")),
              "total_cancelled": F.col("canc_count"), "total_diverted": F.col("div_count"),
              "total_distance": F.col("distance_sum")}
    stored = batch.select("op_carrier", "year", "month", *[c.alias(n) for n, c in values.items()])
    covered = flights.select("year", "month").distinct()
    live = live_stats.withColumn("source", F.lit("live")).join(covered, ["year", "month"], "left_anti")
    return stored.unionByName(live.select(*stored.columns))
