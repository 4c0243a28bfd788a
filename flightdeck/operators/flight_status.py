"""One current row per live flight, and what follows from it.

A flight may be reported often: messages are sent again, and corrected.  The
latest message decides, by log time and then by place in the log, so the order in
which messages are read does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.messages import decode_messages, enrich_events

FLIGHT_KEY = ["fl_date_ts", "op_carrier", "op_carrier_fl_num", "origin", "dest"]
STATUS_VALUES = ["dep_delay", "arr_delay", "cancelled", "diverted", "distance", "taxi_out", "taxi_in", "air_time",
                 "is_delay_actual"]
STATS_KEY = ["op_carrier", "year", "month"]


def flight_status(messages: DataFrame) -> DataFrame:
    """The latest values of every flight, its number of ``messages`` and when it was ``last_seen``.

    The latest message replaces all values, also by NULL.  Messages that lack a part
    of the flight's key identify no flight and are left out.  Works on a table and,
    as a stateful aggregate, on a stream.
    """
    events = enrich_events(decode_messages(messages, keep=("timestamp", "partition", "offset")))
    version = F.struct("timestamp", "partition", "offset")
    return (events.dropna(subset=FLIGHT_KEY).groupBy(*FLIGHT_KEY)
            .agg(F.max_by(F.struct(*STATUS_VALUES), version).alias("latest"), F.count("*").alias("messages"),
                 F.max("timestamp").alias("last_seen"))
            .select(*FLIGHT_KEY, "latest.*", "messages", "last_seen"))


def monthly_status_stats(status: DataFrame) -> DataFrame:
    """Statistics per carrier and month in which every flight counts once, with its current values."""
    return (status.groupBy("op_carrier", F.year("fl_date_ts").alias("year"), F.month("fl_date_ts").alias("month"))
            .agg(F.count("*").alias("flights"), F.avg("dep_delay").alias("avg_dep_delay"),
                 F.avg("arr_delay").alias("avg_arr_delay"), F.sum("cancelled").alias("total_cancelled"),
                 F.sum("diverted").alias("total_diverted"), F.sum(F.col("distance").cast("double")).alias("total_distance")))


def compare_with_files(flights: DataFrame, status: DataFrame) -> DataFrame:
    """Every flight that the delivered files or the live feed know, with what differs.

    ``flights`` are cleaned rows of delivered files, of which a flight may have
    several; ``status`` has one row per live flight.  Only live flights of months
    that the files cover take part.  ``in_file`` and ``in_live`` tell which side
    knows the flight.  ``status_differs`` is true where each of its file rows has
    another cancelled or diverted flag (a NULL flag differs from nothing), and
    ``delay_differs`` where each has another arrival delay (NULL counts as 0, as
    senders write missing delays).
    """
    filed = flights.withColumnRenamed("fl_date", "fl_date_ts")
    months = filed.select("year", "month").distinct()
    live = (status.withColumns({"year": F.year("fl_date_ts"), "month": F.month("fl_date_ts")})
            .join(months, ["year", "month"], "left_semi"))
    checked = ["cancelled", "diverted", "arr_delay"]
    left = filed.dropna(subset=FLIGHT_KEY).select(*FLIGHT_KEY, F.struct(*checked).alias("file"))
    right = live.select(*FLIGHT_KEY, F.struct(*checked).alias("live"))
    other = lambda flag: F.coalesce(F.col(f"file.{flag}") != F.col(f"live.{flag}"), F.lit(False))
    delay = lambda side: F.coalesce(F.col(f"{side}.arr_delay"), F.lit(0.0).cast("float"))
    # The join leaves the rows of a flight together, so the aggregate needs no further shuffle.
    return left.join(right, FLIGHT_KEY, "full_outer").groupBy(*FLIGHT_KEY).agg(
        F.bool_or(F.col("file").isNotNull()).alias("in_file"), F.bool_or(F.col("live").isNotNull()).alias("in_live"),
        F.bool_and(other("cancelled") | other("diverted")).alias("status_differs"),
        F.bool_and(delay("file") != delay("live")).alias("delay_differs"),
    ).withColumns({c: F.col(c) & F.col("in_file") & F.col("in_live") for c in ("status_differs", "delay_differs")})


def reconciliation(compared: DataFrame) -> DataFrame:
    """Counts of :func:`compare_with_files` per carrier and month."""
    file, live = F.col("in_file"), F.col("in_live")
    return compared.groupBy("op_carrier", F.year("fl_date_ts").alias("year"), F.month("fl_date_ts").alias("month")).agg(
        F.count_if(file).alias("file_flights"), F.count_if(live).alias("live_flights"),
        F.count_if(file & live).alias("matched"), F.count_if(~live).alias("missed"),
        F.count_if(~file).alias("unconfirmed"), F.count_if("status_differs").alias("status_differs"),
        F.count_if("delay_differs").alias("delay_differs"))


def reconciliation_findings(compared: DataFrame) -> DataFrame:
    """The flights of :func:`compare_with_files` on which the two sides disagree, with a ``finding``."""
    finding = (F.when(~F.col("in_live"), "missed").when(~F.col("in_file"), "unconfirmed")
               .when(F.col("status_differs") | F.col("delay_differs"), "differs"))
    return compared.withColumn("finding", finding).where("finding IS NOT NULL")
