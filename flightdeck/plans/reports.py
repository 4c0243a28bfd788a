"""Report jobs over the flight history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import connections as CN
from flightdeck.operators import history_audit as HA
from flightdeck.operators import reports as R
from flightdeck.operators import streaks as S
from flightdeck.operators.cleaning import dedup_flights
from flightdeck.session import materialize, new_run_folder
from flightdeck.sources.tables import read_table


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_history")


def _report(spark: SparkSession, folder: str, kind: str, grain: str) -> DataFrame:
    return R.carrier_report_from_flights(_history(spark, folder), kind, grain)


def delay_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure and arrival delay per carrier."""
    return _report(spark, folder, "delay", "total")


def delay_by_carrier_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure and arrival delay per carrier and year."""
    return _report(spark, folder, "delay", "year")


def delay_by_carrier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure and arrival delay per carrier, year and month."""
    return _report(spark, folder, "delay", "month")


def delay_by_carrier_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure and arrival delay per carrier and day of week (Sunday = 1)."""
    return _report(spark, folder, "delay", "weekday")


def disruption_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation and diversion counts and percentages per carrier."""
    return _report(spark, folder, "disruption", "total")


def disruption_by_carrier_year(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation and diversion counts and percentages per carrier and year."""
    return _report(spark, folder, "disruption", "year")


def disruption_by_carrier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation and diversion counts and percentages per carrier, year and month."""
    return _report(spark, folder, "disruption", "month")


def disruption_by_carrier_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation and diversion counts and percentages per carrier and weekday."""
    return _report(spark, folder, "disruption", "weekday")


def distance_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Total scheduled miles per carrier, cancelled flights included."""
    return _report(spark, folder, "distance", "total")


def distance_by_carrier_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total scheduled miles per carrier and year."""
    return _report(spark, folder, "distance", "year")


def distance_by_carrier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Total scheduled miles per carrier, year and month."""
    return _report(spark, folder, "distance", "month")


def distance_by_carrier_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Total scheduled miles per carrier and day of week."""
    return _report(spark, folder, "distance", "weekday")


def carrier_report_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Shared sums and counts per carrier, year, month and weekday."""
    return R.carrier_report_cube(_history(spark, folder))


def daily_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per carrier and flight date."""
    return S.daily_arrival_delay(_history(spark, folder))


def delayed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier days whose mean arrival delay is positive."""
    return S.delayed_days(daily_arrival_delay(spark, folder))


def delay_streak_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each delayed carrier day with its run start and position in the run."""
    return S.delay_streak_days(delayed_days(spark, folder))


def max_delay_streak(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive delayed days per carrier and year."""
    return S.max_delay_streak(delayed_days(spark, folder))


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the thirteen reports to file-backed serving indexes; rows written per index."""
    from flightdeck import jobs
    from flightdeck.session import ensure_checkpoint_dir, new_run_folder
    from flightdeck.sources.serving import ServingSink

    ensure_checkpoint_dir(spark)
    sink = ServingSink("files", new_run_folder(spark, "serving"))
    return jobs.publish(spark, _history(spark, folder), sink)


def nightly_refresh_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered files into a stored copy of the history, then republish the reports.

    The stored copy keeps a per-day aggregate beside it; the merge re-aggregates
    only the months it replaced.
    """
    from flightdeck import jobs
    from flightdeck.operators.cleaning import load_history
    from flightdeck.session import ensure_checkpoint_dir, new_run_folder
    from flightdeck.sources.serving import ServingSink

    ensure_checkpoint_dir(spark)
    out = new_run_folder(spark, "nightly")
    table, cube = out + "/flights", out + "/daily_cube"
    load_history(_history(spark, folder), table)
    jobs.update_daily_cube(spark, table, cube)
    return jobs.nightly(spark, read_table(spark, folder, "raw_csv_lines"), table,
                        out + "/rejects", ServingSink("files", out + "/serving"), cube_path=cube)


def route_delay_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, mean delays and cancellation share per carrier and route."""
    return R.route_delay_by_carrier(_history(spark, folder))


def route_delay_by_carrier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, mean delays and cancellations per carrier, route, year and month."""
    return R.route_delay_by_carrier_month(_history(spark, folder))


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Planned and broken connections per carrier and airport."""
    return CN.missed_connections(dedup_flights(_history(spark, folder)))


def cancellations_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per carrier and cancellation code."""
    return R.cancellations_by_code(_history(spark, folder))


def delay_cause_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Delay minutes by cause per carrier, year and month."""
    return R.delay_cause_minutes(_history(spark, folder))


def delay_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Delays per departure airport and scheduled hour."""
    return R.delay_hotspots(_history(spark, folder))


def delay_percentiles_by_carrier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 95th percentile of the arrival delay per carrier, year and month, from stored daily sketches."""
    daily = materialize(R.daily_delay_sketches(_history(spark, folder)), spark, "delay-sketches")
    return R.delay_percentiles(daily, ["year", "month"])


def history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that break each consistency rule; the rows themselves are listed in a side output."""
    rows = materialize(HA.audited(_history(spark, folder)), spark, "audited-flights")
    HA.broken_rows(rows).write.parquet(new_run_folder(spark, "audit") + "/broken")
    return HA.audit_report(rows)
