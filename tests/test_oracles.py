"""Queries compared with independent SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from flightdeck.operators import classifier, cleaning, connections, reports, sampling, streaks
from flightdeck.plans import cleaning as clean_plans
from flightdeck.plans import models
from flightdeck.plans import reports as report_plans

from .conftest import duck_rows, rows_of

CASES = [
    (report_plans.delay_by_carrier, reports.DELAY_BY_CARRIER_SQL),
    (report_plans.delay_by_carrier_year, reports.DELAY_BY_CARRIER_YEAR_SQL),
    (report_plans.delay_by_carrier_month, reports.DELAY_BY_CARRIER_MONTH_SQL),
    (report_plans.delay_by_carrier_weekday, reports.DELAY_BY_CARRIER_WEEKDAY_SQL),
    (report_plans.disruption_by_carrier, reports.DISRUPTION_BY_CARRIER_SQL),
    (report_plans.disruption_by_carrier_year, reports.DISRUPTION_BY_CARRIER_YEAR_SQL),
    (report_plans.disruption_by_carrier_month, reports.DISRUPTION_BY_CARRIER_MONTH_SQL),
    (report_plans.disruption_by_carrier_weekday, reports.DISRUPTION_BY_CARRIER_WEEKDAY_SQL),
    (report_plans.distance_by_carrier, reports.DISTANCE_BY_CARRIER_SQL),
    (report_plans.distance_by_carrier_year, reports.DISTANCE_BY_CARRIER_YEAR_SQL),
    (report_plans.distance_by_carrier_month, reports.DISTANCE_BY_CARRIER_MONTH_SQL),
    (report_plans.distance_by_carrier_weekday, reports.DISTANCE_BY_CARRIER_WEEKDAY_SQL),
    (report_plans.carrier_report_cube, reports.CARRIER_REPORT_CUBE_SQL),
    (report_plans.daily_arrival_delay, streaks.DAILY_ARRIVAL_DELAY_SQL),
    (report_plans.delayed_days, streaks.DELAYED_DAYS_SQL),
    (report_plans.delay_streak_days, streaks.DELAY_STREAK_DAYS_SQL),
    (report_plans.max_delay_streak, streaks.MAX_DELAY_STREAK_SQL),
    (models.delay_training_rows, sampling.DELAY_TRAINING_ROWS_SQL),
    (models.cancel_training_rows, sampling.CANCEL_TRAINING_ROWS_SQL),
    (clean_plans.dedup_flights, cleaning.DEDUP_FLIGHTS_SQL),
    (models.confusion_counts, classifier.CONFUSION_COUNTS_SQL),
    (models.classifier_metrics, classifier.CLASSIFIER_METRICS_SQL),
    (report_plans.route_delay_by_carrier, reports.ROUTE_DELAY_BY_CARRIER_SQL),
    (report_plans.route_delay_by_carrier_month, reports.ROUTE_DELAY_BY_CARRIER_MONTH_SQL),
    (report_plans.missed_connections, connections.MISSED_CONNECTIONS_SQL),
    (report_plans.cancellations_by_code, reports.CANCELLATIONS_BY_CODE_SQL),
    (report_plans.delay_cause_minutes, reports.DELAY_CAUSE_MINUTES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, query, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = rows_of(query(spark, folder))
    want = duck_rows(folder, sql)
    assert len(got) == len(want)
    assert got == want
