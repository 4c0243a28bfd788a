"""Audit, hotspots, percentiles and the serving view, against SQL and plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightdeck.functions.values import clock_hour
from flightdeck.operators import classifier as CL
from flightdeck.operators import history_audit as HA
from flightdeck.operators import messages as M
from flightdeck.operators import reports as R
from flightdeck.plans import live, reports
from flightdeck.sources.tables import read_table

from .conftest import duck_rows, rows_of

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def folder_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@SCALES
def test_reports_equal_sql(spark, scale):
    folder = folder_of(scale)
    assert rows_of(reports.history_audit(spark, folder)) == duck_rows(folder, HA.HISTORY_AUDIT_SQL)
    assert rows_of(reports.delay_hotspots(spark, folder)) == duck_rows(folder, R.DELAY_HOTSPOTS_SQL)


def test_audit_of_made_up_rows(spark, sf01):
    good = read_table(spark, sf01, "flight_history").where(
        "op_carrier RLIKE '^[A-Z0-9]{2}$' AND arr_delay > 0 AND cancelled = 0 AND diverted = 0 AND cancellation_code IS NULL "
        "AND is_delay = 1").limit(1)
    changes = {"calendar": {"dayofweek": F.col("dayofweek") % 7 + 1}, "delay_flag": {"is_delay": F.lit(None).cast("int")},
               "no_arrival": {"diverted": F.lit(1)}, "cancel_code": {"cancellation_code": F.lit("a")},
               "carrier_code": {"op_carrier": F.lit("AA ")}}
    rows = good
    for change in changes.values():
        broken = good.withColumns(change)
        rows = rows.unionAll(broken).unionAll(broken)
    audited = HA.audited(rows)
    want = {**{rule: (11, 2) for rule in changes}, "copy": (11, 5)}
    assert {r.rule: (r.rows_checked, r.rows_broken) for r in HA.audit_report(audited).collect()} == want
    listed = HA.broken_rows(audited).groupBy("rule").agg(F.sum("rows").alias("rows")).collect()
    assert {r.rule: r.rows for r in listed} == {rule: n for rule, (_, n) in want.items()}
    assert {r.rows_broken for r in HA.audit_report(HA.audited(rows.limit(0))).collect()} == {0}


def test_clock_hours(spark):
    times = {"0000": 0, "0059": 0, "0130": 1, "2359": 23, "2400": 0, "2401": None, "2360": None, "930": None, " 930": None,
             "12:30": None, "1230\n": None, "": None, None: None, "１２３０": None}
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert {r.t: r.h for r in df.select("t", clock_hour(F.col("t")).alias("h")).collect()} == times


@SCALES
def test_percentiles_are_within_the_allowed_rank(spark, scale):
    folder = folder_of(scale)
    groups = defaultdict(list)
    for r in read_table(spark, folder, "flight_history").select("op_carrier", "year", "month", "arr_delay").collect():
        groups[tuple(r)[:3]] += [r.arr_delay] if r.arr_delay is not None else []
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.delay_percentiles_by_carrier_month(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        assert got[key][0] == len(values)
        for value, p in zip(got[key][1:], (0.5, 0.9, 0.95)):
            if not values:
                assert value is None
                continue
            assert value in values
            assert sum(v < value for v in values) <= (p + 0.01) * len(values)
            assert sum(v <= value for v in values) >= (p - 0.01) * len(values)


@SCALES
def test_view_takes_each_month_from_one_source(spark, scale):
    folder = folder_of(scale)
    got = live.serving_monthly_view(spark, folder)
    history = read_table(spark, folder, "flight_history")
    covered = {tuple(r) for r in history.select("year", "month").distinct().collect()}
    stats = M.monthly_stats(M.enrich_events(M.decode_messages(read_table(spark, folder, "flight_messages"))))
    want = [r for r in rows_of(stats) if r[1:3] not in covered]
    assert rows_of(got.where("source = 'live'").drop("source")) == want
    batch = """
        SELECT op_carrier, year, month, avg(dep_delay), avg(arr_delay), count(*) FILTER (WHERE cancelled = 1),
               count(*) FILTER (WHERE diverted = 1), sum(CAST(distance AS DOUBLE))
        FROM flight_history GROUP BY ALL"""
    assert rows_of(got.where("source = 'batch'").drop("source")) == duck_rows(folder, batch)


def test_live_events_of_covered_months_change_nothing(spark):
    flights = spark.createDataFrame([("AA", 2024, 12, 5.0, None, 1, 0, None)], "op_carrier string, year int, month int, "
                                    "dep_delay float, arr_delay float, cancelled int, diverted int, distance float")
    stats = [("DL", 2024, 12, 9.0, 9.0, 9, 9, 9.0), ("DL", 2025, 1, 1.0, 2.0, 3, 4, 5.0), (None, None, None, None, None, None, None, None)]
    live_stats = spark.createDataFrame(stats, "op_carrier string, year int, month int, avg_dep_delay double, "
                                       "avg_arr_delay double, total_cancelled long, total_diverted long, total_distance double")
    got = {tuple(r) for r in R.monthly_view(flights, live_stats).collect()}
    assert got == {("AA", 2024, 12, "batch", 5.0, None, 1, 0, None), ("DL", 2025, 1, "live", 1.0, 2.0, 3, 4, 5.0),
                   (None, None, None, "live", None, None, None, None, None)}


def test_outcomes_of_made_up_predictions(spark):
    rows = [(2024, 12, p, a) for p, a in [(1, 1), (1, 0), (0, 1), (0, 0), (0, 0), (None, 1), (1, None)]] + [(None, None, None, 0)]
    scored = spark.createDataFrame(rows, "year int, month int, predicted_is_delay int, is_delay_actual int")
    got = {tuple(r) for r in CL.prediction_outcomes(scored).collect()}
    assert got == {(2024, 12, 7, 5, 2, 1, 1, 0.6, 0.6), (None, None, 1, 0, 0, 0, 0, None, None)}


def test_outcomes_count_every_scored_event(spark, sf01):
    outcomes = live.live_prediction_outcomes(spark, sf01).collect()
    assert sum(r.events for r in outcomes) == M.decode_messages(read_table(spark, sf01, "flight_messages")).count()
    assert all(r.true_alarms <= r.late <= r.judged <= r.events for r in outcomes) and sum(r.judged for r in outcomes) > 0
