"""Physical plans: no Python UDFs, pruned scans, pushed filters and a broadcast header join."""

from __future__ import annotations

import pytest

from flightdeck.operators.cleaning import distinct_by_date
from flightdeck.plans import cleaning, live, models, reports
from flightdeck.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    reports.delay_by_carrier_month, reports.max_delay_streak, reports.carrier_report_cube,
    cleaning.raw_line_rejects, cleaning.scan_raw_rows, cleaning.dedup_flights,
    live.decode_messages, live.message_rejects, models.delay_training_sample,
], ids=lambda q: q.__name__)
def test_no_python_in_plans(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_report_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(reports.delay_by_carrier_month(spark, sf001))
    assert "ReadSchema: struct<op_carrier:string,dep_delay:float" in text
    assert "origin_city_name" not in text and "wheels_off" not in text


def test_removing_copies_and_laying_out_files_share_one_shuffle(spark, sf001):
    flights = read_table(spark, sf001, "flight_history")
    table = distinct_by_date(flights)
    text = plan_text(table)
    assert text.count("Exchange ") == 1 and "rangepartitioning(fl_date" in text
    assert table.count() == flights.distinct().count() < flights.count()


def test_training_rows_push_filters_to_the_scan(spark, sf001):
    text = plan_text(models.delay_training_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(arr_delay)" in text


def test_header_summary_is_broadcast_and_lines_split_once(spark, sf001):
    df = cleaning.raw_line_rejects(spark, sf001)
    text = plan_text(df)
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    # One split for the data lines (inside a generator); the header lines were
    # split when their summary was written.
    assert text.count("Generate inline(array(struct(fields") == 1
    assert text.count("regexp_extract_all") == 1


def test_checked_join_broadcasts_only_within_its_bound(spark):
    from flightdeck.operators.joins import join_checked

    big = spark.range(0, 2000).selectExpr("id % 50 AS k", "id")
    small = spark.range(0, 50).selectExpr("id AS k", "id * 2 AS v")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = join_checked(big, small, "k", "inner", max_rows=100)
        beyond = join_checked(big, small, "k", "inner", max_rows=10)
        assert "BroadcastHashJoin" in plan_text(within)
        assert "BroadcastHashJoin" not in plan_text(beyond)
        assert sorted(within.collect()) == sorted(beyond.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
