"""Batch jobs end to end: publishing twice, document ids and the nightly merge."""

from __future__ import annotations

from flightdeck import jobs
from flightdeck.operators import cleaning as C
from flightdeck.operators import reports as R
from flightdeck.operators.raw_files import RawFiles
from flightdeck.sources.serving import INDEX_PREFIX, ServingSink
from flightdeck.sources.tables import read_flights, read_table

from .conftest import rows_of


def snapshot(spark, root):
    return {index: rows_of(spark.read.parquet(f"{root}/{INDEX_PREFIX}{index}"))
            for index, *_ in jobs.PUBLISHED_REPORTS}


def test_publish_twice_leaves_sinks_unchanged(spark, tmp_path):
    import os
    # The odd tables hold NULL carriers, which need their own document id.
    flights = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "flight_history")
    sink = ServingSink("files", str(tmp_path / "serving"))
    first = {r["report"]: r["rows"] for r in jobs.publish(spark, flights, sink).collect()}
    before = snapshot(spark, sink.root)
    jobs.publish(spark, flights, sink)
    assert snapshot(spark, sink.root) == before
    assert list(first) == [INDEX_PREFIX + i for i, *_ in jobs.PUBLISHED_REPORTS]
    assert all(first[INDEX_PREFIX + i] == len(rows) for i, rows in before.items())
    keyed = spark.read.parquet(sink.path("s_delay_total_carrier"))
    ids = {r["_doc_id"] for r in keyed.collect()}
    assert len(ids) == keyed.count() and "__null__" in ids


def test_nightly_publishes_reports_of_the_merged_table(spark, tmp_path, sf001):
    history = read_table(spark, sf001, "flight_history")
    lines = read_table(spark, sf001, "raw_csv_lines")
    table, cube = str(tmp_path / "flights"), str(tmp_path / "daily_cube")
    C.load_history(history, table)
    jobs.update_daily_cube(spark, table, cube)
    sink = ServingSink("files", str(tmp_path / "serving"))
    out = {r["report"]: r["rows"] for r in
           jobs.nightly(spark, lines, table, str(tmp_path / "rejects"), sink, cube).collect()}
    new = C.dedup_flights(C.typed_flights(RawFiles(lines).raw_rows()))
    merged = history.join(new.select("year", "month").distinct(), ["year", "month"], "left_anti") \
        .select(*new.columns).unionByName(new)
    want = rows_of(R.carrier_report(R.daily_cube(merged), "delay", "month"))
    assert rows_of(spark.read.parquet(sink.path("s_delay_year_month_carrier"))) == want
    assert out[INDEX_PREFIX + "s_delay_year_month_carrier"] == len(want)
    assert read_flights(spark, table).count() == merged.count()
    # The incrementally kept aggregate equals one built from the merged table.
    assert rows_of(jobs.read_daily_cube(spark, cube)) == rows_of(R.daily_cube(merged))
    streak = rows_of(spark.read.parquet(sink.path("s_max_consec_delay_year_carrier")))
    from flightdeck.operators import streaks as S
    assert streak == rows_of(S.max_delay_streak(S.delayed_days(S.daily_arrival_delay(merged))))
