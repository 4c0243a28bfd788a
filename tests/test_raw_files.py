"""Cleaning of delivered files compared with a plain-Python CSV reading of the same lines."""

from __future__ import annotations

import os

import pytest

from flightdeck.operators import cleaning as C
from flightdeck.operators.raw_files import RawFiles
from flightdeck.schema import USED_RAW_FIELDS
from flightdeck.sources.tables import read_table

from . import brute
from .conftest import rows_of

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def parsed(spark):
    out = {}
    for scale in SCALES:
        folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        lines = read_table(spark, folder, "raw_csv_lines")
        raw = RawFiles(lines)
        expected = brute.parse_files([tuple(r) for r in lines.collect()])
        out[scale] = (raw, expected)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_file_checks(parsed, scale):
    raw, (checks, _, _) = parsed[scale]
    got = sorted(tuple(r) for r in raw.file_checks().collect())
    want = sorted(checks)
    assert [(f, a, list(m), d, b) for f, a, m, d, b in got] == want


@pytest.mark.parametrize("scale", SCALES)
def test_line_rejects(parsed, scale):
    raw, (_, rejects, _) = parsed[scale]
    assert rows_of(raw.line_rejects()) == sorted(rejects, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_raw_rows(parsed, scale):
    raw, (_, _, raw_rows) = parsed[scale]
    want = sorted(((f, n, *[r[c] for c in USED_RAW_FIELDS]) for f, n, r in raw_rows), key=repr)
    assert rows_of(raw.raw_rows()) == want


@pytest.mark.parametrize("scale", SCALES)
def test_typed_dedup_rows(parsed, scale):
    raw, (_, _, raw_rows) = parsed[scale]
    want = {brute.typed(r) for _, _, r in raw_rows} - {None}
    got = C.dedup_flights(C.typed_flights(raw.raw_rows())).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("scale", SCALES)
def test_row_counts_follow_the_stages(parsed, scale):
    raw, (checks, rejects, raw_rows) = parsed[scale]
    row = C.cleaning_row_counts(raw).first().asDict()
    assert row["files"] == len(checks)
    assert row["files_accepted"] == sum(1 for c in checks if c[1])
    assert row["rows_parsed"] == len(raw_rows)
    assert row["rows_dated"] == sum(1 for _, _, r in raw_rows if brute.strict_date(r["FlightDate"]))
    assert row["rows_written"] <= row["rows_dated"] <= row["rows_parsed"] <= row["lines_read"]


def test_prepare_writes_partitioned_table_and_rejects(spark, tmp_path, parsed):
    raw, (_, _, raw_rows) = parsed["sf0.01"]
    table, rejects = str(tmp_path / "flights"), str(tmp_path / "rejects")
    counts = C.prepare_flights(spark, raw.lines, table, rejects)
    assert any(name.startswith("year=") for name in os.listdir(table))
    from flightdeck.sources.tables import read_flights
    written = read_flights(spark, table)
    assert written.count() == counts["rows_written"]
    stages = C.cleaning_row_counts(raw).first()
    assert all(stages[k] == counts[k] for k in ("lines_read", "rows_parsed", "rows_dated", "rows_written"))
    assert spark.read.parquet(rejects + "/files").count() == 1
    assert spark.read.parquet(rejects + "/lines").where("line IS NULL").count() == 0
    # A rerun replaces the table rather than adding to it.
    C.prepare_flights(spark, raw.lines, table, rejects)
    assert read_flights(spark, table).count() == counts["rows_written"]


def test_refresh_replaces_only_touched_months(spark, tmp_path, sf01):
    from pyspark.sql import functions as F
    from flightdeck.sources.tables import read_flights
    history = read_table(spark, sf01, "flight_history")
    lines = read_table(spark, sf01, "raw_csv_lines")
    table = str(tmp_path / "flights")
    C.load_history(history, table)
    C.refresh_months(spark, lines, table, str(tmp_path / "rejects"))
    merged = read_flights(spark, table)
    new = C.dedup_flights(C.typed_flights(RawFiles(lines).raw_rows()))
    months = new.select("year", "month").distinct()
    kept = history.join(months, ["year", "month"], "left_anti")
    from flightdeck.schema import FLIGHT_NAMES
    assert rows_of(merged) == rows_of(kept.select(*FLIGHT_NAMES).unionByName(new))
    before = rows_of(merged)
    C.refresh_months(spark, lines, table, str(tmp_path / "rejects"))
    assert rows_of(read_flights(spark, table)) == before
    assert months.count() > 0 and kept.where(F.col("year") == 2022).count() > 0


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_reconciliation_adds_up(parsed, scale):
    from flightdeck.operators.raw_files import delivery_reconciliation
    raw, (checks, rejects, raw_rows) = parsed[scale]
    got = {r["file_name"]: r for r in delivery_reconciliation(raw).collect()}
    assert set(got) == {c[0] for c in checks}
    for f, accepted, _, data_lines, _ in checks:
        r = got[f]
        assert r["lines_read"] == (data_lines if accepted else 0)
        dropped = sum(1 for x in rejects if x[0] == f and (x[3] or x[4]))
        assert r["lines_dropped"] == dropped
        assert r["rows_kept"] == r["lines_read"] - dropped
        assert r["lines_bad_number"] == sum(1 for x in rejects if x[0] == f and x[5])


def test_a_file_delivered_later_in_the_session_is_read(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "raw_csv_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    folder = str(tmp_path / "lines")
    lines.where(lines.file_name != names[0]).write.parquet(folder)
    before = RawFiles(spark.read.parquet(folder)).file_checks().count()
    lines.where(lines.file_name == names[0]).write.mode("append").parquet(folder)
    checks = RawFiles(spark.read.parquet(folder)).file_checks().collect()
    assert len(checks) == before + 1
    whole = {tuple(map(str, r)) for r in RawFiles(lines).file_checks().collect()}
    assert {tuple(map(str, r)) for r in checks} == whole
