"""Feature slots against plain Python, the order of reports, previews and line counts."""

from __future__ import annotations

import os
import statistics
from collections import Counter

import pytest

from flightdeck.operators import features as FE
from flightdeck.plans import cleaning, models, reports
from flightdeck.sources.tables import read_table


def test_slots_hold_the_documented_values(spark):
    rows = [(1, 31, 7, "BB", 100.0), (2, 1, 1, "AA", 250.0), (3, 5, 2, "BB", 40.0), (12, 9, 4, None, 900.0), (5, 5, 5, "CC", 7.0),
            (5, 6, 5, "AA", 7.0), (5, 6, 5, "BB", 7.0)]
    df = spark.createDataFrame(rows, "month int, dayofmonth int, dayofweek int, op_carrier string, distance float")
    counts = Counter(r[3] for r in rows if r[3])
    carriers = sorted(counts, key=lambda c: (-counts[c], c))
    want = {r: [*map(float, r[:3]), *(float(r[3] == c) for c in carriers), r[4]] for r in rows}
    columns = list(zip(*want.values()))
    means, deviations = [statistics.mean(c) for c in columns], [statistics.stdev(c) for c in columns]
    got = FE.scaled_features(df).collect()
    assert len(got) == len(rows)
    for r in got:
        slots = want[tuple(r)[:5]]
        assert list(r.features) == slots
        assert list(r.scaled) == pytest.approx([(x - m) / d for x, m, d in zip(slots, means, deviations)])


def test_a_constant_slot_scales_to_zero(spark):
    df = spark.createDataFrame([(1, d, 3, "AA", 5.0) for d in (1, 2)],
                               "month int, dayofmonth int, dayofweek int, op_carrier string, distance float")
    assert sorted(r.scaled[0] for r in FE.scaled_features(df).collect()) == [0.0, 0.0]


@pytest.mark.parametrize("query,grain", [
    (reports.disruption_by_carrier_month, ["year", "month"]), (reports.disruption_by_carrier, []),
    (reports.distance_by_carrier_weekday, ["dayofweek"]), (reports.distance_by_carrier_year, ["year"])])
def test_reports_come_in_order(spark, sf01, query, grain):
    keys = [tuple((r[c] is not None, r[c]) for c in [*grain, "op_carrier"]) for r in query(spark, sf01).collect()]
    assert len(keys) > 5 and keys == sorted(keys)


@pytest.mark.parametrize("preview,scored,label", [
    (models.prediction_preview, models.batch_predict, "is_delay"),
    (models.cancel_prediction_preview, models.cancel_batch_predict, "cancelled")])
def test_previews_show_scored_rows(spark, sf001, preview, scored, label):
    columns = ["prediction", label, "raw_margin"]
    shown = preview(spark, sf001)
    everything = Counter((r[0], r[1], round(r[2], 6)) for r in scored(spark, sf001).select(*columns).collect())
    got = Counter((r[0], r[1], round(r[2], 6)) for r in shown.collect())
    assert shown.columns == columns and sum(got.values()) == min(20, sum(everything.values())) and got <= everything


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lines_read_are_the_data_lines_of_accepted_files(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    accepted = {r.file_name for r in cleaning.raw_file_checks(spark, folder).where("accepted").collect()}
    lines = read_table(spark, folder, "raw_csv_lines").collect()
    want = sum(r.file_name in accepted and r.line_no > 1 and (r.line or "").strip("\r") != "" for r in lines)
    counts = cleaning.cleaning_row_counts(spark, folder).first()
    assert (counts.lines_read, counts.files, counts.files_accepted) == (want, len({r.file_name for r in lines}), len(accepted))
