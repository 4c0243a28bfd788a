"""What a refresh would change, against plain Python sets and against the refresh itself."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import refresh_impact as RI
from flightdeck.plans import cleaning
from flightdeck.schema import FLIGHT_NAMES
from flightdeck.sources.tables import read_table

from .conftest import rows_of


def impact(history, delivered):
    return rows_of(RI.impact_report(RI.compare_flights(history, delivered)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_impact_equals_plain_python(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sides = [defaultdict(set), defaultdict(set)]
    new = cleaning.prepare_flights(spark, folder).select(*FLIGHT_NAMES)
    old = read_table(spark, folder, "flight_history").select(*FLIGHT_NAMES)
    for side, df in zip(sides, (old, new)):
        for r in df.collect():
            side[r.op_carrier, r.year, r.month, r.fl_date, r.op_carrier_fl_num, r.origin, r.dest].add(tuple(r))
    stored, delivered = sides
    months = {k[1:3] for k in delivered}
    stored = {k: v for k, v in stored.items() if k[1:3] in months}
    want = defaultdict(lambda: [0] * 5)
    for k in stored.keys() | delivered.keys():
        was, now = k in stored, k in delivered
        for i, yes in enumerate([was, now, was and not now, now and not was, was and now and stored[k] != delivered[k]]):
            want[k[:3]][i] += yes
    got = rows_of(cleaning.refresh_impact(spark, folder))
    assert got == sorted(((*k, *v) for k, v in want.items()), key=repr)


def test_nothing_changes_after_the_refresh(spark, sf001):
    refreshed = cleaning.refresh_flight_months(spark, sf001)
    delivered = cleaning.prepare_flights(spark, sf001)
    got = impact(refreshed, delivered)
    assert got and all(r[3] == r[4] and r[5:] == (0, 0, 0) for r in got)


def test_made_up_flights(spark, sf001):
    month = read_table(spark, sf001, "flight_history").where("year = 2024 AND month = 5")
    one = month.where("op_carrier IS NOT NULL AND arr_delay IS NOT NULL").orderBy(*FLIGHT_NAMES).limit(1)
    other_carrier = one.withColumn("op_carrier", F.lit(None).cast("string"))
    late = one.withColumn("arr_delay", F.col("arr_delay") + 1)
    carrier = one.first().op_carrier
    assert impact(one.unionAll(one), one) == [(carrier, 2024, 5, 1, 1, 0, 0, 0)]  # copies don't matter
    assert impact(one.unionAll(late), one) == [(carrier, 2024, 5, 1, 1, 0, 0, 1)]
    assert impact(one, other_carrier) == sorted([(carrier, 2024, 5, 1, 0, 1, 0, 0), (None, 2024, 5, 0, 1, 0, 1, 0)], key=repr)
    assert impact(one, one.limit(0)) == []
    assert [r.what for r in RI.endangered_flights(RI.compare_flights(one, late)).collect()] == ["changed"]
