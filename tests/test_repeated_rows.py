"""Copies in the flight history, and how rows are spread for removing them and for training."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import classifier as CL
from flightdeck.operators import cleaning as C
from flightdeck.operators import sampling as SM
from flightdeck.sources.tables import read_table

from .conftest import rows_of


@pytest.mark.parametrize("most", [0, 1000])
def test_copies_are_counted(spark, sf001, monkeypatch, most):
    monkeypatch.setattr(C, "MAX_REPEATED", most)
    rows = read_table(spark, sf001, "flight_history").dropDuplicates().limit(40).localCheckpoint()
    zero = rows.limit(1).withColumns({"arr_delay": F.lit(0.0).cast("float"), "taxi_in": F.lit(None).cast("float")})
    minus = zero.withColumn("arr_delay", F.lit(-0.0).cast("float"))
    got = C.counted_flights(rows.unionAll(rows.limit(3)).unionAll(zero).unionAll(minus))
    assert sorted(r.copies for r in got.collect()) == [1] * 37 + [2] * 4
    assert rows_of(C.dedup_flights(rows.unionAll(rows))) == rows_of(rows)


def test_whole_rows_stay_where_they_are(spark, sf001):
    rows = C.dedup_flights(read_table(spark, sf001, "flight_history"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan


def test_training_rows_are_spread_over_tasks(spark, sf01, monkeypatch):
    rows = SM.delay_training_rows(read_table(spark, sf01, "flight_history")).coalesce(1)
    sizes = []
    fit = CL.LinearSVC.fit

    def watched(self, df, *args):
        sizes.extend(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())
        return fit(self, df, *args)

    monkeypatch.setattr(CL.LinearSVC, "fit", watched)
    monkeypatch.setattr(CL, "ROWS_PER_TASK", 1000)
    CL.fit_classifier(rows, "is_delay")
    assert max(sizes) <= 2000 < sum(sizes)
