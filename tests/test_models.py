"""Sampling, features, training, scoring and evaluation."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from flightdeck.operators import classifier as CL
from flightdeck.operators import features as FT
from flightdeck.operators import sampling as SM
from flightdeck.plans import models
from flightdeck.sources.tables import read_table

from .conftest import data_dir, rows_of


@pytest.fixture(scope="module")
def history(spark, sf01):
    return read_table(spark, sf01, "flight_history")


def test_sample_ignores_partitioning_and_keeps_copies_together(spark, history):
    rows = SM.delay_training_rows(history)
    a = rows_of(SM.hashed_sample(rows, 0.3, 42))
    b = rows_of(SM.hashed_sample(rows.repartition(7).unionByName(rows.limit(0)), 0.3, 42))
    assert a == b
    doubled = rows.unionByName(rows)
    kept = SM.hashed_sample(doubled, 0.3, 42).groupBy(*rows.columns).count()
    assert kept.where("count % 2 = 1").count() == 0
    n, f = rows.count(), 0.3
    assert abs(len(a) - n * f) <= 4 * (n * f * (1 - f)) ** 0.5


def test_split_covers_every_row_once(spark, history):
    sample = SM.hashed_sample(SM.delay_training_rows(history), 0.2, 42)
    split = SM.hashed_split(sample, 1234)
    assert split.count() == sample.count()
    assert set(r["side"] for r in split.select("side").distinct().collect()) == {"train", "test"}
    n = sample.count()
    train = split.where("side = 'train'").count()
    assert abs(train - 0.8 * n) <= 4 * (n * 0.8 * 0.2) ** 0.5


def test_guard_refuses_empty_and_one_class(spark, history):
    rows = SM.cancel_training_rows(history)
    empty = CL.training_guard(rows.limit(0), "cancelled").first()
    assert (empty["trainable"], empty["reason"]) == (False, "empty")
    one = CL.training_guard(rows.where("cancelled = 0"), "cancelled").first()
    assert (one["trainable"], one["reason"]) == (False, "one_class")
    both = CL.training_guard(rows, "cancelled").first()
    assert (both["trainable"], both["reason"]) == (True, None)


def test_features_follow_carrier_frequency_and_scale(spark, history):
    rows = SM.delay_training_rows(history)
    index = {r["op_carrier"]: (r["carrier_index"], r["n_rows"]) for r in FT.carrier_index(spark, rows).collect()}
    ordered = sorted(index, key=lambda c: (-index[c][1], c.encode()))
    assert [index[c][0] for c in ordered] == list(range(len(index)))
    one_hot = {r["op_carrier"]: r["one_hot"] for r in FT.carrier_one_hot(spark, rows).collect()}
    assert one_hot[None] == [0.0] * len(index)
    assert all(v[index[c][0]] == 1.0 and sum(v) == 1.0 for c, v in one_hot.items() if c is not None)
    scaled = FT.scaled_features(rows)
    sample = scaled.first()
    assert len(sample["features"]) == len(index) + 4
    stats = scaled.select(*[F.avg(F.col("scaled")[i]).alias(f"m{i}") for i in range(len(index) + 4)]).first()
    assert all(abs(v) < 1e-9 for v in stats)


def test_scoring_is_null_safe_and_matches_sign(spark, history):
    train = SM.delay_training_rows(history)
    model = CL.fit_classifier(SM.hashed_sample(train, 0.2, 42), "is_delay")
    # Invented rows: an unseen carrier, a NULL carrier and a NULL distance.
    odd = spark.createDataFrame(
        [(1, 2, 3, "ZZ", "A", "B", 1.0, 500.0, 1), (1, 2, 3, None, "A", "B", 1.0, 500.0, 1),
         (1, 2, 3, "QZ", "A", "B", 1.0, None, 1)], train.schema)
    scored = CL.score(model, odd).collect()
    assert scored[0]["prediction"] is not None and scored[1]["prediction"] is not None
    assert scored[0]["raw_margin"] == scored[1]["raw_margin"]
    assert scored[2]["prediction"] is None and scored[2]["distance"] is None
    full = CL.score(model, train)
    assert full.where("(raw_margin > 0) != (prediction = 1)").count() == 0


def test_metrics_equal_spark_evaluator(spark, history):
    preds = CL.stand_in_predictions(SM.delay_training_rows(history)).withColumns(
        {"label_d": F.col("is_delay").cast("double"), "pred_d": F.col("prediction").cast("double")})
    mine = CL.metrics_from_confusion(CL.confusion_counts(preds, "is_delay")).first()
    ev = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol="pred_d")
    assert mine["accuracy"] == pytest.approx(ev.setMetricName("accuracy").evaluate(preds), abs=1e-12)
    assert mine["f1"] == pytest.approx(ev.setMetricName("f1").evaluate(preds), abs=1e-12)


def test_training_reports_counts_and_reloads(spark, sf01, history):
    out = models.train_models(spark, sf01).collect()
    assert [r["label"] for r in out] == ["is_delay", "cancelled"]
    for r in out:
        assert r["trained"] and r["reason"] is None
        assert r["train_rows"] + r["test_rows"] == CL.labelled_split(history, r["label"]).count()
        assert 0.0 <= r["f1"] <= 1.0
    trip = models.model_roundtrip(spark, sf01)
    assert trip.where("prediction_saved <=> prediction_loaded").count() == trip.count() > 0
    assert CL.load_model("/nonexistent/model/path") is None


@pytest.mark.parametrize("label", ["is_delay", "cancelled"])
def test_hold_out_accuracy_reaches_majority_baseline(spark, label):
    # A fifth of the larger history leaves enough hold-out rows to tell chance from skill.
    history = read_table(spark, data_dir("sf0.1"), "flight_history")
    run = CL.train_label(history, label, fraction=0.2)
    counts = [x["count"] for x in run.test_side().groupBy(label).count().collect()]
    assert run.accuracy >= max(counts) / sum(counts) - 0.02


def test_rows_without_a_label_are_counted_but_not_learned_from(spark):
    run = CL.train_label(read_table(spark, data_dir("odd"), "flight_history"), "is_delay", fraction=0.5)
    assert run.trained and run.train_rows + run.test_rows == run.split.count()
    assert run.split.where("is_delay IS NULL").count() > 0


@pytest.mark.parametrize("rows_of_label,settings", [
    (SM.delay_training_rows, SM.DELAY_SAMPLE), (SM.cancel_training_rows, SM.CANCEL_SAMPLE)])
def test_sample_counts_per_month_stay_within_four_sigma(spark, history, rows_of_label, settings):
    rows = rows_of_label(history)
    f = settings["fraction"]
    kept = SM.hashed_sample(rows, **settings).groupBy("month").count()
    totals = rows.groupBy("month").count().withColumnRenamed("count", "n")
    for r in totals.join(kept, "month", "left").collect():
        n, k = r["n"], r["count"] or 0
        assert abs(k - n * f) <= 4 * (n * f * (1 - f)) ** 0.5, (r["month"], n, k)
