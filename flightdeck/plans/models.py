"""Model jobs: training rows, samples, features, training, scoring and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import classifier as CL
from flightdeck.operators import features as FT
from flightdeck.operators import retraining as RT
from flightdeck.operators import sampling as SM
from flightdeck.plans.cleaning import refresh_flight_months
from flightdeck.session import ensure_checkpoint_dir, new_run_folder
from flightdeck.sources.tables import read_table

TRAIN_RESULT_SCHEMA = ("label string, trained boolean, reason string, train_rows long, "
                       "test_rows long, accuracy double, f1 double")


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_history")


def delay_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows and columns for the delay classifier."""
    return SM.delay_training_rows(_history(spark, folder))


def cancel_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Usable rows and columns for the cancellation classifier."""
    return SM.cancel_training_rows(_history(spark, folder))


def delay_training_sample(spark: SparkSession, folder: str) -> DataFrame:
    """1% hashed sample (seed 42) of the delay training rows."""
    return SM.hashed_sample(delay_training_rows(spark, folder), **SM.DELAY_SAMPLE)


def cancel_training_sample(spark: SparkSession, folder: str) -> DataFrame:
    """20% hashed sample (seed 123) of the cancellation training rows."""
    return SM.hashed_sample(cancel_training_rows(spark, folder), **SM.CANCEL_SAMPLE)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 hashed split (seed 1234) of the delay training sample."""
    return SM.hashed_split(delay_training_sample(spark, folder), SM.DELAY_SPLIT_SEED)


def carrier_index(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers numbered by falling frequency over the delay training rows."""
    return FT.carrier_index(spark, delay_training_rows(spark, folder))


def carrier_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot carrier slots, with unseen carriers as all zeros."""
    return FT.carrier_one_hot(spark, delay_training_rows(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled feature arrays of the delay training rows."""
    return FT.feature_vectors(delay_training_rows(spark, folder))


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized feature arrays of the delay training rows."""
    return FT.scaled_features(delay_training_rows(spark, folder))


def training_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each label has rows of two classes to train on."""
    flights = _history(spark, folder)
    return (CL.training_guard(SM.delay_training_rows(flights), "is_delay")
            .unionByName(CL.training_guard(SM.cancel_training_rows(flights), "cancelled")))


def _run(spark: SparkSession, folder: str, label: str, save: bool = True) -> CL.TrainingRun:
    ensure_checkpoint_dir(spark)
    path = new_run_folder(spark, "models") + "/" + label if save else None
    return CL.train_label(_history(spark, folder), label, path)


def _result(spark: SparkSession, runs: list[CL.TrainingRun]) -> DataFrame:
    rows = [(r.label, r.trained, r.reason, r.train_rows, r.test_rows, r.accuracy, r.f1) for r in runs]
    return spark.createDataFrame(rows, TRAIN_RESULT_SCHEMA)


def train_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, evaluate and save the delay classifier; one row of counts and hold-out metrics."""
    return _result(spark, [_run(spark, folder, "is_delay")]).select(
        "label", "train_rows", "test_rows", "accuracy", "f1")


def train_cancel_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, evaluate and save the cancellation classifier."""
    return _result(spark, [_run(spark, folder, "cancelled")]).select(
        "label", "train_rows", "test_rows", "accuracy", "f1")


def train_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save both classifiers; one row per label."""
    from flightdeck.jobs import train
    ensure_checkpoint_dir(spark)
    return train(spark, _history(spark, folder), new_run_folder(spark, "models"))


def _predict(spark: SparkSession, folder: str, label: str) -> DataFrame:
    run = _run(spark, folder, label, save=False)
    test = run.test_side()
    if run.model is None:
        return test.withColumns({"raw_margin": F.lit(None).cast("double"),
                                 "prediction": F.lit(None).cast("int")}).limit(0)
    return CL.score(run.model, test)


def batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows scored by the delay classifier."""
    return _predict(spark, folder, "is_delay")


def cancel_batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows scored by the cancellation classifier."""
    return _predict(spark, folder, "cancelled")


def prediction_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """A handful of scored delay hold-out rows."""
    return batch_predict(spark, folder).select("prediction", "is_delay", "raw_margin").limit(n)


def cancel_prediction_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """A handful of scored cancellation hold-out rows."""
    return cancel_batch_predict(spark, folder).select("prediction", "cancelled", "raw_margin").limit(n)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the delay model, load it back and score the hold-out rows with both copies."""
    ensure_checkpoint_dir(spark)
    path = new_run_folder(spark, "roundtrip") + "/is_delay"
    run = CL.train_label(_history(spark, folder), "is_delay", path)
    loaded = CL.load_model(path)
    test = run.test_side()
    saved = CL.score(run.model, test).drop("raw_margin").withColumnRenamed("prediction",
                                                                          "prediction_saved")
    both = CL.score(loaded, saved).drop("raw_margin").withColumnRenamed("prediction",
                                                                       "prediction_loaded")
    return both


def classifier_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and weighted F1 of the fixed stand-in predictions."""
    rows = CL.stand_in_predictions(delay_training_rows(spark, folder))
    return CL.metrics_from_confusion(CL.confusion_counts(rows, "is_delay"))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the fixed stand-in predictions."""
    return CL.confusion_counts(CL.stand_in_predictions(delay_training_rows(spark, folder)), "is_delay")


def retrain_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered files, retrain the delay model, and serve it if it beats the current one on the newest month."""
    refreshed = refresh_flight_months(spark, folder)
    return RT.retrain_delay_model(_history(spark, folder), refreshed, new_run_folder(spark, "served-models") + "/is_delay")
