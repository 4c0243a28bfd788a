"""Retrain the delay model on a refreshed history, and serve it only if it beats the current one."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators import classifier as CL
from flightdeck.operators import sampling as SM
from flightdeck.session import materialize, new_run_folder

LABEL = "is_delay"
RESULT_SCHEMA = "model string, train_rows long, test_rows long, accuracy double, f1 double, served boolean"


def better_model(current_f1: float | None, retrained_f1: float | None) -> str:
    """'retrained' if its F1 is higher or the only one, else 'current'."""
    wins = retrained_f1 is not None and (current_f1 is None or retrained_f1 > current_f1)
    return "retrained" if wins else "current"


def retrain_delay_model(history: DataFrame, refreshed: DataFrame, serving_path: str) -> DataFrame:
    """Train on both histories, judge both models on the newest month and serve the better one.

    Both learn from all usable flights before the newest month of ``refreshed``, and
    are judged on its labelled flights of that month.  The current model is saved
    to ``serving_path``, where live scoring loads it, and replaced there only if the
    retrained one wins.  Returns one row per model.  A model whose training rows
    are empty or of one class is not trained and has no metrics.
    """
    spark = refreshed.sparkSession
    month = F.col("year") * 12 + F.col("month")
    newest = refreshed.agg(F.coalesce(F.max(month), F.lit(0))).first()[0]
    judged = materialize(SM.delay_training_rows(refreshed.where(month == newest)).where(F.col(LABEL).isNotNull()),
                         spark, "newest-month")
    test_rows = judged.count()

    def trained(name: str, flights: DataFrame, path: str) -> tuple[PipelineModel | None, tuple]:
        rows = materialize(SM.delay_training_rows(flights.where(month < newest)), spark, f"{name}-training-rows")
        guard = CL.training_guard(rows, LABEL).first()
        model = CL.fit_classifier(rows, LABEL, path) if guard["trainable"] else None
        accuracy = f1 = None
        if model is not None and test_rows:
            metrics = CL.metrics_from_confusion(CL.confusion_counts(CL.score(model, judged), LABEL)).first()
            accuracy, f1 = metrics["accuracy"], metrics["f1"]
        return model, (name, guard["rows"], test_rows, accuracy, f1)

    _, current = trained("current", history, serving_path)
    model, retrained = trained("retrained", refreshed, new_run_folder(spark, "retrained-model"))
    served = better_model(current[-1], retrained[-1])
    if served == "retrained":
        CL.save_model(model, serving_path)
    return spark.createDataFrame([(*row, row[0] == served) for row in (current, retrained)], RESULT_SCHEMA)
