"""Linear support vector classifiers for delay and cancellation.

One trainer, guard, scorer and evaluator serve either label.  All stages are
fitted on the training side only.  Scoring is NULL-safe: rows missing a
numeric feature keep their place and get a NULL prediction, and an unseen or
NULL carrier is scored with all carrier slots zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.operators import features as FT
from flightdeck.operators import sampling as SM
from flightdeck.session import materialize, new_run_folder, path_exists

# Hyperparameters of both classifiers.
MAX_ITER = 10
REG_PARAM = 0.1
# The solver keeps each task's rows as dense vectors, so a task gets about this many.
ROWS_PER_TASK = 250_000
PREDICTION_COL = "_prediction"
RAW_COL = "_raw"


def linear_svc(label: str) -> LinearSVC:
    return LinearSVC(featuresCol=FT.SCALED_COL, labelCol=label, predictionCol=PREDICTION_COL,
                     rawPredictionCol=RAW_COL, maxIter=MAX_ITER, regParam=REG_PARAM,
                     fitIntercept=True)


def fit_classifier(train: DataFrame, label: str, path: str | None = None) -> PipelineModel:
    """Fit the feature stages and the classifier on the training rows that have a label, and save them.

    The pipeline is saved to ``path`` (or a fresh folder below the shared
    folder).  A freshly fitted classifier keeps its training summary, which
    refers to the session; the returned copy has none, so scoring never has to
    ship the session to executors.
    """
    labelled = train.where(F.col(label).isNotNull())
    features = FT.fit_features(labelled)
    tasks = labelled.count() // ROWS_PER_TASK + 1
    spread = labelled if tasks == 1 else labelled.select(*FT.REQUIRED_NUMBERS, FT.CARRIER, label).repartition(
        max(tasks, train.sparkSession.sparkContext.defaultParallelism))
    fitted = PipelineModel([*features.stages, linear_svc(label).fit(features.transform(spread))])
    path = path or new_run_folder(train.sparkSession, f"model-{label}")
    save_model(fitted, path)
    return fitted.copy()


def training_guard(rows: DataFrame, label: str) -> DataFrame:
    """One row: rows, distinct non-NULL labels, whether training may go ahead, and why not."""
    agg = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(label).alias("classes"))
    return agg.select(
        F.lit(label).alias("label"), "rows", "classes",
        ((F.col("rows") > 0) & (F.col("classes") >= 2)).alias("trainable"),
        F.when(F.col("rows") == 0, "empty").when(F.col("classes") < 2, "one_class").alias("reason"),
    )


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c.cast("double"))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``raw_margin`` (the signed margin) and ``prediction`` (1 when the margin is positive).

    Rows with a NULL or NaN month, day, weekday or distance get NULL for both;
    placeholders stand in for the missing inputs while the model runs.
    """
    cols = df.columns
    hidden = {c: f"_in_{c}" for c in FT.REQUIRED_NUMBERS}
    ok = ~F.coalesce(F.greatest(*[_missing(F.col(c)) for c in FT.REQUIRED_NUMBERS]), F.lit(True))
    staged = (df.withColumn("_scorable", ok)
              .withColumnsRenamed(hidden)
              .withColumns({c: F.when(F.col("_scorable"), F.col(h)).otherwise(F.lit(0).cast(
                  df.schema[c].dataType)) for c, h in hidden.items()}))
    scored = model.transform(staged)
    margin = F.when(F.col("_scorable"), vector_to_array(RAW_COL)[1])
    return scored.select(
        *[F.col(hidden.get(c, c)).alias(c) for c in cols],
        margin.alias("raw_margin"),
        F.when(F.col("_scorable"), F.col(PREDICTION_COL).cast("int")).alias("prediction"),
    )


def confusion_counts(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs; rows with a NULL label are left out."""
    return (predictions.where(F.col(label).isNotNull())
            .groupBy(F.col(label).cast("int").alias("label"),
                     F.col(prediction).cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("n")))


def metrics_from_confusion(confusion: DataFrame) -> DataFrame:
    """Rows, accuracy and class-frequency-weighted F1 from confusion counts, as one row.

    F1 of class c is 2PR/(P+R) with any 0/0 taken as 0; only label classes are
    weighted in, so a class that only predictions use adds nothing.
    """
    by_label = confusion.groupBy("label").agg(
        F.sum("n").alias("label_n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"))
    by_pred = confusion.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("pred_n"))
    per_class = by_label.join(by_pred, "label", "left").select(
        "label", "label_n", "tp", F.coalesce("pred_n", F.lit(0)).alias("pred_n"))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred_n")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("label_n")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return per_class.agg(
        F.sum("label_n").cast("long").alias("rows"),
        F.try_divide(F.sum("tp").cast("double"), F.sum("label_n")).alias("accuracy"),
        F.try_divide(F.sum(F.col("label_n") * f1), F.sum("label_n")).alias("f1"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save the whole fitted pipeline, replacing what was at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str | None) -> PipelineModel | None:
    """Load a saved pipeline; a missing or unreadable model gives None, not an error."""
    if not path:
        return None
    try:
        from pyspark.sql import SparkSession
        spark = SparkSession.getActiveSession()
        if spark is not None and not path_exists(spark, path.rstrip("/") + "/metadata"):
            return None
        return PipelineModel.load(path)
    except Exception:
        return None


@dataclass
class TrainingRun:
    """Outcome of training one label."""
    label: str
    trained: bool
    reason: str | None
    train_rows: int
    test_rows: int
    model: PipelineModel | None
    split: DataFrame
    accuracy: float | None = None
    f1: float | None = None

    def test_side(self) -> DataFrame:
        return self.split.where(F.col("side") == "test").drop("side")


LABEL_SETTINGS = {
    "is_delay": {"rows": SM.delay_training_rows, **SM.DELAY_SAMPLE, "split_seed": SM.DELAY_SPLIT_SEED},
    "cancelled": {"rows": SM.cancel_training_rows, **SM.CANCEL_SAMPLE,
                  "split_seed": SM.CANCEL_SPLIT_SEED},
}


def labelled_split(flights: DataFrame, label: str, fraction: float | None = None) -> DataFrame:
    """Training rows of a label, sampled and split with that label's seeds."""
    s = LABEL_SETTINGS[label]
    rows = s["rows"](flights)
    sample = SM.hashed_sample(rows, s["fraction"] if fraction is None else fraction, s["seed"])
    return SM.hashed_split(sample, s["split_seed"])


def train_label(flights: DataFrame, label: str, model_path: str | None = None,
                fraction: float | None = None) -> TrainingRun:
    """Sample, split, guard, fit, evaluate and save one classifier.

    The split sample is written to the shared folder: fitting reads it several
    times and must not rescan the history each time, and the written table
    survives lost executors.
    """
    split = materialize(labelled_split(flights, label, fraction), flights.sparkSession,
                        f"split-{label}")
    sides = split.agg(F.count_if(F.col("side") == "train").alias("train"),
                      F.count_if(F.col("side") == "test").alias("test")).first()
    train = split.where(F.col("side") == "train").drop("side")
    guard = training_guard(train, label).first()
    run = TrainingRun(label, bool(guard["trainable"]), guard["reason"], int(sides["train"]),
                      int(sides["test"]), None, split)
    if not run.trained:
        return run
    run.model = fit_classifier(train, label, model_path)
    scored = score(run.model, run.test_side().where(F.col(label).isNotNull()))
    metrics = metrics_from_confusion(confusion_counts(scored, label)).first()
    run.accuracy, run.f1 = metrics["accuracy"], metrics["f1"]
    return run


def stand_in_predictions(rows: DataFrame) -> DataFrame:
    """A fixed rule used to check the evaluation: predict 1 in December, January and February."""
    return rows.where(F.col("is_delay").isNotNull()).withColumn(
        "prediction", F.when(F.col("month").isin(12, 1, 2), 1).otherwise(0))


CONFUSION_COUNTS_SQL = """
SELECT is_delay AS label, CASE WHEN month IN (12, 1, 2) THEN 1 ELSE 0 END AS prediction,
       count(*) AS n
FROM flight_history
WHERE arr_delay IS NOT NULL AND distance IS NOT NULL AND op_carrier IS NOT NULL
  AND origin IS NOT NULL AND dest IS NOT NULL AND is_delay IS NOT NULL
GROUP BY 1, 2
"""
CLASSIFIER_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
l AS (SELECT label, sum(n) AS label_n, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
      FROM c GROUP BY label),
p AS (SELECT prediction AS label, sum(n) AS pred_n FROM c GROUP BY prediction),
k AS (SELECT l.label, l.label_n, l.tp, coalesce(p.pred_n, 0) AS pred_n FROM l LEFT JOIN p USING (label)),
f AS (SELECT *, CASE WHEN pred_n = 0 THEN 0.0 ELSE tp / pred_n END AS prec,
                CASE WHEN label_n = 0 THEN 0.0 ELSE tp / label_n END AS rec FROM k)
SELECT CAST(sum(label_n) AS BIGINT) AS rows, sum(tp) / sum(label_n) AS accuracy,
       sum(label_n * CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END)
         / sum(label_n) AS f1
FROM f
"""


def prediction_outcomes(scored: DataFrame) -> DataFrame:
    """How predictions of late arrivals turned out, per year and month of the event.

    ``scored`` holds ``predicted_is_delay`` and ``is_delay_actual``.  ``events`` counts
    all rows; the other columns only ``judged`` ones, which have both.  ``baseline``
    is the accuracy of always guessing the month's more frequent outcome.
    """
    predicted, late = F.col("predicted_is_delay"), F.col("is_delay_actual")
    counts = scored.groupBy("year", "month").agg(
        F.count("*").alias("events"), F.count_if(predicted.isNotNull() & late.isNotNull()).alias("judged"),
        F.count_if(predicted.isNotNull() & (late == 1)).alias("late"),
        F.count_if((predicted == 1) & (late == 1)).alias("true_alarms"),
        F.count_if((predicted == 1) & (late == 0)).alias("false_alarms"))
    share = lambda part: F.try_divide(part.cast("double"), F.col("judged").cast("double"))
    punctual = F.col("judged") - F.col("late")
    return counts.withColumns({"accuracy": share(F.col("true_alarms") + punctual - F.col("false_alarms")),
                               "baseline": share(F.greatest("late", punctual))})
