"""Feature stages shared by both classifiers, built from Spark ML transformers.

Features, in order: month, day of month, day of week (plain numbers), one slot
per known carrier, distance.  Carriers are indexed by falling frequency (ties
by code); an unseen or NULL carrier gets the extra index k, which the one-hot
encoder drops, so it encodes as all zeros.  Every slot is then centred and
divided by its sample standard deviation (0.0 where that is zero).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_FEATURES = ["month", "dayofmonth", "dayofweek"]
CARRIER = "op_carrier"
DISTANCE = "distance"
INDEX_COL = "_carrier_index"
SLOTS_COL = "_carrier_slots"
FEATURES_COL = "_features"
SCALED_COL = "_scaled"
# Inputs that must be present for a row to be scored.
REQUIRED_NUMBERS = NUMERIC_FEATURES + [DISTANCE]


def carrier_indexer() -> StringIndexer:
    return StringIndexer(inputCol=CARRIER, outputCol=INDEX_COL, handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def carrier_encoder() -> OneHotEncoder:
    # The indexer's metadata declares k + 1 values (the last for unseen carriers);
    # dropping the last category leaves k slots and all zeros for unseen ones.
    return OneHotEncoder(inputCols=[INDEX_COL], outputCols=[SLOTS_COL], dropLast=True)


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=NUMERIC_FEATURES + [SLOTS_COL, DISTANCE],
                           outputCol=FEATURES_COL)


def scaler() -> StandardScaler:
    return StandardScaler(inputCol=FEATURES_COL, outputCol=SCALED_COL, withMean=True, withStd=True)


def feature_stages() -> list:
    return [carrier_indexer(), carrier_encoder(), assembler(), scaler()]


def fit_features(rows: DataFrame, scaled: bool = True) -> PipelineModel:
    stages = feature_stages() if scaled else feature_stages()[:3]
    return Pipeline(stages=stages).fit(rows)


def carrier_index(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """One row per carrier: its index (by falling frequency, ties by code) and row count."""
    model = carrier_indexer().fit(rows)
    labels = model.labelsArray[0]
    index = spark.createDataFrame(list(zip(labels, range(len(labels)))),
                                  "op_carrier string, carrier_index int")
    counts = rows.groupBy(CARRIER).agg(F.count(F.lit(1)).alias("n_rows"))
    return index.join(counts, CARRIER, "left").select(
        CARRIER, "carrier_index", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def carrier_one_hot(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """One-hot slots per indexed carrier, plus a NULL row standing for NULL and unseen carriers."""
    model = Pipeline(stages=[carrier_indexer(), carrier_encoder()]).fit(rows)
    labels = model.stages[0].labelsArray[0]
    carriers = spark.createDataFrame([(c,) for c in labels] + [(None,)],
                                     T.StructType([T.StructField(CARRIER, T.StringType())]))
    return model.transform(carriers).select(CARRIER, vector_to_array(SLOTS_COL).alias("one_hot"))


def feature_vectors(rows: DataFrame) -> DataFrame:
    """Input rows with their unscaled feature array."""
    model = fit_features(rows, scaled=False)
    return model.transform(rows).select(*rows.columns,
                                        vector_to_array(FEATURES_COL).alias("features"))


def scaled_features(rows: DataFrame) -> DataFrame:
    """Input rows with unscaled and standardized feature arrays."""
    model = fit_features(rows, scaled=True)
    return model.transform(rows).select(*rows.columns,
                                        vector_to_array(FEATURES_COL).alias("features"),
                                        vector_to_array(SCALED_COL).alias("scaled"))
