"""Whether live flights still look like the flights that the delay model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.session import materialize

NUMBERS = ["month", "dayofmonth", "dayofweek", "distance"]
TEXTS = ["op_carrier"]


def _values(rows: DataFrame, training: int, live: int) -> DataFrame:
    """One row per model input of each row, with its value as ``number`` or ``text``."""
    value = lambda c: F.struct(F.lit(c).alias("feature"),
                               (F.col(c) if c in NUMBERS else F.lit(None)).cast("double").alias("number"),
                               (F.col(c) if c in TEXTS else F.lit(None)).cast("string").alias("text"))
    return rows.select(F.inline(F.array(*[value(c) for c in NUMBERS + TEXTS]))).select(
        "*", F.lit(training).alias("training"), F.lit(live).alias("live"))


def input_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """One row per input of the delay model: how its values differ between the two tables.

    ``training_rows`` and ``live_rows`` count rows with a value, ``live_missing`` live
    rows without one, and ``live_unseen`` live rows whose value no training row has.
    ``drift`` runs from 0 (same distribution) to 1 (nothing in common): for numbers
    the Kolmogorov-Smirnov distance, for texts the total variation distance.  It is
    NULL when either side has no values.
    """
    spark = training.sparkSession
    # A row that counts for neither side keeps every input in the result when both tables are empty.
    nothing = _values(spark.range(1).select(*[F.lit(None).alias(c) for c in NUMBERS + TEXTS]), 0, 0)
    both = _values(training, 1, 0).union(_values(live, 0, 1)).union(nothing)
    # One row per distinct value: days, months, carriers and whole miles, whatever the number of flights.
    counts = materialize(both.groupBy("feature", "number", "text").agg(
        F.sum("training").alias("training"), F.sum("live").alias("live")), spark, "input-values")
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    part = lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).alias
    totals = counts.groupBy("feature").agg(
        part("training", known)("training_rows"), part("live", known)("live_rows"), part("live", ~known)("live_missing"),
        part("live", known & (F.col("training") == 0))("live_unseen"))
    gap = F.abs(F.try_divide(F.col("training").cast("double"), F.col("training_rows"))
                - F.try_divide(F.col("live").cast("double"), F.col("live_rows")))
    upto = Window.partitionBy("feature").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    numbers = counts.where("number IS NOT NULL").select("feature", *[F.sum(c).over(upto).alias(c) for c in ("training", "live")])
    sizes = F.broadcast(totals)  # one row per input of the model
    drift = (numbers.join(sizes, "feature").groupBy("feature").agg(F.max(gap).alias("drift"))
             .union(counts.where("text IS NOT NULL").join(sizes, "feature").groupBy("feature").agg(F.sum(gap) / 2)))
    return totals.join(drift, "feature", "left").select(
        "feature", "training_rows", "live_rows", "live_missing", "live_unseen", "drift")
