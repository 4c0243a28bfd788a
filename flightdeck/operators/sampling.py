"""Training rows, reproducible Bernoulli samples and train/test splits.

A row's fate depends only on a seed and the row's own values (a hash), never on
partitioning or order, so reruns on any cluster keep the same rows and exact
copies always travel together.  Both steps are row-wise filters: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.hashing import uniform_draw
from flightdeck.schema import CANCEL_TRAINING_COLUMNS, DELAY_TRAINING_COLUMNS

DELAY_SAMPLE = {"fraction": 0.01, "seed": 42}
CANCEL_SAMPLE = {"fraction": 0.2, "seed": 123}
DELAY_SPLIT_SEED = 1234
CANCEL_SPLIT_SEED = 5678
TRAIN_FRACTION = 0.8


def delay_training_rows(flights: DataFrame) -> DataFrame:
    """Rows usable by the delay classifier (origin and destination required, not features)."""
    required = ["arr_delay", "distance", "op_carrier", "origin", "dest"]
    return flights.select(*DELAY_TRAINING_COLUMNS).where(
        " AND ".join(f"{c} IS NOT NULL" for c in required))


def cancel_training_rows(flights: DataFrame) -> DataFrame:
    """Rows usable by the cancellation classifier; arrival delay may be NULL."""
    required = ["cancelled", "distance", "op_carrier", "origin", "dest"]
    return flights.select(*CANCEL_TRAINING_COLUMNS).where(
        " AND ".join(f"{c} IS NOT NULL" for c in required))


def hashed_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by the seed and the row's values."""
    return df.where(uniform_draw(seed, *df.columns) < F.lit(float(fraction)))


def hashed_split(df: DataFrame, seed: int, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``side``: 'train' with probability ``train_fraction``, else 'test'."""
    draw = uniform_draw(seed, *df.columns)
    return df.withColumn("side", F.when(draw < F.lit(float(train_fraction)), "train")
                         .otherwise("test"))


DELAY_TRAINING_ROWS_SQL = """
SELECT month, dayofmonth, dayofweek, op_carrier, origin, dest, arr_delay, distance, is_delay
FROM flight_history
WHERE arr_delay IS NOT NULL AND distance IS NOT NULL AND op_carrier IS NOT NULL
  AND origin IS NOT NULL AND dest IS NOT NULL
"""
CANCEL_TRAINING_ROWS_SQL = """
SELECT month, dayofmonth, dayofweek, op_carrier, origin, dest, distance, cancelled
FROM flight_history
WHERE cancelled IS NOT NULL AND distance IS NOT NULL AND op_carrier IS NOT NULL
  AND origin IS NOT NULL AND dest IS NOT NULL
"""
