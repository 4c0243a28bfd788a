"""Parquet tables: a folder of ``<name>.parquet`` tables and the curated flight history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.schema import FLIGHT_NAMES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(folder, name))


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated flight table, partitioned or not, in stored column order.

    A table partitioned by ``year`` and ``month`` gets those columns back from
    the folder names; reselecting restores the 40-column order and types.
    """
    df = spark.read.parquet(path)
    return df.select(*[F.col(c) for c in FLIGHT_NAMES])


def write_flights_partitioned(df: DataFrame, path: str, mode: str = "overwrite",
                              dynamic: bool = False, in_date_ranges: bool = False) -> None:
    """Write flights as Parquet partitioned by year and month.

    ``rebalance`` lets adaptive execution cut the write into evenly sized tasks:
    a heavy month is split across several tasks and light ones are merged, so
    neither one task per month nor thousands of tiny files result.  With
    ``dynamic`` only the months present in ``df`` are replaced.  Rows that already
    lie ``in_date_ranges`` of even size are written where they are.
    """
    placed = df if in_date_ranges else df.hint("rebalance", "year", "month")
    writer = (placed.sortWithinPartitions("year", "month", "fl_date", "op_carrier")
              .write.mode(mode)
              .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
              .partitionBy("year", "month"))
    writer.parquet(path)
