"""Parameterized batch jobs: the public entry points a scheduler calls.

* ``prepare``  delivered files -> partitioned flight table (+ rejects)
* ``refresh``  merge newly delivered files into a stored table, whole months at a time
* ``cube``     the stored per-day aggregate of a table, partitioned by month
* ``publish``  the thirteen reports -> serving indexes
* ``train``    delay and cancellation classifiers -> saved models and metrics
* ``nightly``  refresh, then publish from the merged table (incrementally with a stored aggregate)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import classifier as CL
from flightdeck.operators import cleaning as C
from flightdeck.operators import reports as R
from flightdeck.operators import streaks as S
from flightdeck.session import ensure_checkpoint_dir, materialize
from flightdeck.sources.serving import ServingSink
from flightdeck.sources.tables import read_flights

# The published reports in order: (index, kind, grain, document id column).
PUBLISHED_REPORTS = [
    ("s_delay_total_carrier", "delay", "total", "op_carrier"),
    ("s_delay_year_carrier", "delay", "year", None),
    ("s_delay_year_month_carrier", "delay", "month", None),
    ("s_delay_dayofweek_carrier", "delay", "weekday", None),
    ("s_canc_div_total_carrier", "disruption", "total", "op_carrier"),
    ("s_canc_div_year_carrier", "disruption", "year", None),
    ("s_canc_div_year_month_carrier", "disruption", "month", None),
    ("s_canc_div_dayofweek_carrier", "disruption", "weekday", None),
    ("s_dist_total_carrier", "distance", "total", "op_carrier"),
    ("s_dist_year_carrier", "distance", "year", None),
    ("s_dist_year_month_carrier", "distance", "month", None),
    ("s_dist_dayofweek_carrier", "distance", "weekday", None),
    ("s_max_consec_delay_year_carrier", "streak", None, None),
]


def update_daily_cube(spark: SparkSession, table_path: str, cube_path: str,
                      months: list[tuple[int, int]] | None = None) -> None:
    """Store the per-day aggregate of a partitioned flight table, partitioned by year and month.

    With ``months`` only those (year, month) partitions of the table are read
    (partition pruning) and only those partitions of the aggregate are
    replaced, so a nightly refresh costs the months it touched, not the whole
    history.  Without ``months`` the aggregate is rebuilt from the whole table.
    """
    flights = read_flights(spark, table_path)
    if months is not None:
        if not months:
            return
        touched = F.lit(False)
        for year, month in months:
            touched = touched | ((F.col("year") == year) & (F.col("month") == month))
        flights = flights.where(touched)
    (R.daily_cube(flights).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if months is None else "dynamic")
     .partitionBy("year", "month").parquet(cube_path))


def read_daily_cube(spark: SparkSession, cube_path: str) -> DataFrame:
    """The stored per-day aggregate, columns in the order ``daily_cube`` gives them."""
    cube = spark.read.parquet(cube_path)
    return cube.select("op_carrier", "fl_date", "year", "month", "dayofweek",
                       *[c for c in cube.columns if c not in
                         ("op_carrier", "fl_date", "year", "month", "dayofweek")])


def build_reports(spark: SparkSession, flights: DataFrame | None = None,
                  daily: DataFrame | None = None) -> list[tuple[str, DataFrame, str | None]]:
    """All thirteen reports from one scan of ``flights``, or from a stored per-day aggregate.

    The per-day aggregate is written once to the shared folder; every report
    then rolls up from it (at most one row per carrier and day).
    """
    ensure_checkpoint_dir(spark)
    if daily is None:
        daily = materialize(R.daily_cube(flights), spark, "daily-cube")
    out = []
    for index, kind, grain, id_col in PUBLISHED_REPORTS:
        if kind == "streak":
            report = S.max_delay_streak(S.delayed_days(S.daily_arrival_delay(daily)))
        else:
            report = R.carrier_report(daily, kind, grain)
        out.append((index, report, id_col))
    return out


def publish(spark: SparkSession, flights: DataFrame | None, sink: ServingSink,
            parallel_writes: int = 4, daily: DataFrame | None = None) -> DataFrame:
    """Write each report to its index, replacing its content; return (report, rows) per sink.

    The reports are small roll-ups of one written aggregate, so their writes run
    as concurrent Spark jobs; a failed write fails the whole publish.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import Observation

    def write(item):
        index, report, id_col = item
        seen = Observation(index)
        sink.write(report.observe(seen, F.count(F.lit(1)).alias("rows")), index, id_col)
        return "flight_batch_analysis_" + index, int(seen.get["rows"])

    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        counts = list(pool.map(write, build_reports(spark, flights, daily)))
    return spark.createDataFrame(counts, "report string, rows long")


def prepare(spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str) -> dict:
    """Clean delivered files into a new partitioned table; returns stage counts."""
    ensure_checkpoint_dir(spark)
    return C.prepare_flights(spark, lines, table_path, rejects_path)


def refresh(spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str) -> dict:
    """Replace the months touched by the delivered files in a stored partitioned table."""
    ensure_checkpoint_dir(spark)
    return C.refresh_months(spark, lines, table_path, rejects_path)


def nightly(spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str,
            sink: ServingSink, cube_path: str | None = None) -> DataFrame:
    """Refresh the stored table from the delivered files, then republish all reports from it.

    With ``cube_path`` (a stored per-day aggregate of the table, see
    ``update_daily_cube``) only the refreshed months are re-aggregated and the
    reports roll up from the stored aggregate; otherwise the whole table is
    scanned again.
    """
    counts = refresh(spark, lines, table_path, rejects_path)
    if cube_path is None:
        return publish(spark, read_flights(spark, table_path), sink)
    update_daily_cube(spark, table_path, cube_path, counts["months"])
    return publish(spark, None, sink, daily=read_daily_cube(spark, cube_path))


def train_labels(flights: DataFrame, model_path) -> list:
    """Train both classifiers as concurrent Spark jobs; ``model_path(label)`` names each model."""
    from concurrent.futures import ThreadPoolExecutor

    labels = ("is_delay", "cancelled")
    with ThreadPoolExecutor(max_workers=len(labels)) as pool:
        return list(pool.map(lambda label: CL.train_label(flights, label, model_path(label)), labels))


def train(spark: SparkSession, flights: DataFrame, model_root: str) -> DataFrame:
    """Train, evaluate and save both classifiers under ``model_root``; one row per label."""
    ensure_checkpoint_dir(spark)
    runs = train_labels(flights, lambda label: f"{model_root}/{label}")
    rows = [(r.label, r.trained, r.reason, r.train_rows, r.test_rows, r.accuracy, r.f1) for r in runs]
    return spark.createDataFrame(rows, "label string, trained boolean, reason string, "
                                       "train_rows long, test_rows long, accuracy double, f1 double")
