"""Message and live-stream jobs over ``flight_messages`` and ``raw_csv_lines``.

Stream jobs read the stored message table in place as a file-backed log, drain it
with ``availableNow`` triggers and return what the sinks hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import classifier as CL
from flightdeck.operators import flight_status as FS
from flightdeck.operators import input_drift as ID
from flightdeck.operators import messages as M
from flightdeck.operators import reports as R
from flightdeck.operators import sampling as SM
from flightdeck.operators.raw_files import RawFiles
from flightdeck.plans.cleaning import prepare_flights
from flightdeck.schema import EVENT_FIELDS
from flightdeck.session import ensure_checkpoint_dir, materialize, new_run_folder
from flightdeck.sources import message_log as ML
from flightdeck.sources.serving import ServingSink
from flightdeck.sources.tables import read_table, table_path
from flightdeck.streaming import jobs as J
from flightdeck.streaming.sinks import ChangeFolderSink, read_appended, read_upserted


def stored_log(folder: str) -> ML.MessageLog:
    """The stored ``flight_messages`` as a log that streams can read in place."""
    return ML.MessageLog.files(table_path(folder, "flight_messages"))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_messages")


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 typed fields of every decodable message."""
    return M.decode_messages(_messages(spark, folder))


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be decoded, with the reason."""
    return M.message_rejects(_messages(spark, folder))


def _start(spark: SparkSession, name: str) -> str:
    ensure_checkpoint_dir(spark)
    return new_run_folder(spark, name)


def echo_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message passed through the stream unchanged."""
    out = _start(spark, "echo")
    log = stored_log(folder)
    J.await_all([J.start_echo(spark, log, out + "/echo", out + "/checkpoints/echo",
                              J.Trigger(available_now=True))])
    return spark.read.parquet(out + "/echo")


def stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded live messages with date, calendar parts and actual delay flag."""
    out = _start(spark, "enrich")
    log = stored_log(folder)
    J.await_all([J.start_enriched(spark, log, out + "/enriched", out + "/checkpoints/enriched",
                                  J.Trigger(available_now=True))])
    return spark.read.parquet(out + "/enriched")


def _stats(spark: SparkSession, folder: str, zero_fill: bool) -> DataFrame:
    out = _start(spark, "monthly-stats")
    log = stored_log(folder)
    J.await_all([J.start_monthly_stats(spark, log, out + "/stats", out + "/checkpoints/stats",
                                       zero_fill=zero_fill, trigger=J.Trigger(available_now=True))])
    return read_upserted(spark, out + "/stats")


def stream_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running statistics per carrier and month over the live stream."""
    return _stats(spark, folder, zero_fill=False)


def stream_monthly_stats_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Running statistics with missing measures counted as zero."""
    return _stats(spark, folder, zero_fill=True)


def _scored(spark: SparkSession, folder: str, model_path: str | None, allow_no_model: bool,
            with_stats: bool) -> DataFrame:
    out = _start(spark, "live")
    log = stored_log(folder)
    drain = J.Trigger(available_now=True)
    queries = [J.start_events(spark, log, out + "/events", out + "/rejects",
                              out + "/checkpoints/events", model_path,
                              allow_no_model=allow_no_model, trigger=drain)]
    if with_stats:
        queries.append(J.start_monthly_stats(spark, log, out + "/stats", out + "/checkpoints/stats",
                                             trigger=drain))
    J.await_all(queries)
    return read_appended(spark, out + "/events")


def _train_delay_model(spark: SparkSession, folder: str) -> str:
    path = _start(spark, "models") + "/is_delay"
    CL.train_label(read_table(spark, folder, "flight_history"), "is_delay", path)
    return path


def stream_score_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched live events with a NULL prediction, run without a model."""
    missing = _start(spark, "no-model") + "/absent"
    return _scored(spark, folder, missing, allow_no_model=True, with_stats=False)


def stream_scored_events(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched live events scored by the delay model trained on the history."""
    return _scored(spark, folder, _train_delay_model(spark, folder), allow_no_model=False,
                   with_stats=False)


def stream_flights(spark: SparkSession, folder: str) -> DataFrame:
    """The full live job: scored events and rejects, plus running statistics as a second query."""
    return _scored(spark, folder, _train_delay_model(spark, folder), allow_no_model=False,
                   with_stats=True)


def _encode(spark: SparkSession, folder: str, zero_fill: bool) -> DataFrame:
    ensure_checkpoint_dir(spark)
    raw = RawFiles(read_table(spark, folder, "raw_csv_lines"))
    # Parsed once for both outputs, with only the fields that messages carry or are checked by.
    fields = sorted({raw_name for *_, raw_name in EVENT_FIELDS} | set(M.ENCODED_NUMBER_FIELDS))
    rows = materialize(raw.raw_rows().select("file_name", "line_no", *fields), spark, "rows-to-encode")
    messages, rejects = M.encode_messages(rows, zero_fill=zero_fill)
    out = new_run_folder(spark, "encode")
    rejects.write.mode("overwrite").parquet(out + "/rejects")
    topic = ML.MessageLog.files(out + "/topic")
    ML.publish(M.with_source_headers(messages), topic)
    published = spark.read.parquet(topic.path)
    return published.select(ML.header_value("file_name").alias("file_name"),
                            ML.header_value("line_no").cast("long").alias("line_no"),
                            "key", "value")


def encode_flight_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows as keyed JSON messages, missing values kept missing."""
    return _encode(spark, folder, zero_fill=False)


def encode_flight_messages_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows as keyed JSON messages with missing numbers written as zero."""
    return _encode(spark, folder, zero_fill=True)


def late_messages_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and flight month: messages and those appended after the month ended."""
    return M.late_messages_by_month(_messages(spark, folder))


def _drain_status(spark: SparkSession, folder: str, with_stats: bool) -> str:
    out = _start(spark, "flight-status")
    J.await_all([J.start_flight_status(spark, stored_log(folder), out + "/status", out + "/checkpoints/status",
                                       stats_path=out + "/stats" if with_stats else None,
                                       trigger=J.Trigger(available_now=True))])
    return out


def live_flight_status(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per live flight, so that re-sent and corrected messages count once."""
    return ChangeFolderSink(_drain_status(spark, folder, with_stats=False) + "/status", FS.FLIGHT_KEY).read(spark)


def corrected_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running statistics per carrier and month in which corrections replace what they correct."""
    return read_upserted(spark, _drain_status(spark, folder, with_stats=True) + "/stats")


def reconcile_live_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Flights of the delivered files against those the live feed reported, per carrier and month.

    The flights on which both disagree are listed in a side output.
    """
    compared = materialize(FS.compare_with_files(prepare_flights(spark, folder), live_flight_status(spark, folder)),
                           spark, "compared-flights")
    FS.reconciliation_findings(compared).write.parquet(new_run_folder(spark, "reconciliation") + "/findings")
    return FS.reconciliation(compared)


def serving_monthly_view(spark: SparkSession, folder: str) -> DataFrame:
    """Batch and live monthly statistics per carrier in one view, published to its own serving index."""
    view = R.monthly_view(read_table(spark, folder, "flight_history"), stream_monthly_stats(spark, folder))
    sink = ServingSink("files", new_run_folder(spark, "serving"))
    sink.write(view, "monthly_view")
    return spark.read.parquet(sink.path("monthly_view"))


def live_prediction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight month, how often live delay predictions were right, next to always guessing the more frequent outcome."""
    return CL.prediction_outcomes(stream_scored_events(spark, folder))


def live_delays_against_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each live flight's arrival delay next to those of its route's past, to tell unusual delays from everyday ones."""
    out = _start(spark, "route-delays")
    J.await_all([J.start_route_delays(spark, stored_log(folder), read_table(spark, folder, "flight_history"),
                                      out + "/delays", out + "/checkpoints/delays", trigger=J.Trigger(available_now=True))])
    return J.read_route_delays(spark, out + "/delays")


def live_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per input of the delay model, how far live flights have moved from those it learned from."""
    return ID.input_drift(SM.delay_training_rows(read_table(spark, folder, "flight_history")), stream_enrich(spark, folder))
