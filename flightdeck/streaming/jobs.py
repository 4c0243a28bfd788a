"""Live jobs: score every flight message and keep running monthly statistics.

Two independent streaming queries read the same log, each with its own durable
checkpoint:

* events: decode, enrich and score each message; undecodable messages go to a
  reject sink from the same micro-batch;
* statistics: a stateful aggregation per carrier, year and month, upserted by
  group (update mode), so groups untouched by a micro-batch keep their rows.

The delay model is loaded once when the events query starts.  Without a model
(when none is given or it cannot be loaded) predictions are NULL, which must be
asked for explicitly.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.operators import classifier as CL
from flightdeck.operators import flight_status as FS
from flightdeck.operators import messages as M
from flightdeck.operators import route_history as RH
from flightdeck.session import delete_own_path, materialize, new_run_folder
from flightdeck.sources import message_log as ML
from flightdeck.streaming.sinks import BatchFolderSink, ChangeFolderSink, IndexBatchSink, UpsertFolderSink

LOG = logging.getLogger("flightdeck.live")

EVENT_TRIGGER = "30 seconds"
STATS_TRIGGER = "60 seconds"
STATS_KEYS = ["op_carrier", "year", "month"]


def scored_events(enriched: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Enriched events with ``predicted_is_delay`` (NULL without a model or a feature)."""
    if model is None:
        return enriched.withColumn("predicted_is_delay", F.lit(None).cast("int"))
    scored = CL.score(model, enriched)
    return scored.drop("raw_margin").withColumnRenamed("prediction", "predicted_is_delay")


# Serving indexes of the live layer.
EVENTS_INDEX = "flight_streaming_raw_flights_with_predictions"
STATS_INDEX = "flight_streaming_agg_carrier_year_month_stats"


def _sink(target):
    """A micro-batch writer: a folder path gives a batch-folder sink, a callable is used as is."""
    return BatchFolderSink(target) if isinstance(target, str) else target


class EventBatchWriter:
    """Writes one micro-batch: scored events to one sink, rejects to another."""

    def __init__(self, events, rejects, model: PipelineModel | None):
        self.events = _sink(events)
        self.rejects = _sink(rejects)
        self.model = model

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Observation

        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            refused, written = Observation(f"rejects-{batch_id}"), Observation(f"events-{batch_id}")
            rows = F.count(F.lit(1)).alias("rows")
            self.rejects(M.message_rejects(batch).observe(refused, rows), batch_id)
            enriched = M.enrich_events(M.decode_messages(batch))
            events = scored_events(enriched, self.model).select(*M.ENRICHED_NAMES, "predicted_is_delay")
            self.events(events.observe(written, rows), batch_id)
            LOG.info("micro-batch %d: %d events written, %d messages refused", batch_id,
                     written.get["rows"], refused.get["rows"])
        finally:
            batch.unpersist()


@dataclass
class Trigger:
    """Processing-time trigger, or ``available_now`` to drain the log and stop."""
    interval: str | None = None
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval) if self.interval else writer


def start_events(spark: SparkSession, log: ML.MessageLog, events_path, rejects_path,
                 checkpoint: str, model_path: str | None, *, allow_no_model: bool = False,
                 trigger: Trigger | None = None, name: str | None = None) -> StreamingQuery:
    """Start the scoring query.  Fails when the model is missing unless ``allow_no_model``.

    ``events_path`` and ``rejects_path`` are folders, or micro-batch writers such
    as an ``IndexBatchSink``.
    """
    model = CL.load_model(model_path)
    if model is None and not allow_no_model:
        raise RuntimeError(f"no delay model could be loaded from {model_path!r}")
    writer = (ML.read_stream(spark, log).writeStream
              .foreachBatch(EventBatchWriter(events_path, rejects_path, model))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return (trigger or Trigger(EVENT_TRIGGER)).apply(writer).start()


# State partitions of the statistics query.  The state holds one row per carrier
# and month, so a few partitions suffice; the number is fixed in the checkpoint
# when the query first starts and kept on every restart.
STATE_PARTITIONS = 16


def start_monthly_stats(spark: SparkSession, log: ML.MessageLog, stats_path, checkpoint: str,
                        *, zero_fill: bool = False, trigger: Trigger | None = None,
                        name: str | None = None,
                        state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Start the running statistics query, upserting changed groups each micro-batch."""
    enriched = M.enrich_events(M.decode_messages(ML.read_stream(spark, log)))
    writer = (M.monthly_stats(enriched, zero_fill).writeStream.outputMode("update")
              .foreachBatch(UpsertFolderSink(stats_path, STATS_KEYS) if isinstance(stats_path, str) else stats_path)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return (trigger or Trigger(STATS_TRIGGER)).apply(writer).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


class StatusBatchWriter:
    """Writes the flights that a micro-batch changed and, if asked, the statistics of their carriers' months.

    These are computed anew from all current flights of such a month, so a corrected
    flight's earlier values drop out, and a replayed micro-batch gives the same rows.
    """

    def __init__(self, status: ChangeFolderSink, stats: UpsertFolderSink | None = None):
        self.status = status
        self.stats = stats

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.status(batch, batch_id)
        if self.stats is None:
            return
        month = {"year": F.year("fl_date_ts"), "month": F.month("fl_date_ts")}
        written = batch.sparkSession.read.schema(batch.schema).parquet(f"{self.status.path}/changes/batch_id={batch_id}")
        changed = written.withColumns(month).select(*STATS_KEYS).distinct()
        current = self.status.read(batch.sparkSession, upto=batch_id)
        touched = current.withColumns(month).join(changed, STATS_KEYS, "left_semi")
        self.stats(FS.monthly_status_stats(touched), batch_id)


def start_flight_status(spark: SparkSession, log: ML.MessageLog, path: str, checkpoint: str, *,
                        stats_path: str | None = None, trigger: Trigger | None = None,
                        name: str | None = None) -> StreamingQuery:
    """Keep one current row per live flight below ``path`` and, with ``stats_path``, statistics that follow corrections.

    The state holds one row per flight, so clusters should keep it in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``).
    """
    stats = UpsertFolderSink(stats_path, STATS_KEYS) if stats_path else None
    writer = (FS.flight_status(ML.read_stream(spark, log)).writeStream.outputMode("update")
              .foreachBatch(StatusBatchWriter(ChangeFolderSink(path, FS.FLIGHT_KEY), stats))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return (trigger or Trigger(STATS_TRIGGER)).apply(writer).start()


class RouteDelayWriter:
    """Compares the flights that a micro-batch changed with the past of their routes.

    A flight that is now cancelled, diverted or without delay is stored with a NULL
    delay, which hides its earlier row from :func:`read_route_delays`.
    """

    def __init__(self, sink: ChangeFolderSink, past: DataFrame):
        self.sink = sink
        self.past = past

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = new_run_folder(spark, "changed-flights")
        # Written once, since the comparison reads the changed flights several times.
        batch.write.parquet(path)
        changed = spark.read.schema(batch.schema).parquet(path)
        arrived = RH.with_known_delay(changed)
        compared = RH.against_past(arrived, self.past)
        withdrawn = changed.select(*FS.FLIGHT_KEY).join(arrived.select(*FS.FLIGHT_KEY), FS.FLIGHT_KEY, "left_anti")
        self.sink(compared.unionByName(withdrawn, allowMissingColumns=True), batch_id)
        delete_own_path(spark, path)


def start_route_delays(spark: SparkSession, log: ML.MessageLog, history: DataFrame, path: str, checkpoint: str, *,
                       trigger: Trigger | None = None, name: str | None = None) -> StreamingQuery:
    """Keep each live flight's arrival delay below ``path``, next to the past delays of its route.

    The history is counted once, when the query starts.
    """
    past = materialize(RH.past_delays(history), spark, "past-delays")
    writer = (FS.flight_status(ML.read_stream(spark, log)).writeStream.outputMode("update")
              .foreachBatch(RouteDelayWriter(ChangeFolderSink(path, FS.FLIGHT_KEY), past))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return (trigger or Trigger(STATS_TRIGGER)).apply(writer).start()


def read_route_delays(spark: SparkSession, path: str) -> DataFrame:
    """The current rows that :func:`start_route_delays` keeps."""
    return ChangeFolderSink(path, FS.FLIGHT_KEY).read(spark).where("arr_delay IS NOT NULL")


def start_echo(spark: SparkSession, log: ML.MessageLog, path: str | None, checkpoint: str,
               trigger: Trigger | None = None, sink_format: str = "parquet") -> StreamingQuery:
    """Pass the raw messages through unchanged, to a Parquet sink (exactly once) or the console."""
    writer = (ML.read_stream(spark, log).writeStream.format(sink_format)
              .option("checkpointLocation", checkpoint))
    if path and sink_format != "console":
        writer = writer.option("path", path)
    return (trigger or Trigger(EVENT_TRIGGER)).apply(writer).start()


def start_enriched(spark: SparkSession, log: ML.MessageLog, path: str, checkpoint: str,
                   trigger: Trigger | None = None) -> StreamingQuery:
    """Decode and enrich messages into a Parquet sink, without scoring."""
    enriched = M.enrich_events(M.decode_messages(ML.read_stream(spark, log))).select(*M.ENRICHED_NAMES)
    writer = (enriched.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint))
    return (trigger or Trigger(EVENT_TRIGGER)).apply(writer).start()


def run_live(spark: SparkSession, log: ML.MessageLog, out: str, model_path: str | None, *,
             allow_no_model: bool = False, zero_fill: bool = False, drain: bool = False,
             index_options: dict | None = None) -> list[StreamingQuery]:
    """Start both live queries; with ``drain`` they stop once the log is read.

    Checkpoints and rejects live below folder ``out``.  Events and statistics go
    to folders there too, or, with ``index_options``, to the serving indexes.
    """
    events_trigger = Trigger(available_now=True) if drain else Trigger(EVENT_TRIGGER)
    stats_trigger = Trigger(available_now=True) if drain else Trigger(STATS_TRIGGER)
    if index_options is None:
        events_sink, stats_sink = out + "/events", out + "/stats"
    else:
        events_sink = IndexBatchSink(EVENTS_INDEX, ["partition", "offset"], index_options)
        stats_sink = IndexBatchSink(STATS_INDEX, STATS_KEYS, index_options)
    events = start_events(spark, log, events_sink, out + "/rejects", out + "/checkpoints/events",
                          model_path, allow_no_model=allow_no_model, trigger=events_trigger)
    stats = start_monthly_stats(spark, log, stats_sink, out + "/checkpoints/stats",
                                zero_fill=zero_fill, trigger=stats_trigger)
    return [events, stats]


def await_all(queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until every query has ended; the first failure of any query is raised at once.

    Queries are polled in turn, so a failing query is noticed while the others
    still run; on failure the others are stopped.
    """
    try:
        pending = list(queries)
        while pending:
            # awaitTermination raises the query's error if it ended with one.
            pending = [q for q in pending if not q.awaitTermination(poll_seconds)]
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
