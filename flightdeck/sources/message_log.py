"""The live message log: a Kafka topic, or a folder of Parquet files in Kafka's layout.

Both deliver ``key, value, topic, partition, offset, timestamp``.  The folder
form is a file-backed stand-in for environments without a broker: streams read
it with the file source (files are picked up as they appear), and publishing
appends files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.schema import MESSAGE_SCHEMA
from flightdeck.session import path_exists

# Bounds of one micro-batch, so that the first one is not the whole log.  Source options override them.
BATCH_MESSAGES = 50_000_000
BATCH_BYTES = 32 << 30


@dataclass
class MessageLog:
    """Where messages live: ``kind`` is 'kafka' (servers and topic) or 'files' (a folder or file).

    ``options`` go to Spark's stream source, such as ``maxOffsetsPerTrigger`` or
    ``startingOffsets`` for Kafka and ``maxFilesPerTrigger`` for files.
    """
    kind: str = "kafka"
    topic: str = "flight-events"
    servers: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def files(path: str, topic: str = "flight-events", options: dict | None = None) -> "MessageLog":
        return MessageLog(kind="files", topic=topic, path=path, options=options or {})


def read_stream(spark: SparkSession, log: MessageLog) -> DataFrame:
    """Stream the log from its earliest message; lost offsets fail the query."""
    if log.kind == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", log.servers)
                  .option("subscribe", log.topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true")
                  .option("maxOffsetsPerTrigger", str(BATCH_MESSAGES)))
        for k, v in log.options.items():
            reader = reader.option(k, v)
        return reader.load().select(*[F.col(f.name) for f in MESSAGE_SCHEMA.fields])
    options = log.options if "maxFilesPerTrigger" in log.options else {"maxBytesPerTrigger": BATCH_BYTES} | log.options
    # The file source takes a single file only by a pattern; braces around the name match just that name.
    parent, _, name = log.path.rstrip("/").rpartition("/")
    return spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(f"{parent}/{{{name}}}")


def read_batch(spark: SparkSession, log: MessageLog) -> DataFrame:
    """Read everything in the log as a static DataFrame."""
    if log.kind == "kafka":
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", log.servers)
                .option("subscribe", log.topic).option("startingOffsets", "earliest").load()
                .select(*[F.col(f.name) for f in MESSAGE_SCHEMA.fields]))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(log.path)


def append_messages(messages: DataFrame, log: MessageLog, messages_per_file: int = 5_000_000) -> None:
    """Append stored messages, which already carry partition and offset, in files of bounded size."""
    (messages.select(*[F.col(f.name) for f in MESSAGE_SCHEMA.fields])
     .write.mode("append").option("maxRecordsPerFile", messages_per_file).parquet(log.path))


def _next_offset(spark: SparkSession, log: MessageLog) -> int:
    if not path_exists(spark, log.path):
        return 0
    last = spark.read.schema("offset long").parquet(log.path).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish(messages: DataFrame, log: MessageLog, partitions: int = 1) -> None:
    """Publish keyed messages (``key``, ``value``, optional Kafka-style ``headers``) to the log.

    Kafka assigns partitions and offsets itself.  The folder form hashes the key
    onto ``partitions`` partitions and numbers messages on from the log's highest
    offset, with gaps; a NULL key goes to partition 0.  One job at a time may
    publish to a folder.
    """
    if log.kind == "kafka":
        cols = ["key", "value"] + (["headers"] if "headers" in messages.columns else [])
        (messages.select(*cols).write.format("kafka")
         .option("kafka.bootstrap.servers", log.servers).option("topic", log.topic).save())
        return
    part = F.when(F.col("key").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int")
    extra = ["headers"] if "headers" in messages.columns else []
    (messages.select("key", "value", F.lit(log.topic).alias("topic"), part.alias("partition"),
                     (F.monotonically_increasing_id() + _next_offset(messages.sparkSession, log)).alias("offset"),
                     F.current_timestamp().alias("timestamp"), *extra)
     .write.mode("append").parquet(log.path))


def header_value(name: str):
    """The UTF-8 text of message header ``name`` (NULL when absent)."""
    match = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.get(match, 0)["value"].cast("string")
