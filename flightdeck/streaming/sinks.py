"""Idempotent micro-batch sinks on plain files.

Each micro-batch is written to its own ``batch_id=N`` folder in overwrite
mode.  A micro-batch that Spark replays after a failure (same id, same input)
rewrites the same folder, so nothing is lost or doubled.  For an upserted table
each folder holds the whole table as of that micro-batch, and readers take the
newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.session import delete_own_path, list_names, path_exists


class BatchFolderSink:
    """``foreachBatch`` writer: one overwrite per micro-batch id; write errors fail the query."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def read_appended(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows appended to a batch-folder sink."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).drop("batch_id")


def _newest_folder(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The complete folder of the highest micro-batch id, or of the highest one below ``before``."""
    ids = sorted((int(n.partition("=")[2]) for n in list_names(spark, path) if n.startswith("batch_id=")), reverse=True)
    folders = (f"{path}/batch_id={i}" for i in ids if before is None or i < before)
    return next((f for f in folders if path_exists(spark, f + "/_SUCCESS")), None)


class UpsertFolderSink:
    """``foreachBatch`` writer that replaces the rows of changed groups and keeps the others.

    Meant for tables of few groups: each micro-batch writes all of them again.
    Folders that this sink wrote are deleted once ``KEPT`` newer ones exist, which
    leaves running readers time to finish.
    """

    KEPT = 5

    def __init__(self, path: str, keys: list[str]):
        self.path = path.rstrip("/")
        self.keys = keys
        self.written: list[str] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        values = [c for c in batch.columns if c not in self.keys]
        rows = batch.withColumn("_new", F.lit(1))
        previous = _newest_folder(spark, self.path, before=batch_id)
        if previous:
            rows = rows.unionByName(spark.read.schema(batch.schema).parquet(previous).withColumn("_new", F.lit(0)))
        # Grouping, unlike a join, keeps NULL key parts as groups of their own.
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
        folder = f"{self.path}/batch_id={batch_id}"
        latest.select(*self.keys, "_row.*").write.mode("overwrite").parquet(folder)
        if folder not in self.written:
            self.written.append(folder)
        while len(self.written) > self.KEPT:
            delete_own_path(spark, self.written.pop(0))


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of an :class:`UpsertFolderSink`, from its newest complete folder."""
    folder = _newest_folder(spark, path.rstrip("/"))
    if folder is None:
        raise FileNotFoundError(f"no complete micro-batch below {path}")
    return spark.read.parquet(folder)


class ChangeFolderSink:
    """``foreachBatch`` writer for tables of many rows: it stores the changed rows of each micro-batch.

    A row replaces the earlier one with the same keys, which must not be NULL.
    Every ``merge_after`` micro-batches the current rows are written together once, so
    that readers merge a bounded number of changes.  A replayed micro-batch rewrites
    its own folders from the ones before it.
    """

    def __init__(self, path: str, keys: list[str], merge_after: int = 20):
        self.path = path.rstrip("/")
        self.keys = keys
        self.merge_after = merge_after

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")
        if (batch_id + 1) % self.merge_after == 0:
            merged = self.read(batch.sparkSession, batch_id, merged_before=batch_id)
            merged.write.mode("overwrite").parquet(f"{self.path}/merged/batch_id={batch_id}")

    def read(self, spark: SparkSession, upto: int | None = None, merged_before: int | None = None) -> DataFrame:
        """The current rows, or those after micro-batch ``upto``."""
        bound = None if upto is None else upto + 1
        base = _newest_folder(spark, self.path + "/merged", before=bound if merged_before is None else merged_before)
        start = -1 if base is None else _batch_id(base)
        changes = [i for i in _complete_ids(spark, self.path + "/changes") if i > start and (upto is None or i <= upto)]
        folders = [f"{self.path}/changes/batch_id={i}" for i in changes] + ([base] if base else [])
        if not folders:
            raise FileNotFoundError(f"no complete micro-batch below {self.path}")
        stored = spark.read.parquet(*folders)
        if len(folders) == 1:
            return stored
        version = F.regexp_extract(F.col("_metadata.file_path"), "batch_id=([0-9]+)", 1).cast("long")
        names = stored.columns
        values = [c for c in names if c not in self.keys]
        latest = stored.select(*names, version.alias("_version")).groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), "_version").alias("_row"))
        return latest.select(*self.keys, "_row.*").select(*names)


def _batch_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _complete_ids(spark: SparkSession, path: str) -> list[int]:
    ids = [_batch_id(n) for n in list_names(spark, path) if n.startswith("batch_id=")]
    return sorted(i for i in ids if path_exists(spark, f"{path}/batch_id={i}/_SUCCESS"))


def document_key(*columns: str):
    """A document id from key columns; NULL parts are spelled out so that they stay distinct."""
    parts = [F.when(F.col(c).isNull(), F.lit("null")).otherwise(F.concat(F.lit("v:"), F.col(c).cast("string")))
             for c in columns]
    return F.concat_ws("|", *parts)


class IndexBatchSink:
    """``foreachBatch`` writer to an Elasticsearch index.

    Documents are keyed by ``id_columns`` and written with explicit NULL fields,
    so a replayed micro-batch rewrites the same documents; with update-mode
    aggregates each changed group replaces its document and other groups stay.
    """

    def __init__(self, index: str, id_columns: list[str], options: dict | None = None):
        self.index = index
        self.id_columns = id_columns
        self.options = options or {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        docs = batch.withColumn("_doc_id", document_key(*self.id_columns))
        writer = (docs.write.format("org.elasticsearch.spark.sql")
                  .option("es.resource", self.index).option("es.mapping.id", "_doc_id")
                  .option("es.mapping.exclude", "_doc_id")
                  .option("es.spark.dataframe.write.null", "true")
                  .option("es.write.operation", "index"))
        for k, v in self.options.items():
            writer = writer.option(k, v)
        writer.mode("append").save()
