"""Serving sinks for reports: an Elasticsearch index, or a Parquet folder per index.

Each report replaces its index.  Reports keyed by carrier use the carrier as
document id, so a rerun overwrites the same documents; a NULL carrier gets an
explicit id of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_PREFIX = "flight_batch_analysis_"
NULL_ID = "__null__"


@dataclass
class ServingSink:
    """``kind`` is 'elasticsearch' (connector options) or 'files' (a root folder)."""
    kind: str = "files"
    root: str | None = None
    options: dict = field(default_factory=dict)

    def write(self, report: DataFrame, index: str, id_column: str | None = None) -> None:
        name = INDEX_PREFIX + index
        if self.kind == "elasticsearch":
            out = report
            opts = {"es.resource": name, "es.spark.dataframe.write.null": "true", **self.options}
            if id_column:
                out = report.withColumn("_doc_id", document_id(id_column))
                opts.update({"es.mapping.id": "_doc_id", "es.mapping.exclude": "_doc_id"})
            writer = out.write.format("org.elasticsearch.spark.sql")
            for k, v in opts.items():
                writer = writer.option(k, v)
            writer.mode("overwrite").save()
            return
        out = report.withColumn("_doc_id", document_id(id_column)) if id_column else report
        out.write.mode("overwrite").parquet(f"{self.root}/{name}")

    def path(self, index: str) -> str:
        return f"{self.root}/{INDEX_PREFIX}{index}"


def document_id(column: str):
    """The key itself as document id; NULL gets a reserved one."""
    return F.coalesce(F.col(column), F.lit(NULL_ID))
