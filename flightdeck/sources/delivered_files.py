"""Read delivered text files into the ``(file_name, line_no, line)`` layout.

Files are read with Spark's text source, split across tasks like any large
input.  Line numbers are assigned without funnelling a file through one task:
within a task, lines of one file split arrive in order, so a line's number is
its position in the split plus the number of lines in the file's earlier
splits.  The text is first written to the shared folder with these places, because
a second scan of the files could be split differently.  Per-split line counts form a small table (one row per split); a
running sum over each file's splits gives the offsets, which are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.operators.joins import join_checked
from flightdeck.session import materialize


def read_delivered_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per text line of the files matching ``paths``, numbered from 1 per file.

    The text source ends lines at ``\n``, ``\r\n`` or ``\r`` and drops a UTF-8
    byte order mark; line cleaning treats both the same way.  ``file_name``
    identifies a file: it is the base name, or the whole path where files of one
    read share a base name.
    """
    text = materialize(spark.read.text(paths).select(F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("split_start"),
                    F.monotonically_increasing_id().alias("_id"),
                    F.col("value").alias("line")), spark, "delivered-text")
    # Lines are numbered per full path, so equal names in different folders stay apart.
    splits = text.groupBy("_path", "file_name", "split_start").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    same_name = Window.partitionBy("file_name")
    shared = F.min("_path").over(same_name) < F.max("_path").over(same_name)
    offsets = splits.withColumns({"_before": F.coalesce(F.sum("_lines").over(earlier), F.lit(0)),
                                  "_name": F.when(shared, F.col("_path")).otherwise(F.col("file_name"))})
    numbered = join_checked(text, offsets.select("_path", "split_start", "_first_id", "_before", "_name"),
                            ["_path", "split_start"], "inner", max_rows=1_000_000)
    return numbered.select(
        F.col("_name").alias("file_name"),
        (F.col("_id") - F.col("_first_id") + F.col("_before") + 1).alias("line_no"),
        "line")
