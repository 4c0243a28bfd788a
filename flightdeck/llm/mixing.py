"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents form one shuffled stream of words.  The stream is cut
into blocks of equal size and may be read up to ``max_repeats`` times.  Multiples
of the golden ratio, taken modulo one, fall into the sources' shares of the mix:
point ``i`` gives slot ``i`` to a source, and the source's ``r``-th slot takes its
``r``-th block.  Any stretch of the schedule so holds the sources close to their
weights, and so do the mixed documents, which are written in the order of slots.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.words import free_name, stored, word_array, word_count

WEIGHTS = (3.0, 1.0, 2.0)
BLOCK_WORDS = 4096
GOLDEN = (math.sqrt(5) - 1) / 2


def targets(sizes: list[int], weights: list[float], share: float = 1.5, max_repeats: int = 2) -> list[float]:
    """Words to take from each source: ``share`` of all words, split by weight.

    No source gives more than ``max_repeats`` times its size; what it can't give
    is split again by weight among the others, until none is above.
    """
    left = share * sum(sizes)
    out = [0.0] * len(sizes)
    free = [i for i, n in enumerate(sizes) if n]
    while free:
        unit = left / sum(weights[i] for i in free)
        above = [i for i in free if unit * weights[i] > max_repeats * sizes[i]]
        if not above:
            for i in free:
                out[i] = unit * weights[i]
            break
        for i in above:
            out[i] = float(max_repeats * sizes[i])
            left -= out[i]
        free = [i for i in free if i not in set(above)]
    return out


def running_sum(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``bucket`` and then by ``order``.  Each bucket is summed
    on its own and moved by the total of those before it, so that no task holds
    a whole group.
    """
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    moved = totals.select(group, bucket, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(moved, [group, bucket])
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside"))


def schedule(spark: SparkSession, shares: list[float], slots: int) -> DataFrame:
    """Give each of ``slots`` slots to a source: ``slot``, ``source_no`` and ``rank`` among the source's slots."""
    bounds = np.cumsum(shares)[:-1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            point = np.modf((slot + 1) * GOLDEN)[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.searchsorted(bounds, point, side="right").astype(np.int32))],
                ["slot", "source_no"])

    width = max(1, math.isqrt(slots))
    placed = (spark.range(slots).mapInArrow(place, "slot long, source_no int")
              .withColumns({"stretch": F.expr(f"slot div {width}"), "one": F.lit(1)}))
    return running_sum(placed, "source_no", "stretch", ["slot"], "one", "rank").select("slot", "source_no", "rank")


def mix(spark: SparkSession, sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
        max_repeats: int = 2, block_words: int = BLOCK_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of documents.

    ``sized`` is a stored table of ``row_id`` (distinct), ``doc_id``, ``source``
    and ``size`` in words.  Sources in code-point order, NULL last, take
    ``weights`` in turn.  Returns

    * the plan: ``slot``, ``row_id``, ``turn`` (how often the stream was read
      before), ``begin`` (the document's place in its source's stream) and
      ``words`` taken there from the document's start on or from where the
      previous slot left it, and
    * the sources: ``source``, ``source_size`` and ``target``.

    One row per source reaches the driver.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source))
    sizes = [r.n for r in totals]
    goal = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, max_repeats)
    sources = spark.createDataFrame(
        [(r.source, i, n, t) for i, (r, n, t) in enumerate(zip(totals, sizes, goal))],
        "source string, source_no int, source_size long, target double")
    buckets = max(1, math.isqrt(sum(r.rows for r in totals) // 4))
    draw = F.xxhash64(F.lit(seed), "doc_id")
    stream = (sized.where("size > 0").join(sources, sized.source.eqNullSafe(sources.source))
              .select("row_id", "doc_id", "size", "source_no", "source_size", "target",
                      draw.alias("draw"), F.pmod(draw, F.lit(buckets)).alias("bucket")))
    placed = running_sum(stream, "source_no", "bucket", ["draw", "doc_id", "size", "row_id"], "size", "at")
    end = F.round("target").cast("long")
    turns = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("turn")).select(
        "row_id", "source_no", "turn", (F.col("at") + F.col("turn") * F.col("source_size")).alias("begin"),
        F.least(F.col("at") + F.col("turn") * F.col("source_size") + F.col("size"), end).alias("end"))
    block = F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})"))
    blocks = turns.where("begin < end").select("*", block.alias("rank")).select(
        "row_id", "source_no", "turn", "begin", "rank",
        (F.least("end", (F.col("rank") + 1) * block_words)
         - F.greatest("begin", F.col("rank") * block_words)).alias("words"))
    total = sum(goal)
    slots = math.ceil(total / block_words) + len(sizes)
    order = schedule(spark, [t / total for t in goal], slots) if total else spark.createDataFrame(
        [], "slot long, source_no int, rank long")
    # A source can come up short by a point or two; its last blocks then close the schedule, in slots of their own.
    closing = F.lit(slots) + F.col("rank") * len(sizes) + F.col("source_no")
    plan = blocks.join(order, ["source_no", "rank"], "left").select(
        F.coalesce("slot", closing).alias("slot"), "row_id", "turn", "begin", "words")
    return plan, sources.drop("source_no")


def readings(plan: DataFrame) -> DataFrame:
    """One row for each time a document is read: ``row_id``, ``begin``, ``words`` and the ``slot`` it starts in.

    A source's slots rise with its blocks, so the lowest slot is the first.
    """
    return plan.groupBy("row_id", "turn").agg(
        F.min("slot").alias("slot"), F.first("begin").alias("begin"), F.sum("words").alias("words")).drop("turn")


def mixed_sizes(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """How much of every document the mix takes, and where.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (words, 0 for a NULL
    text), ``source_size``, ``target`` (its source's), ``taken`` and ``slots``,
    the slot of the schedule in which each reading of it starts.  Repeated rows
    count each; an empty table gives no rows; other columns are ignored.
    """
    sized = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"),
                               F.col("source").cast("string"), word_count("text").alias("size")), spark, "sizes")
    plan, sources = mix(spark, sized, **options)
    taken = readings(plan).groupBy("row_id").agg(F.sum("words").alias("taken"),
                                                 F.sort_array(F.collect_list("slot")).alias("slots"))
    return (sized.join(taken, "row_id", "left")
            .join(sources, sized.source.eqNullSafe(sources.source))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    F.coalesce("slots", F.array().cast("array<long>")).alias("slots")))


def mixed_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in the order of the schedule, with the columns of ``docs``.

    A document comes once for each time the mix reads it, at the slot in which
    the reading starts.  Where a source's target ends inside a document, its text
    ends there too.  A document without words stays as it is, once, before the
    others.  Repeated rows count each, an empty table gives no rows, and further
    columns of any name are kept.
    """
    row, size, slot, begin, words = (free_name(c, docs) for c in ("row_id", "row_size", "slot", "begin", "words"))
    rows = stored(docs.withColumns({row: F.monotonically_increasing_id(), size: word_count("text")}), spark, "mix-input")
    sized = rows.select(F.col(row).alias("row_id"), "doc_id", "source", F.col(size).alias("size"))
    plan, _ = mix(spark, sized, **options)
    reads = readings(plan).select(F.col("row_id").alias(row), F.col("slot").alias(slot),
                                  F.col("begin").alias(begin), F.col("words").alias(words))
    start = F.array_join(F.slice(word_array(F.col("text")), 1, F.col(words).cast("int")), " ")
    text = F.when(F.col(words) < F.col(size), start).otherwise(F.col("text"))
    mixed = (rows.join(reads, row, "left").where(F.col(words).isNotNull() | (F.col(size) == 0))
             .orderBy(slot, begin, row).withColumn("text", text))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.when(F.col(words) < F.col(size), F.length("text"))
                                 .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)
