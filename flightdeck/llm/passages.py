"""Remove passages that an earlier document already holds, wherever they occur.

A passage is at least ``window`` consecutive words.  Documents that share one also
share its anchors: every window names the lowest hash among its shorter runs of
words, and equal windows name the same one.

1. Anchors that lie in two documents or more mark where passages may recur.
2. Only windows with such an anchor are compared across documents.  Those that do
   recur are confirmed, and each belongs to the first document that holds it.
   Neighbouring ones form that document's passages.
3. Passages are dealt to shards.  A shard's passages are cut into blocks of half a
   window, whose first words become the phrases of an Aho-Corasick automaton.
   Every stretch as long as a window holds a whole block, and so its phrase.
4. All documents that share an anchor with a shard are streamed through its automaton.
   The windows around every phrase found are looked up among those of the shard's
   passages, which tells whose they are however many passages hold the phrase.

A shard that many documents visit is split, and each part builds the automaton anew.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.rolling import mixed, sliding_minimum, span_hashes, word_hashes
from flightdeck.llm.words import stored

WINDOW = 50
SHARD_WORDS = 1_000_000
VISITS = 20_000
PHRASE_WORDS = 8
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_codes(text: str | None) -> np.ndarray:
    """A 32-bit code for every word of a text."""
    return (word_hashes([(text or "").encode()])[0] >> np.uint64(32)).astype(np.uint32)


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, of which there must be some."""
    at = np.arange(len(codes) - size + 1)
    return span_hashes(mixed(codes.astype(np.uint64) + np.uint64(1)), at, at + size).view(np.int64)


def windows(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and anchor of every ``size`` consecutive words."""
    n = len(codes) - size + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    run = -(-2 * size // 5)
    return run_hashes(codes, size), sliding_minimum(run_hashes(codes, run).view(np.uint64), size - run + 1).view(np.int64)


def _per_row(function, names: list[str], kinds: list[pa.DataType]):
    """A ``mapInArrow`` function that turns every row into rows, a bounded number of values at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = lambda: [[] for _ in names]
        for batch in batches:
            columns, size = empty(), 0
            for row in zip(*batch.columns):
                for column, values in zip(columns, function(*row)):
                    column.append(values)
                size += len(columns[0][-1])
                if size > 100_000:
                    yield _joined(columns, names, kinds)
                    columns, size = empty(), 0
            if columns[0]:
                yield _joined(columns, names, kinds)

    return run


def _joined(columns: list[list], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    join = lambda parts, kind: pa.array(np.concatenate(parts) if isinstance(parts[0], np.ndarray) else
                                        [v for part in parts for v in part], kind)
    return pa.RecordBatch.from_arrays([join(c, k) for c, k in zip(columns, kinds)], names)


def _anchors(size: int):
    def anchors(doc_id, text):
        found = np.unique(windows(word_codes(text.as_py()), size)[1])
        return found, np.full(len(found), doc_id.as_py())

    return _per_row(anchors, ["anchor", "doc_id"], [pa.int64(), pa.int64()])


def _code(doc_id, text_key, text, anchors):
    return [doc_id.as_py()], [text_key.as_py()], [word_codes(text.as_py()).tobytes()], [anchors.as_py()]


def _recurring_windows(size: int):
    """Distinct windows of a document whose anchor lies in other documents too."""
    def find(doc_id, codes, anchors):
        hashes, anchor = windows(np.frombuffer(codes.as_py(), np.uint32), size)
        found = np.unique(hashes[np.isin(anchor, anchors.values.to_numpy())])
        return found, np.full(len(found), doc_id.as_py())

    return _per_row(find, ["window", "doc_id"], [pa.int64(), pa.int64()])


def _passages(size: int):
    """The stretches of a document that its confirmed windows cover, each window at its first place only."""
    def cut(doc_id, codes, confirmed):
        codes = np.frombuffer(codes.as_py(), np.uint32)
        hashes, anchor = windows(codes, size)
        distinct, first = np.unique(hashes, return_index=True)
        at = np.sort(first[np.isin(distinct, confirmed.values.to_numpy())])
        runs = np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else []
        return ([doc_id.as_py()] * len(runs), [codes[r[0]:r[-1] + size].tobytes() for r in runs],
                [np.unique(anchor[r]).tolist() for r in runs])

    return _per_row(cut, ["doc_id", "codes", "anchors"], [pa.int64(), pa.binary(), pa.list_(pa.int64())])


def _letters(codes: np.ndarray) -> str:
    """Four letters for each word: the automaton searches a node's branches in turn, so they must stay few."""
    return codes.tobytes().decode("latin-1")


class PassageFinder:
    """Finds the passages of other documents in a document's words."""

    def __init__(self, passages: list[tuple[int, np.ndarray]], size: int):
        self.size, self.block = size, size // 2
        self.phrase = min(PHRASE_WORDS, self.block)
        self.automaton = ahocorasick.Automaton()
        for _, codes in passages:
            for at in range(0, len(codes) - self.block + 1, self.block):
                self.automaton.add_word(_letters(codes[at:at + self.phrase]), True)
        if passages:
            self.automaton.make_automaton()
            hashes = [run_hashes(codes, size) for _, codes in passages]
            owners = np.repeat([owner for owner, _ in passages], [len(h) for h in hashes])
            # A window has one owner, so its first place among the sorted hashes is enough.
            self.hashes, first = np.unique(np.concatenate(hashes), return_index=True)
            self.owners = owners[first]

    def find(self, doc_id: int, codes: np.ndarray) -> list[tuple[int, int]]:
        """Stretches of at least ``size`` words that a document with a smaller id holds too."""
        n = len(codes) - self.size + 1
        if not len(self.automaton) or n < 1:
            return []
        # Letters of several words can look like a phrase, so only ends of words count.
        ends = np.array([end for end, _ in self.automaton.iter(_letters(codes)) if end % 4 == 3], np.int64)
        begin = ends // 4 + 1 - self.phrase
        near = np.zeros(n + 1, np.int64)  # windows that hold the whole block after a phrase's start
        np.add.at(near, np.clip(begin + self.block - self.size, 0, n), 1)
        np.add.at(near, np.clip(begin + 1, 0, n), -1)
        at = np.flatnonzero(np.cumsum(near)[:n])
        if not len(at):
            return []
        hashes = run_hashes(codes, self.size)[at]
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        at = at[(self.hashes[place] == hashes) & (self.owners[place] < doc_id)]
        runs = np.split(at, np.flatnonzero(np.diff(at) > self.size) + 1) if len(at) else []
        return [(int(r[0]), int(r[-1]) + self.size) for r in runs]


def _visit(size: int):
    """Stream documents through the automaton of the passages that come before them."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, passages, finder = None, [], None
        for batch in batches:
            rows = []
            for shard, part, is_document, doc_id, text_key, codes in zip(*(c.to_pylist() for c in batch.columns)):
                codes = np.frombuffer(codes, np.uint32)
                if (shard, part) != place:
                    place, passages, finder = (shard, part), [], None
                if not is_document:
                    passages.append((doc_id, codes))
                    continue
                finder = finder or PassageFinder(passages, size)
                spans = finder.find(doc_id, codes)
                if spans:
                    rows.append((doc_id, text_key, np.array(spans, np.int64).tobytes()))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.int64(), pa.binary()])],
                                             ["doc_id", "text_key", "spans"])

    return visit


def repeated_spans(spark: SparkSession, docs: DataFrame, size: int = WINDOW, shard_words: int = SHARD_WORDS,
                   visits: int = VISITS) -> DataFrame:
    """Where rows of ``docs`` (``doc_id``, ``text_key``, ``text``) repeat what a smaller ``doc_id`` holds.

    Returns ``doc_id``, ``text_key`` and ``spans``: (first word, word behind the last)
    as 64-bit numbers.  A row may come several times.
    """
    seen = stored(docs.select("doc_id", "text").mapInArrow(_anchors(size), "anchor long, doc_id long"), spark, "anchors")
    ends = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    shared = seen.groupBy("anchor").agg(*ends).where("first < last").select("anchor")
    marked = seen.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    coded = stored(docs.join(marked, "doc_id").select("doc_id", "text_key", "text", "anchors").mapInArrow(
        _per_row(_code, ["doc_id", "text_key", "codes", "anchors"],
                 [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]),
        "doc_id long, text_key long, codes binary, anchors array<long>"), spark, "coded-documents")

    confirmed = (coded.select("doc_id", "codes", "anchors").mapInArrow(_recurring_windows(size), "window long, doc_id long")
                 .groupBy("window").agg(*ends).where("first < last")
                 .groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("window").alias("confirmed")))
    passages = stored(coded.join(confirmed, "doc_id").select("doc_id", "codes", "confirmed").mapInArrow(
        _passages(size), "doc_id long, codes binary, anchors array<long>"), spark, "passages")

    n_words = passages.agg(F.coalesce(F.sum(F.octet_length("codes")), F.lit(0))).first()[0] // 4
    passages = passages.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_words // shard_words + 1)))
    owners = passages.select("shard", "doc_id", F.explode("anchors").alias("anchor")).groupBy("anchor", "shard").agg(
        F.min("doc_id").alias("owner"))
    routes = stored(seen.join(owners, "anchor").where("doc_id > owner").select("doc_id", "shard").distinct(), spark, "visits")
    parts = routes.groupBy("shard").agg((F.expr(f"count(*) div {visits}") + 1).alias("parts"))
    phrases = passages.join(parts, "shard").select(
        "shard", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(False).alias("is_document"), "doc_id",
        F.lit(None).cast("long").alias("text_key"), "codes")
    visitors = coded.join(routes.join(parts, "shard"), "doc_id").select(
        "shard", F.expr("pmod(xxhash64(doc_id, 1), parts)").alias("part"), F.lit(True).alias("is_document"), "doc_id",
        "text_key", "codes")
    return (phrases.unionByName(visitors).repartition("shard", "part")
            .sortWithinPartitions("shard", "part", "is_document")
            .mapInArrow(_visit(size), "doc_id long, text_key long, spans binary"))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text."""
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*batch.columns):
            words = WORD.findall(text.as_py() or "")
            n_words = len(words)
            if spans.is_valid:
                keep = np.ones(n_words, bool)
                for part in spans.as_py():
                    for first, end in np.frombuffer(part, np.int64).reshape(-1, 2).tolist():
                        keep[first:end] = False
                words = [words[i] for i in np.flatnonzero(keep).tolist()]
            kept = " ".join(words)
            rows.append((doc_id.as_py(), n_words, n_words - len(words), kept))
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(spark: SparkSession, docs: DataFrame, size: int = WINDOW, **options) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without passages that a smaller ``doc_id`` holds.

    Each word goes that lies in ``size`` consecutive words which also occur, in this
    order, in a document with a smaller id.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by single spaces.  A NULL text
    has no words.  Rows that share an id never shorten each other, and rows without
    one stay whole.  An empty table gives no rows; other columns are ignored.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    spans = repeated_spans(spark, keyed.where("doc_id IS NOT NULL AND text IS NOT NULL"), size, **options)
    spans = spans.groupBy("doc_id", "text_key").agg(F.collect_set("spans").alias("spans"))
    return keyed.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        _keep, "doc_id long, n_words long, n_removed long, kept string")
