"""Align the tokens that two tokenizers make of the same text.

Both cover the same bytes.  Places where a token of each ends cut them into
groups, and within a group every token of one is linked to every token of the
other.  How many documents link a pair of ids tells which tokens correspond,
for example to carry embeddings from one vocabulary over to the other.

Texts are first brought together by their full content, so that each distinct one
is tokenised and aligned once and counts as often as it occurs.  Texts then travel
in packets.  A packet asks for the count of each of its pairs once, however many
of its texts hold it, and gets all answers in one row.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flightdeck.llm.packing import load_tokenizer
from flightdeck.llm.words import stored

PACKET_CHARS = 2_000_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
# ``entries`` are the pairs of one text after the other, as places in ``pairs``.
PACKET = ("packet long, keys array<binary>, groups array<string>, n_a binary, n_b binary, n_groups binary, "
          "n_links binary, n_entries binary, entries binary, times binary, pairs binary, documents binary")


class TokenizerPair:
    """A byte-level BPE (A) and a piece BPE (B) with the bytes that each of their tokens stands for."""

    def __init__(self, a_path: str, b_path: str):
        self.encode_a = load_tokenizer(a_path, specials=False)
        self.b = SentencePieceProcessor(model_file=b_path)
        a_bytes = self.encode_a.token_bytes
        self.a_bytes = [a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        self.n_ids = max(len(self.a_bytes), len(self.b_bytes))
        self.written = [f"{mark}{i}" for mark in ",;|" for i in range(self.n_ids)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B; none where either changes the text."""
        a = np.frombuffer(self.encode_a(" " + text), np.uint32)
        b = self.b.encode(text, num_threads=1)
        whole = b" " + text.encode()
        if (b"".join(map(self.b_bytes.__getitem__, b)) != whole
                or b"".join(map(self.a_bytes.__getitem__, a.tolist())) != whole):
            return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        return a, np.array(b, np.uint32)


@lru_cache(maxsize=1)
def load_pair(a_path: str, b_path: str) -> TokenizerPair:
    return TokenizerPair(a_path, b_path)


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, and how often each occurs there."""
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def align(tokenizers: TokenizerPair, texts: list[str]) -> dict[str, np.ndarray | list[str]]:
    """Groups and linked id pairs of each text, as arrays over all texts."""
    coded = [tokenizers.encode(t) for t in texts]
    n_a, n_b = (np.array([len(c[i]) for c in coded]) for i in (0, 1))
    a, b = (np.concatenate([c[i] for c in coded]).astype(np.int64) for i in (0, 1))
    a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
    a_cut, b_cut = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
    a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
    text_of = np.repeat(np.arange(len(texts)), n_a)[a_cut]  # text of each group
    links = np.bincount(a_group) * np.bincount(b_group)

    # Digest of the ids by group: A's ids of a group, then B's.
    opening = lambda group: np.r_[True, group[1:] != group[:-1]][:len(group)]
    codes = np.r_[a + tokenizers.n_ids * opening(a_group), b + 2 * tokenizers.n_ids * opening(b_group)]
    codes = codes[np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")]
    ends = np.cumsum(n_a + n_b)
    groups = ["" if not n else hashlib.sha256("".join(map(
        tokenizers.written.__getitem__, codes[end - n:end].tolist()))[1:].encode()).hexdigest()
        for n, end in zip((n_a + n_b).tolist(), ends.tolist())]

    # Linked pairs: each distinct A id of a group with each distinct B id of it.
    group, a_id, a_times = _distinct(a_group, a)
    b_of, b_id, b_times = _distinct(b_group, b)
    partners = np.bincount(b_of, minlength=len(links))
    width = partners[group]
    left = np.repeat(np.arange(len(group)), width)
    right = (np.cumsum(partners) - partners)[group][left] + np.arange(len(left)) - (np.cumsum(width) - width)[left]
    pairs, place = np.unique(a_id[left] << 32 | b_id[right], return_inverse=True)
    entries, inverse = np.unique(text_of[group[left]] * max(len(pairs), 1) + place, return_inverse=True)
    times = np.bincount(inverse, a_times[left] * b_times[right], len(entries)).astype(np.int64)
    text, entry = np.divmod(entries, max(len(pairs), 1))
    count = lambda of, weights=None: np.bincount(of, weights, len(texts)).astype(np.int64)
    return {"groups": groups, "n_a": n_a, "n_b": n_b, "n_groups": count(text_of), "n_links": count(text_of, links),
            "n_entries": count(text), "entries": entry, "times": times, "pairs": pairs}


def _packets(a_path: str, b_path: str, packet_chars: int):
    """Tokenise and align distinct texts, many to a packet."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_pair(a_path, b_path)
        number = TaskContext.get().partitionId() << 32
        rows, size = [], 0

        def packet() -> pa.RecordBatch:
            keys, texts, copies = zip(*rows)
            found = align(tokenizers, texts)
            weights = np.repeat(np.array(copies, np.int64), found["n_entries"])
            documents = np.bincount(found["entries"], weights, len(found["pairs"])).astype(np.int64)
            binary = [found[c].astype(np.int64).tobytes() for c in (*MEASURES, "n_entries")]
            binary += [found[c].astype(np.uint32).tobytes() for c in ("entries", "times")]
            binary += [found["pairs"].tobytes(), documents.tobytes()]
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([keys], pa.list_(pa.binary())), pa.array([found["groups"]], pa.list_(pa.string())),
                 *[pa.array([x], pa.binary()) for x in binary]],
                ["packet", "keys", "groups", *MEASURES, "n_entries", "entries", "times", "pairs", "documents"])

        for batch in batches:
            for key, text, copies in zip(*batch.columns):
                rows.append((key.as_py(), text.as_py(), copies.as_py()))
                size += len(rows[-1][1])
                if size >= packet_chars:
                    yield packet()
                    rows, size, number = [], 0, number + 1
        if rows:
            yield packet()

    return pack


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each pair of a packet, with the number of its documents that hold it."""
    for batch in batches:
        for packet, pairs, documents in zip(*batch.columns):
            pairs, documents = (np.frombuffer(x.as_py(), np.int64) for x in (pairs, documents))
            for at in range(0, len(pairs), 50_000):
                part = slice(at, at + 50_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs[part]), packet.as_py())), pa.array(pairs[part]), pa.array(documents[part])],
                    ["packet", "pair", "documents"])


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measures of every text, from its packet and the counts of the packet's pairs, in the order of the pairs."""
    for batch in batches:
        for row in range(batch.num_rows):
            get = lambda name, kind=np.int64: np.frombuffer(batch[name][row].as_py(), kind)
            counts = batch["counts"][row].values
            documents, best = (counts.field(c).to_numpy(zero_copy_only=False) for c in ("documents", "best"))
            entries, times, n_entries = get("entries", np.uint32), get("times", np.uint32).astype(np.int64), get("n_entries")
            before = np.r_[0, np.cumsum(n_entries)]
            total = lambda x: np.diff(np.r_[0, np.cumsum(x)][before])
            columns = [batch["keys"][row].values, *[pa.array(get(c)) for c in MEASURES],
                       pa.array(total(times * best[entries])), pa.array(total(times * documents[entries])),
                       batch["groups"][row].values]
            yield pa.RecordBatch.from_arrays(columns, ["key", *MEASURES, "n_best", "count_sum", "groups_sha256"])


def align_documents(spark: SparkSession, docs: DataFrame, a_path: str | None = None, b_path: str | None = None,
                    packet_chars: int = PACKET_CHARS) -> DataFrame:
    """How the tokens of two tokenizers correspond in every row of ``docs`` (``doc_id``, ``text``).

    A is a byte-level BPE file that reads each text after a space, B a piece model
    that adds the space itself; they default to ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.  Names of
    special tokens inside a text are ordinary text.

    Returns ``doc_id``; the tokens ``n_a`` and ``n_b``; ``n_groups``; ``n_links``,
    the linked token pairs; ``n_best``, those whose ids are linked in as many
    documents as any partner of their A id; ``count_sum``, these numbers of
    documents added up over all links; and ``groups_sha256``, a digest of the ids
    by group.  A text that is NULL or empty, or that a tokenizer changes, has
    zeros and no digest.  Repeated rows count each, an empty table gives no
    rows, and other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = a_path or os.path.join(folder, "byte_bpe_50k.json"), b_path or os.path.join(folder, "piece_bpe_32k.model")
    digest = F.unhex(F.sha2(F.col("text"), 256))
    distinct = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    packets = stored(distinct.select(digest.alias("key"), "text", "copies").mapInArrow(_packets(*paths, packet_chars), PACKET),
                     spark, "aligned-texts")

    requests = packets.select("packet", "pairs", "documents").mapInArrow(_requests, "packet long, pair long, documents long")
    counts = requests.groupBy("pair").agg(F.sum("documents").alias("documents"))
    partners = Window.partitionBy(F.shiftright("pair", 32))  # at most as many as B has ids
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(partners))
    answers = requests.select("packet", "pair").join(counts, "pair").groupBy("packet").agg(
        F.sort_array(F.collect_list(F.struct("pair", "documents", "best"))).alias("counts"))
    measured = packets.drop("pairs", "documents").join(answers, "packet", "left").mapInArrow(
        _measures, "key binary, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                   "groups_sha256 string")
    names = [*MEASURES, "n_best", "count_sum"]
    return (docs.select(F.col("doc_id").cast("long"), digest.alias("key")).join(measured, "key", "left")
            .select("doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in names],
                    F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))
