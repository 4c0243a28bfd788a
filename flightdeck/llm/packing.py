"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents become token ids and an end token.  Longer ones than a sequence are
cut: their first piece holds the remainder, all others fill a sequence alone.
The remaining pieces are packed in rounds.  In each, every task packs its share
best-fit, largest first, and closes sequences that are nearly full.  Sequences
with more room go on as items of the next round, dealt out anew over fewer
tasks, where they meet other partners.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightdeck.llm.words import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Blanks in a row from here on go to the tokenizer library, as the split pattern runs out of stack on them.
LONG_BLANKS = re.compile(r"\s{50000}")
CACHED_WORDS = 400_000
ITEMS_PER_TASK = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
BINS = ("used int, doc_id array<long>, piece array<int>, start array<long>, length array<long>, "
        "ids_crc32 array<long>, offset array<long>")


class WordCachedTokenizer:
    """Token ids of a byte-level BPE file, remembering the ids of frequent words.

    The split pattern never joins what a single space separates, so a text's ids
    are the ids of its space-led parts, one after the other.  Texts with two
    spaces in a row are encoded in one go, as there the pattern looks ahead.
    Without ``specials``, the names of special tokens are ordinary text.
    """

    def __init__(self, path: str, specials: bool = True):
        self._path, self._specials = path, specials
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._encode = partial(encoding.encode, allowed_special="all") if specials else encoding.encode_ordinary
        self.token_bytes = {i: token for token, i in ranks.items()} | {i: name.encode() for name, i in special.items()}
        self._ids: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = np.array(self._encode(part), np.uint32).tobytes()
        if len(part) < 40 and len(self._ids) < CACHED_WORDS:
            self._ids[part] = ids
        return ids

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.encode_special_tokens = not self._specials
        return tokenizer

    def __call__(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers."""
        if len(text) >= 50_000 and LONG_BLANKS.search(text):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
        if "  " in text:
            return np.array(self._encode(text), np.uint32).tobytes()
        first, *rest = text.split(" ")
        get, new = self._ids.get, self._part
        out = [new(first)] if first else []
        for word in rest:
            part = " " + word
            out.append(get(part) or new(part))
        return b"".join(out)


def _byte_letters() -> dict[str, int]:
    """Byte that each letter of a byte-level BPE vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    from code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def load_tokenizer(path: str, specials: bool = True) -> WordCachedTokenizer:
    return WordCachedTokenizer(path, specials)


def cut(ids: np.ndarray, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than ``size``."""
    first = len(ids) % size or min(size, len(ids))
    return [(0, first)] + [(at, size) for at in range(first, len(ids), size)]


def pieces(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``size`` tokens of every row of ``docs``; a NULL text is empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer_path)
        end = np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encode(text.as_py() or "") + end, np.uint32)
                rows += [(doc_id, i, start, n, zlib.crc32(ids[start:start + n]))
                         for i, (start, n) in enumerate(cut(ids, size))]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Put items into as few bins of ``size`` as best-fit-decreasing finds; lists of item indexes.

    An item goes to the bin with the least room that still holds it.  Open bins
    are kept by their room, and one integer marks which amounts occur.
    """
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0
    bins: list[list[int]] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            k = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
            bins[k].append(i)
        else:
            room, k = size, len(bins)
            bins.append([i])
        left = room - n
        if left:
            open_bins[left].append(k)
            rooms |= 1 << left
    return bins


def _pack_bins(size: int):
    """Pack the partially filled bins of a task into fewer ones."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        table = table.combine_chunks()
        used = table.column("used").to_numpy()
        groups = best_fit(used, size)
        order = np.concatenate([np.array(g) for g in groups])
        lists = table.take(pa.array(order))
        per_item = np.diff(lists.column("length").combine_chunks().offsets.to_numpy())
        items = np.fromiter(map(len, groups), np.int64, len(groups))
        first_item = np.r_[0, np.cumsum(items)]
        first_piece = np.r_[0, np.cumsum(per_item)][first_item]
        offsets = pa.array(first_piece.astype(np.int32))
        flat = {c: lists.column(c).combine_chunks().flatten() for c in
                ("doc_id", "piece", "start", "length", "ids_crc32")}
        n = flat["length"].to_numpy()
        at = np.r_[0, np.cumsum(n)]
        flat["offset"] = pa.array(at[:-1] - np.repeat(at[first_piece[:-1]], np.diff(first_piece)))
        total = np.add.reduceat(used[order], first_item[:-1]).astype(np.int32)
        out = pa.RecordBatch.from_arrays(
            [pa.array(total), *(pa.ListArray.from_arrays(offsets, v) for v in flat.values())],
            ["used", *flat])
        for i in range(0, out.num_rows, 5000):
            yield out.slice(i, 5000)

    return pack


def pack(spark: SparkSession, parts: DataFrame, size: int = 2048, nearly_full: float = 0.995,
         items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Assign every piece of ``parts`` to a sequence of at most ``size`` tokens.

    Adds ``sequence_id`` (a number per sequence) and ``offset`` (the piece's place
    in it, without gaps).  No task packs more than about ``items_per_task``
    items; rounds end when the open sequences fit one task or a round saves
    under one in two hundred of them.
    """
    full = parts.where(F.col("length") >= size)
    bins = parts.where(F.col("length") < size).select(
        F.col("length").cast("int").alias("used"),
        *[F.array(c).alias(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")],
        F.array(F.lit(0).cast("long")).alias("offset"))
    done = full.select(F.col("length").cast("int").alias("used"),
                       *[F.array(c).alias(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")],
                       F.array(F.lit(0).cast("long")).alias("offset"))
    waiting = bins.count()
    turn = 0
    while waiting:
        tasks = -(-waiting // items_per_task)
        key = F.pmod(F.xxhash64(F.lit(turn), F.col("doc_id")[0], F.col("piece")[0], "used"), F.lit(1 << 20))
        packed = stored(bins.repartition(tasks, key).mapInArrow(_pack_bins(size), BINS), spark, "sequences")
        open_bins = packed.where(F.col("used") < int(size * nearly_full))
        left = open_bins.count()
        if tasks == 1 or left > 0.995 * waiting:
            done = done.union(packed)
            break
        done = done.union(packed.where(F.col("used") >= int(size * nearly_full)))
        bins, waiting, turn = open_bins, left, turn + 1
    numbered = done.withColumn("sequence_id", F.monotonically_increasing_id())
    return numbered.select("sequence_id", F.inline(F.arrays_zip(
        "doc_id", "piece", "start", "length", "ids_crc32", "offset"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None,
                   size: int = 2048) -> DataFrame:
    """Pack all rows of ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens before it
    in its document), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset``.  A NULL or empty text is one
    piece that holds the end token.  Repeated rows are packed as often as they
    occur; an empty table gives no rows; other columns are ignored.
    ``tokenizer_path`` is a byte-level BPE file and defaults to
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark, stored(pieces(docs, path, size), spark, "pieces"), size)
