"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has a 1 in each bit that is set in over half of the 64-bit hashes
of a document's shingles.  Documents are linked when their fingerprints differ
in at most ``max_bits`` bits, and linked documents form a component.

The join never compares all pairs.  A fingerprint is cut into blocks; two that
differ in at most three bits agree in at least one of four blocks, and, in what
remains, in at least one of four smaller blocks.  Fingerprints that share such a
pair of blocks meet in one task, which walks their binary trie: two nodes are
visited together, differing bits add up, and a pair of nodes is left as soon as
the bits exceed the budget or all its fingerprints are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flightdeck.llm.components import connected_components
from flightdeck.llm.words import stored

SEED = 42
_PIECE = 1 << 16
_FRONTIER = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text's word shingles, A-Z lower-cased; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    end = np.cumsum(size) - 1
    start = end - size + 1
    k = min(shingle_words, len(words))
    start, end = start[:len(words) - k + 1].tolist(), end[k - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(start), _PIECE):
        hashes = np.array([xxh64_intdigest(joined[s:e], SEED)
                           for s, e in zip(start[i:i + _PIECE], end[i:i + _PIECE])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(start)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row of ``docs``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                               np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        scan, "doc_id long, bits long")


def _layouts(max_bits: int) -> list[tuple[int, list[int]]]:
    """Bit orders that bring each pair of blocks to the front, with the pair's width."""
    parts = max_bits + 1
    out = []
    for block in np.array_split(np.arange(64), parts):
        rest = np.setdiff1d(np.arange(64), block)
        for inner in np.array_split(rest, parts):
            tail = np.setdiff1d(rest, inner)
            out.append((len(block) + len(inner), [*block, *inner, *tail]))
    return out


def _reorder(bits: np.ndarray, order: list[int]) -> np.ndarray:
    """Move bit ``order[i]`` (0 is the highest) of every fingerprint to place ``i``.

    Runs of neighbouring bits move together.
    """
    out = np.zeros_like(bits)
    i = 0
    while i < 64:
        n = 1
        while i + n < 64 and order[i + n] == order[i] + n:
            n += 1
        part = bits << np.uint64(order[i]) >> np.uint64(64 - n)
        out |= part << np.uint64(64 - i - n)
        i += n
    return out


def _roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """Smallest connected index for each of ``n`` nodes, given links ``a``-``b``."""
    root = np.arange(n) if root is None else root
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def trie_links(keys: np.ndarray, prefix: int, max_bits: int) -> np.ndarray:
    """Connect sorted distinct 64-bit ``keys`` that share ``prefix`` bits and differ in few others.

    Returns for each key the smallest index it is connected to.
    """
    n = len(keys)
    root = np.arange(n)
    if n < 2:
        return root
    # Keys one bit apart are found by search; what they connect prunes the walk below.
    for bit in range(64 - prefix if max_bits else 0):
        other = keys ^ np.uint64(1 << bit)
        at = np.minimum(np.searchsorted(keys, other), n - 1)
        hit = np.flatnonzero((keys[at] == other) & (other > keys))
        root = _roots(n, hit, at[hit], root)
    heads = np.flatnonzero(np.r_[True, keys[1:] >> np.uint64(64 - prefix) != keys[:-1] >> np.uint64(64 - prefix)])
    tails = np.r_[heads[1:], n]
    many = tails - heads > 1
    heads, tails = heads[many], tails[many]
    # A pair of trie nodes: two ranges of keys, the level below them, and the bits that differ so far.
    waiting = [(prefix, heads, tails, heads, tails, np.zeros(len(heads), np.int8))]
    while waiting:
        level, a, a_end, b, b_end, bits = waiting.pop()
        # Leave pairs of nodes whose keys all belong to one component.
        change = np.r_[0, np.cumsum(root[1:] != root[:-1])]
        one = (change[a_end - 1] == change[a]) & (change[b_end - 1] == change[b]) & (root[a] == root[b])
        a, a_end, b, b_end, bits = (x[~one] for x in (a, a_end, b, b_end, bits))
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            sa, sb = a[single], b[single]
            near = np.bitwise_count(keys[sa] ^ keys[sb]) <= max_bits
            root = _roots(n, sa[near], sb[near], root)
            a, a_end, b, b_end, bits = (x[~single] for x in (a, a_end, b, b_end, bits))
        if not len(a) or level == 64:
            continue
        if len(a) > _FRONTIER:
            half = len(a) // 2
            waiting += [(level, a[half:], a_end[half:], b[half:], b_end[half:], bits[half:]),
                        (level, a[:half], a_end[:half], b[:half], b_end[:half], bits[:half])]
            continue
        one_bit = np.uint64(1 << (63 - level))
        above = ~np.uint64(2 * int(one_bit) - 1) if level else np.uint64(0)
        a_mid = np.clip(np.searchsorted(keys, keys[a] & above | one_bit), a, a_end)
        b_mid = np.clip(np.searchsorted(keys, keys[b] & above | one_bit), b, b_end)
        cross = a != b
        lower = [(a, a_mid, b, b_mid, bits), (a_mid, a_end, b_mid, b_end, bits),
                 (a, a_mid, b_mid, b_end, bits + 1),
                 tuple(x[cross] for x in (a_mid, a_end, b, b_mid, bits + 1))]
        a, a_end, b, b_end, bits = (np.concatenate(x) for x in zip(*lower))
        stays = (a < a_end) & (b < b_end) & (bits <= max_bits)
        waiting.append((level + 1, *(x[stays] for x in (a, a_end, b, b_end, bits))))
    return root


def near_links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect fingerprints at most ``max_bits`` bits apart.

    ``fps`` has distinct ``bits`` and a distinct node id ``rep``.  The links span
    each connected set that a task finds instead of listing its pairs.
    """
    layouts = _layouts(max_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy().view(np.uint64)
            for i, (width, order) in enumerate(layouts):
                moved = _reorder(bits, order)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bits), i, np.int32)),
                     pa.array((moved >> np.uint64(64 - width)).view(np.int64)),
                     pa.array(moved.view(np.int64)), batch.column(1)], ["layout", "head", "moved", "rep"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(2).to_numpy().view(np.uint64), b.column(3).to_numpy())
                 for b in batches if b.num_rows]
        if not parts:
            return
        layout, moved, rep = (np.concatenate(x) for x in zip(*parts))
        for i, (width, _) in enumerate(layouts):
            at = np.flatnonzero(layout == i)
            at = at[np.argsort(moved[at])]
            root = trie_links(moved[at], width, max_bits)
            linked = np.flatnonzero(root != np.arange(len(at)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(rep[at[linked]]), pa.array(rep[at[root[linked]]])],
                                                 ["a", "b"])

    return (fps.select("bits", "rep").mapInArrow(spread, "layout int, head long, moved long, rep long")
            .repartition("layout", "head").mapInArrow(join, "a long, b long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Fingerprint and component of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest ``doc_id`` reachable over links.
    NULL, empty and blank texts have fingerprint zero and are linked like others.
    Repeated rows stay.  Other columns of ``docs`` are ignored.  A NULL
    ``doc_id`` never names a component; a component of such rows only has NULL.
    """
    marked = stored(fingerprints(docs, shingle_words), spark, "fingerprints")
    reps = marked.groupBy("bits").agg(F.min("doc_id").alias("rep"))
    links = near_links(reps.where("rep IS NOT NULL"), max_bits)
    joined = connected_components(spark, links)
    of_bits = reps.join(joined, reps.rep == joined.node, "left").select(
        "bits", F.coalesce("component", "rep").alias("component_id"))
    return marked.join(of_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def distinct_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """One document of every component, the one with the smallest ``doc_id``, with all its columns.

    Rows that share a ``doc_id`` are one document.  Rows without one can't be
    told apart from others and stay.
    """
    first = near_duplicates(spark, docs, **options).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, docs.doc_id.cast("long") == first.doc_id, "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id IS NULL"))
