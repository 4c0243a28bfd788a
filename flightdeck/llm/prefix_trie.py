"""What conversations share: a trie of their turns, and the text that prefixes save.

Conversations that start with the same turns share a node of the trie for each
of these turns.  A model that keeps what it computed for a prefix reads a shared
turn once, so every further conversation in a node saves that turn's text.

Equal conversations are first reduced to one sequence with a count.  The
sequences are then sorted and cut into ranges of even size.  Each range becomes a
trie of its own, written as balanced parentheses: the closing parenthesis of a
node delimits its subtree, and sums over the nodes before either end give the
subtree's leaves and savings.  Only nodes on the path between two neighbouring
ranges occur in both.  The range in which such a node starts owns it, and the
others add their share, so no node is counted twice however many ranges it spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.parentheses import BalancedParentheses
from flightdeck.llm.words import stored
from flightdeck.operators.joins import join_checked

RANGE_TURNS = 500_000
IDS_PER_CHUNK = 2000
# A turn in a sequence: 16 bytes of its digest, then the length of its text.
TURN_BYTES = 20

NODE = ("owner int, parent_owner int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string")
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Distinct sequences of turns with their conversations.

    Returns ``path`` (the turns' records in order), ``conv_id`` (the smallest),
    ``n_convs`` and ``ends_sha256``, a digest of all conversations' ids.  The ids
    of equal conversations are joined in chunks, which one task reads in order.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    record = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", record.alias("record")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["at"].dataType).alias("at")))
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(
        F.transform(F.sort_array(F.collect_list("at")), lambda t: t.record), "")).alias("path"))
    chunks = whole.groupBy("path", F.expr(f"conv_id div {IDS_PER_CHUNK}").alias("chunk")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    placed = chunks.drop("chunk").repartition("path").sortWithinPartitions("path", "conv_id")
    return placed.mapInArrow(_join_chunks, "path binary, conv_id long, n_convs long, ends_sha256 string")


def _join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence from its chunks, which follow each other in order of their ids."""
    names = ["path", "conv_id", "n_convs", "ends_sha256"]
    last = None
    for batch in batches:
        done = []
        for path, conv_id, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if last and last[0] == path:
                last[2] += n
                last[3].update(b"," + ids.encode())
            else:
                done.append(last)
                last = [path, conv_id, n, hashlib.sha256(ids.encode())]
        yield _finished(done, names)
    yield _finished([last], names)


def _finished(rows: list, names: list[str]) -> pa.RecordBatch:
    rows = [(*r[:3], r[3].hexdigest()) for r in rows if r]
    kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def _shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two sequences have in common from the start."""
    n = min(len(a), len(b))
    x, y = (np.frombuffer(s, np.uint8, n).reshape(-1, TURN_BYTES) for s in (a, b))
    differ = (x != y).any(axis=1)
    return int(differ.argmax()) if differ.any() else n // TURN_BYTES


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every range: turns its start shares with the end of the range before, and with its own end."""
    before = None
    for batch in batches:
        rows = []
        for part, first, last in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append((part, -1 if before is None else _shared_turns(before, first), _shared_turns(first, last)))
            before = last
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in columns], ["part", "shared", "through"])


def _lowest_in_ranges(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Minimum of ``values[start:end]`` for every pair of bounds, from minima over powers of two."""
    levels = [values]
    while 2 << len(levels) - 1 <= len(values):
        half = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    level = np.frexp(end - start)[1] - 1
    out = np.empty(len(start), values.dtype)
    for i, lowest in enumerate(levels):
        at = np.flatnonzero(level == i)
        out[at] = np.minimum(lowest[start[at]], lowest[end[at] - (1 << i)])
    return out


def _owners(borders: list[tuple[int, int]], i: int, depth: int) -> list[int]:
    """For depths 0 to ``depth`` on the last path of range ``i``: the range in which the node starts."""
    out = []
    for d in range(depth, -1, -1):
        while min(borders[i]) >= d:
            i -= 1
        out.append(i)
    return out[::-1]


def range_nodes(paths: list[bytes], conv_ids: np.ndarray, counts: np.ndarray, ends: list[str],
                borders: list[tuple[int, int]] = [(-1, 0)], part: int = 0) -> dict[str, np.ndarray]:
    """The trie of one range of sequences, which are distinct and sorted; one entry per node.

    Nodes that reach into other ranges have an ``owner`` and hold this range's share.
    """
    records = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, TURN_BYTES)
    lengths = np.array([len(p) // TURN_BYTES for p in paths])
    starts = np.r_[0, np.cumsum(lengths)]
    sequence = np.repeat(np.arange(len(paths)), lengths)
    depth = np.arange(len(records)) - starts[sequence]
    # A turn opens a node unless it and all turns before it equal those of the sequence before.
    earlier = np.r_[0, lengths[:-1]][sequence]
    previous = np.r_[0, starts[:-2]][sequence] + depth if len(paths) else depth
    comparable = np.flatnonzero((sequence > 0) & (depth < earlier))
    equal = np.zeros(len(records), bool)
    equal[comparable] = (records[comparable] == records[previous[comparable]]).all(axis=1)
    common = lengths.copy()
    differ = np.flatnonzero(~equal)
    np.minimum.at(common, sequence[differ], depth[differ])

    opened = depth >= common[sequence]
    closed = np.r_[0, lengths[:-1]] - common
    closed[0] = 0
    runs = np.r_[1, np.stack([closed, lengths - common], axis=1).ravel(), lengths[-1] + 1]
    bits = np.repeat(np.r_[1, np.tile([0, 1], len(paths)), 0], runs).astype(np.uint8)
    opens = np.flatnonzero(bits)
    closes = BalancedParentheses(bits).find_close(opens)

    n = len(opens)
    node = np.arange(n)
    after = node + (closes - opens + 1) // 2  # first node behind the subtree
    depth = np.r_[0, depth[opened] + 1]
    size = np.r_[0, records[opened][:, 16:].copy().view(">u4").ravel().astype(np.int64)]
    first = np.r_[0, sequence[opened]]
    begin = 1 + np.r_[0, np.cumsum(closed + lengths - common)]
    behind = np.searchsorted(begin, closes, side="right") - 1  # the sequence that leaves the node
    by_depth = np.argsort(depth, kind="stable")
    keys = depth[by_depth] * n + node[by_depth]
    parent = by_depth[np.searchsorted(keys, (depth - 1) * n + node) - 1]

    shared, (next_shared, *_) = borders[part][0], borders[part + 1] if part + 1 < len(borders) else (-1, 0)
    path_to = lambda i, deep: np.flatnonzero((first <= i) & (i < behind) & (depth <= deep))
    continued, reaching = path_to(0, shared), path_to(len(paths) - 1, next_shared)
    owner = np.full(n, -1)
    if len(continued):
        owner[continued] = _owners(borders, part - 1, shared)
    if len(reaching):
        owner[reaching] = _owners(borders, part, next_shared)
    owned = np.ones(n, np.int64)
    owned[continued] = 0

    before = lambda values: np.r_[0, np.cumsum(values)]
    within = lambda values: before(values)[after] - before(values)[node]
    total = before(counts)
    n_convs = total[behind] - total[first]
    leaf = closes == opens + 1
    leaf[reaching[depth[reaching] == lengths[-1]]] &= next_shared < lengths[-1]
    lowest = _lowest_in_ranges(conv_ids, first, behind)
    end_node = np.full(len(paths), 0)
    end_node[:] = np.searchsorted(opens, begin[1:] - 1, side="right") - 1
    ends_at = np.full(n, None, object)
    ends_at[end_node] = ends
    return {"owner": owner, "parent_owner": np.where(depth > 0, owner[parent], -1), "depth": depth, "conv_id": lowest,
            "parent_conv_id": np.where(depth > 0, lowest[parent], -1), "n_convs": n_convs,
            "n_children": np.bincount(parent[1:], owned[1:], n).astype(np.int64), "n_leaves": within(leaf),
            "saved_tokens": within((n_convs - owned) * size), "ends_sha256": ends_at}


def _encode_range(borders: dict[int, tuple[int, int]]):
    """Nodes of one range, from the rows of its sequences."""
    numbers = {part: i for i, part in enumerate(sorted(borders))}
    ordered = [borders[part] for part in sorted(borders)]

    def encode(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table["path"]))
        nodes = range_nodes(table["path"].to_pylist(), table["conv_id"].to_numpy(), table["n_convs"].to_numpy(),
                            table["ends_sha256"].to_pylist(), ordered, numbers[table["part"][0].as_py()])
        missing = {"owner": nodes["owner"] < 0, "parent_owner": nodes["parent_owner"] < 0, "parent_conv_id": nodes["depth"] == 0}
        kinds = {"owner": pa.int32(), "parent_owner": pa.int32(), "ends_sha256": pa.string()}
        return pa.table({c: pa.array(v, kinds.get(c, pa.int64()), mask=missing.get(c), from_pandas=True)
                         for c, v in nodes.items()})

    return encode


def prefix_savings(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None,
                   range_turns: int = RANGE_TURNS) -> DataFrame:
    """Every node of the trie of conversations with what its prefix saves.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's
    turns are read in the order of ``turn``, NULL first, and a NULL role or text
    is empty.  Turns that share their number count each, in an order that
    depends on their content alone.  ``conversations`` may name further ``conv_id``
    that have no turns.  Rows without a ``conv_id`` are left out, other columns
    are ignored, and empty tables give no rows.

    Returns per node: ``conv_id``, its smallest conversation; ``depth`` in turns;
    ``parent_conv_id`` (NULL for the root); ``n_convs``; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree; ``saved_tokens``, the bytes of
    text in its subtree that all but the first conversation of each node save; and
    ``ends_sha256``, a digest of the ids of conversations that end there.

    A conversation is held as one row of 20 bytes per turn.
    """
    whole = stored(sequences(turns, conversations), spark, "sequences")
    n_turns = whole.agg(F.coalesce(F.sum(F.octet_length("path")), F.lit(0))).first()[0] // TURN_BYTES
    parts = stored(whole.repartitionByRange(n_turns // range_turns + 1, "path")
                   .withColumn("part", F.spark_partition_id()), spark, "sequence-ranges")
    edges = parts.groupBy("part").agg(F.min("path"), F.max("path")).coalesce(1).sortWithinPartitions("part")
    borders = {r.part: (r.shared, r.through)
               for r in edges.mapInArrow(_borders, "part int, shared int, through int").collect()}
    nodes = stored(parts.groupBy("part").applyInArrow(_encode_range(borders), NODE), spark, "trie-nodes")

    spine = nodes.where("owner IS NOT NULL").groupBy("owner", "depth").agg(
        F.max("parent_owner").alias("parent_owner"), F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in SUMS],
        F.max("ends_sha256").alias("ends_sha256"))
    spine = stored(spine.select(*nodes.columns), spark, "trie-spine")
    merged = nodes.where("owner IS NULL").union(spine)
    parents = spine.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"),
                           F.col("conv_id").alias("merged_parent"))
    below = join_checked(merged.where("parent_owner IS NOT NULL"), parents, ["parent_owner", "depth"], "left",
                         small_rows=spine.count()).withColumn("parent_conv_id", F.col("merged_parent"))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return merged.where("parent_owner IS NULL").select(*names, ends).union(below.select(*names, ends))
