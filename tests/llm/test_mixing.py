"""Mixing: exact totals, per-document bounds, even order and repeatable runs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flightdeck.llm import mixing


def make_rows():
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randrange(400)), rng.choice(["b", "a", "é", None, "a", "a"])) for i in range(600)]
    return rows + [(900, None, "a"), (901, " \n", "empty only"), (902, "x y " * 9000, "b"), (3, "same id", "a"),
                   (3, "same id", "a")]


def test_targets_share_the_excess():
    got = mixing.targets([100, 1000, 0, 1000], [3, 1, 2, 3])
    assert got[0] == 200 and got[2] == 0
    assert sum(got) == pytest.approx(3150)
    assert got[3] == pytest.approx(2000) and got[1] == pytest.approx(950)


def test_mix_meets_targets(spark):
    docs = spark.createDataFrame([(*r, 5) for r in make_rows()], "doc_id long, text string, source string, size int")
    got = mixing.mixed_sizes(spark, docs, block_words=64).collect()
    again = mixing.mixed_sizes(spark, docs.repartition(5), block_words=64).collect()
    assert sorted(got) == sorted(again)
    rows = make_rows()
    assert len(got) == len(rows)
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, len((t or "").split())) for i, t, _ in rows)
    taken, target = {}, {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        key = (r.source_size, r.target)
        taken[key] = taken.get(key, 0) + r.taken
    assert all(abs(n - key[1]) <= 1 for key, n in taken.items())
    assert sum(key[1] for key in taken) == pytest.approx(1.5 * sum(r.size for r in got))


def test_any_stretch_keeps_the_weights(spark):
    shares = [0.5, 0.125, 0.375]
    rows = mixing.schedule(spark, shares, 3000).orderBy("slot").collect()
    seen = [0, 0, 0]
    for i, r in enumerate(rows):
        assert (r.slot, r.rank) == (i, seen[r.source_no])
        seen[r.source_no] += 1
        assert all(abs(n - s * (i + 1)) < 4 for n, s in zip(seen, shares))


def test_any_stretch_of_the_mixed_documents_keeps_the_weights(spark):
    docs = spark.createDataFrame([(i, "w " * (5 + i % 9), "abc"[i % 3]) for i in range(6000)],
                                 "doc_id long, text string, source string")
    sizes = mixing.mixed_sizes(spark, docs, block_words=64).collect()
    source = {r.doc_id: "abc"[r.doc_id % 3] for r in sizes}
    goal = {source[r.doc_id]: r.target for r in sizes}
    seen, order = dict.fromkeys("abc", 0), []
    for r in mixing.mixed_documents(spark, docs, block_words=64).collect():
        seen[r.source] += len(r.text.split())
        order.append(r.doc_id)
        total = sum(seen.values())
        assert all(abs(seen[s] - total * goal[s] / sum(goal.values())) < 5 * 64 for s in "abc")
    first = {r.doc_id: r.slots[0] for r in sizes if r.slots}
    met = [first[i] for i in dict.fromkeys(order)]
    assert met == sorted(met) and len(set(met)) > 500


def test_mixed_documents_hold_what_was_taken(spark):
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in make_rows()],
                                 "doc_id long, text string, source string, n_chars long")
    out = mixing.mixed_documents(spark, docs, block_words=64)
    assert out.columns == docs.columns
    sizes = mixing.mixed_sizes(spark, docs, block_words=64).groupBy("doc_id").agg(F.sum("taken")).collect()
    words = {}
    for r in out.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len((r.text or "").split())
    assert {k: v for k, v in words.items() if v} == {k: v for k, v in map(tuple, sizes) if v}
    assert {900, 901} <= set(words)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mixed_sizes(spark, docs).count() == 0
    blank = spark.createDataFrame([(1, None, None)], docs.schema)
    assert [tuple(r) for r in mixing.mixed_sizes(spark, blank).collect()] == [(1, 0, 0, 0.0, 0, [])]


def test_columns_of_any_name_are_kept(spark):
    names = ["row_id", "row_size", "slot", "begin", "words", "_row", "_size", "_slot", "size"]
    rows = [(i, f"w{i} " * 20, "a", *range(len(names))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    mixed = mixing.mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    assert {tuple(r)[3:] for r in mixed.collect()} == {tuple(range(len(names)))}
