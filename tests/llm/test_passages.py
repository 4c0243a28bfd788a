"""Removal of repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from flightdeck.llm import passages
from flightdeck.llm.rolling import sliding_minimum, word_hashes


def plain_result(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (doc_id, _), w in zip(rows, words):
        for i in range(len(w) - size + 1):
            key = tuple(w[i:i + size])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - size + 1) if doc_id is not None and first[tuple(w[i:i + size])] < doc_id
                for j in range(i, i + size)}
        out.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=repr)


def made_up_rows(seed):
    rng = random.Random(seed)
    new = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    shared = [new(n) for n in (49, 50, 51, 75, 130, 400)] + [["same"] * 70, ["a", "b"] * 60]
    docs = []
    for i in range(200):
        words = new(rng.randrange(80))
        for _ in range(rng.randrange(4)):
            part = list(rng.choice(shared))
            if rng.random() < 0.5:  # a changed word, or only a part of the passage
                part[rng.randrange(len(part))] = "changed"
            words += part[rng.randrange(3):] + new(rng.randrange(60))
        docs.append(words)
    docs += [list(d) for d in rng.sample(docs, 30)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(w)) for i, w in zip(rng.sample(range(1000), len(docs)), docs)]
    return rows + [(2000, None), (2001, ""), (2002, " \n"), (None, rows[3][1]), rows[5], (rows[6][0], rows[7][1]),
                   (2003, "same " * 30_000), (2004, "é\xa0x " * 60)]


@pytest.mark.parametrize("options", [{}, {"shard_words": 300, "visits": 5}])
def test_result_equals_comparing_all_windows(spark, options):
    rows = made_up_rows(len(options))
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, spans int, text_key int")
    got = passages.without_repeats(spark, docs.repartition(6), **options)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_result(rows, 50)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passages.without_repeats(spark, docs).count() == 0


def test_rolling_values():
    hashes, counts = word_hashes([b"a b\x0ba", b"", b" \n", "é a".encode()])
    assert counts.tolist() == [3, 0, 0, 2]
    assert hashes[0] == hashes[2] == hashes[4] and len(set(hashes.tolist())) == 3
    values = np.random.default_rng(1).integers(0, 99, 80)
    for width in (1, 2, 7, 31, 80):
        want = np.lib.stride_tricks.sliding_window_view(values, width).min(axis=1)
        assert (sliding_minimum(values, width) == want).all()
