"""Top-k search against all inner products."""

from __future__ import annotations

import math
import random

import pytest

from flightdeck.llm import ball_tree


def plain_top(rows, every, k):
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in rows
               if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, a in vectors.items():
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items()
                            if i != q and len(b) == len(a))
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return out


@pytest.mark.parametrize("shard_rows", [16_384, 150])
def test_equals_all_pairs(spark, shard_rows):
    rng = random.Random(4)
    rows = []
    for i in range(900):
        centre = i % 7 - 3
        rows.append((i, [0.25 * centre + rng.randrange(-8, 8) / 16 for _ in range(6)]))
    rows += [(1000 + i, [0.5] * 6) for i in range(300)]
    rows += [(1300, None), (1310, []), (1320, [None] * 6), (1330, [math.nan] * 6), (1340, [math.inf] * 6),
             (1350, [1.0, 2.0]), (1351, [1.0, 2.5]), (-10, [0.1] * 6), (None, [0.1] * 6)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    got = ball_tree.top_k(spark, df, every=10, k=10, shard_rows=shard_rows)
    assert {tuple(r) for r in got.collect()} == plain_top(rows, 10, 10)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in ball_tree.top_k(spark, df).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert ball_tree.top_k(spark, df.limit(0)).count() == 0
