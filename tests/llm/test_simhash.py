"""Near duplicates by fingerprint, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from flightdeck.llm import simhash


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits):
    root = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            for j in bits:
                if (bits[i] ^ bits[j]).bit_count() <= 3 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_trie_links_equal_all_pairs():
    rng = random.Random(7)
    centre = [rng.getrandbits(64) for _ in range(8)]
    keys = set()
    for _ in range(900):
        key = rng.choice(centre)
        for _ in range(rng.randrange(9)):
            key ^= 1 << rng.randrange(64)
        keys.add(key)
    keys = sorted(keys)
    want = plain_components(dict(enumerate(keys)))
    got = simhash.trie_links(np.array(keys, np.uint64), 0, 3)
    assert got.tolist() == [want[i] for i in range(len(keys))]


def test_documents_with_odd_rows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n\t", "One", "one", "Ünï cödé\x0btext here", "x " * 30_000]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([2, 3, 60, 400]))
        texts.append(" ".join(words))
        for _ in range(3):
            near = list(words)
            near[rng.randrange(len(near))] = "edited"
            texts.append("\n".join(near))
    rows = [(i * 3 + 1, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(spark, docs).collect()}
    bits = {i: plain_fingerprint(t) for i, t, _ in rows}
    root = plain_components(bits)
    assert got == {i: (f"{bits[i]:016x}", root[i]) for i in bits}
    assert len(set(root.values())) < len(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "only here")]
    got = simhash.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in got) == [(-1, -1), (-1, 5), (5, 5), (5, 5)]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
