"""Packing: token ids against the tokenizer library, and whole, gapless sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from flightdeck.llm import packing

ODD = [None, "", " ", "a", "two  spaces", "three   spaces here", " lead", "trail ", "tab\t x \n\n y \n", "a \nb",
       "it's we'll I'M", "naïve café — 東京 2024", "x<|endoftext|> y <|endoftext|>", "  nbsp  wide",
       "word " * 5000, "w" * 9000, "1234567 89,0.1", "é 👩‍👩‍👧 ok"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_library(path):
    mine, theirs = packing.load_tokenizer(path), Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = [t for t in ODD if t] + ["".join(rng.choices(" \n\taé'sB1,.", k=60)) for _ in range(500)]
    for text in texts:
        assert np.frombuffer(mine(text), np.uint32).tolist() == theirs.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("blank", [" ", "\t", "\n", "\u3000"])
def test_very_long_blanks(path, blank):
    text = "a" + blank * 1_000_000 + "b" + blank * 49_999 + " c"
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.load_tokenizer(path)(text), np.uint32).tolist() == ids


def test_best_fit_is_whole_and_tight():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 2000)
    bins = packing.best_fit(lengths, 100)
    assert sorted(i for b in bins for i in b) == list(range(2000))
    assert max(lengths[b].sum() for b in bins) <= 100
    assert len(bins) <= 1.02 * lengths.sum() / 100 + 1


@pytest.mark.parametrize("per_task", [50_000, 40])
def test_sequences_hold_every_token_once(spark, path, per_task):
    rng = random.Random(2)
    texts = ODD + ["tok " * rng.randrange(1, 900) for _ in range(300)] + ["same text"] * 5
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    parts = packing.pieces(docs, path, 512)
    got = packing.pack(spark, parts, 512, items_per_task=per_task).collect()
    theirs = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows:
        ids = np.array([*theirs.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at:at + r.length].tobytes()))
            assert r.length == 512 or k == 0
            at += r.length
        assert at == len(ids)
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 512
    assert len(by_sequence) <= 1.05 * sum(r.length for r in got) / 512 + 2


def test_repeated_rows_and_empty_table(spark, path):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    assert packing.pack_documents(spark, docs, path).count() == 3
    assert packing.pack_documents(spark, docs.limit(0), path).count() == 0
