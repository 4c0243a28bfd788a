"""Text scores: coding and counts against plain Python, and probabilities that sum to one."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from flightdeck.llm import ngram_model
from flightdeck.llm.elias_fano import EliasFano


@pytest.mark.parametrize("step", [1, 3, 1000, 10**7])
def test_elias_fano_returns_its_numbers(step):
    rng = np.random.default_rng(step)
    values = np.cumsum(rng.integers(0, step + 1, 5000)) + step
    assert (EliasFano(values)[np.arange(5000)] == values).all()


def test_tokens():
    texts = [b"The cat\x0bthe", b"", b" \n", "é É A a \0".encode()]
    hashes, doc = ngram_model.tokens(texts)
    assert doc.tolist() == [0, 0, 0, 0, 1, 2, 3, 3, 3, 3, 3, 3]
    assert hashes[0] == hashes[2] != hashes[1] and hashes[8] == hashes[9] and hashes[6] != hashes[7]
    assert (hashes == ngram_model.END).sum() == 4


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    word, context = rng.integers(0, 30, 3000), rng.integers(0, 6, 3000)
    counts = np.bincount(word, minlength=30)
    seen = np.bincount(context, minlength=6)
    v = ngram_model.Vocabulary(np.arange(5, dtype=np.uint64), seen[:5], 3000, 30, 3, 2)
    pairs, times = np.unique(word << 16 | context, return_counts=True)
    trie = ngram_model.PairTrie(np.arange(31, dtype=np.uint64), np.r_[counts, 0], pairs >> 16, pairs & 0xFFFF, times, v)
    for k in range(6):
        total = (10 ** trie.score(np.arange(31, dtype=np.uint64), np.full(31, k))).sum()
        assert abs(total - 1) < 0.002


@pytest.mark.parametrize("shard_tokens", [4_000_000, 3000])
def test_scores(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", shard_tokens)
    rng = random.Random(1)
    phrases = [" ".join(f"w{rng.randrange(3000)}" for _ in range(8)) for _ in range(100)]
    texts = [None, "", " ", "The the THE", "x" * 50_000, *[" ".join(rng.choices(phrases, k=9)) for _ in range(500)]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_known int")
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))}
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    c = Counter(w for i, words in enumerate(split) if not held[i] for w in words)
    n, v = sum(c.values()), len(c)
    got = {r.doc_id: r for r in ngram_model.score_texts(spark, docs).collect()}
    assert len(got) == len(texts)
    for i, words in enumerate(split):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[i], len(words), n)
        assert r.n_known == sum(c[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
    aside = [r for i, r in got.items() if held[i]]
    assert all(r.score < 0 for r in got.values())
    assert sum(r.score for r in aside) > 0.7 * sum(r.base_score for r in aside)


def plain_scores(texts, held_out):
    """The same model in plain Python: interpolated word pairs with absolute discounting of single words."""
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", t.lower()), None] for t in texts]
    words, pairs = Counter(), Counter()
    for i, tokens in enumerate(split):
        if i not in held_out:
            words.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
    n, once, twice = sum(words.values()), *(sum(c == k for c in words.values()) for k in (1, 2))
    discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.1
    for tokens in split:
        score = 0.0
        for before, word in zip([None, *tokens], tokens):
            plain = (words[word] - discount) / n if words[word] else discount * len(words) / n
            share = 1 / (1 + (words[before] / 20) ** 0.35) if words[before] else 1.0
            score += math.log10((1 - share) * pairs[before, word] / max(words[before], 1) + share * plain)
        yield score


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("the cat sat on a mat and Then left it there".split(), k=rng.randrange(40))) for _ in range(200)]
    texts += ["again " * 3_000_000, "one new word"]
    held_out = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 10 == 0}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in ngram_model.score_texts(spark, docs).collect()}
    for i, want in enumerate(plain_scores(texts, held_out)):
        assert got[i] == pytest.approx(want, abs=0.0005 * (len(texts[i].split()) + 1)), texts[i][:50]


@pytest.mark.parametrize("frequent", [1, 4])
def test_words_outside_the_vocabulary_are_contexts_of_their_own(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngram_model, "CONTEXTS", frequent)
    monkeypatch.setattr(ngram_model, "SHARD_TOKENS", 1000)
    rng = random.Random(8)
    phrases = ["the cat sat", "a mat and", "then left it there", "new york city", "los angeles"]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(12))) for _ in range(300)] + ["unseen words unseen words", ""]
    held_out = {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 10 == 0}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in ngram_model.score_texts(spark, docs).collect()}
    for i, want in enumerate(plain_scores(texts, held_out)):
        assert got[i] == pytest.approx(want, abs=0.0008 * (len(texts[i].split()) + 1)), texts[i][:50]


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in ngram_model.score_texts(spark, docs).collect()) == [2, 6]
    assert ngram_model.score_texts(spark, docs.limit(0)).count() == 0
