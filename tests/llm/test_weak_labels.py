"""Quality classifier: the label model on drawn votes, and verdicts on plain and broken texts."""

from __future__ import annotations

import random

import numpy as np

from flightdeck.llm import weak_labels

WORDS = "the river town was near a small green hill and people of it went home early with their bread".split()


def plain_text(rng, n=80):
    return ". ".join(" ".join(rng.choices(WORDS, k=9)).capitalize() for _ in range(max(1, n // 9))) + "."


def rows():
    rng = random.Random(6)
    good = [plain_text(rng, rng.randrange(20, 300)) for _ in range(300)]
    bad = [plain_text(rng).upper().replace(" ", "!! ") for _ in range(15)]
    bad += [" ".join(w * 20 for w in (x + " " for x in rng.choices(WORDS, k=5))) for _ in range(15)]
    bad += [plain_text(rng).replace(" ", " | ") for _ in range(15)]
    bad += [plain_text(rng).replace(" ", "*** ") for _ in range(15)]
    return good, bad


def test_label_model_finds_the_classes():
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.85
    votes = np.where(truth[:, None], 1, (rng.random((20_000, 5)) > 0.4).astype(int))
    votes[rng.random(votes.shape) < 0.1] = weak_labels.ABSTAIN
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = weak_labels.fit_label_model(patterns, counts.astype(float))
    assert abs(model.good_share - truth.mean()) < 0.03
    assert ((model.posterior(votes) > 0.5) == truth).mean() > 0.95


def test_verdicts(spark):
    good, bad = rows()
    texts = [*good, *bad, None, "", " \n ", good[0], bad[0], good[1] * 300]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in weak_labels.quality(spark, docs).collect()}
    assert len(got) == len(texts)
    kept = [got[i].kept for i in range(len(texts))]
    assert all(kept[:300]) and sum(kept[300:360]) <= 2
    assert kept[360:363] == [False] * 3 and kept[363:365] == [True, False]
    assert got[363].quality_score == got[0].quality_score
    assert weak_labels.good_documents(spark, docs).columns == docs.columns


def test_tables_without_words(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [r.kept for r in weak_labels.quality(spark, docs).collect()] == [False]
    assert weak_labels.quality(spark, docs.limit(0)).count() == 0
