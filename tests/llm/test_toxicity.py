"""Toxicity on invented texts with hidden insults, and a held-out part."""

from __future__ import annotations

import random
from collections import Counter

from flightdeck.llm import toxicity
from tests.llm.test_weak_labels import WORDS

INSULTS = ["idiot", "loser", "stupid", "moron"]


def hide(rng, word):
    way = rng.randrange(4)
    if way == 0:
        return word.replace("i", "1").replace("o", "0").replace("s", "$")
    if way == 1:
        return " ".join(word)
    if way == 2:
        return word.replace("o", "oooo").replace("u", "uuuu")
    return word


def test_hidden_words_are_restored():
    words = Counter(INSULTS) + Counter(WORDS)
    restorer = toxicity.Restorer(toxicity.character_model(100 * toxicity.count_characters(words)))
    assert restorer.restore("You 1d10t, l o s e r and $tup1d m.o.r.o.n, looooser!") == "you idiot, loser and stupid moron, loser!"
    assert restorer.restore("A small hill, 2024 a b") == "a small hill, 2024 a b"


def test_hidden_words_part_and_run_on():
    # Made-up disguises for the test.
    words = Counter(INSULTS) + Counter(WORDS) + Counter(["a", "you"])
    restorer = toxicity.Restorer(toxicity.character_model(100 * toxicity.count_characters(words)))
    for hidden, plain in {"a s t u p i d": "a stupid", "y o u i d i o t!": "you idiot!", "1 d 1 0 t": "idiot",
                          "$tup!d": "stupid", "you!idiot": "you idiot", "st" + "u" * 200 + "pid": "stupid",
                          "1 2 3 4 5 1.2.3.4": "1 2 3 4 5 1.2.3.4"}.items():
        assert restorer.restore(hidden) == plain
    assert restorer.restore(" ".join("youidiot" * 30)).split().count("idiot") == 30


def test_held_out_documents(spark):
    rng = random.Random(3)
    rows, marks = [], []
    for i in range(1500):
        words = rng.choices(WORDS, k=rng.randrange(10, 120))
        toxic = int(rng.random() < 0.2)
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), hide(rng, rng.choice(INSULTS)))
        rows.append((i, " ".join(words), 0.5))
        marks.append((i, toxic if i % 7 else None))
    truth = dict(marks)
    rows += [(2000, None, 0.0), (2001, "", 0.0), (2002, "town " * 30_000, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity(spark, docs, labels).collect()}
    assert len(got) == len(rows)
    held = [i for i in truth if got[i].held_out and truth[i] is not None]
    assert sum(got[i].predicted == truth[i] for i in held) >= 0.97 * len(held)
    assert [got[i].predicted for i in (2000, 2001, 2002)] == [0, 0, 0]


def test_every_labelled_document_counts(spark):
    # Each made-up insult is in three documents only, so leaving out any of them would lose it.
    insults = [f"{a}{b}wit" for a in "bdfghklmnp" for b in ("im", "alf", "ut")]
    rows = [(i, f"you {insults[i // 3]} there", 1) for i in range(90)] + [(i, "a quiet town by the sea", 0) for i in range(90, 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert set(insults) <= toxicity.fit(spark, docs, docs).lexicon.keys()


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "text"), (1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.toxicity(spark, docs, labels).collect()] == [0, 0]
    assert toxicity.toxicity(spark, docs.limit(0), labels).count() == 0
