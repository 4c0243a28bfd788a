"""Language identification on invented vocabularies with a held-out part."""

from __future__ import annotations

import random
from collections import Counter

from flightdeck.llm import languages

ENDINGS = {"aa": ["ing", "tion", "the", "er"], "bb": ["ung", "sch", "ein", "keit"], "cc": ["ción", "mente", "ña", "el"]}


def word(rng, lang):
    return "".join(rng.choices(ENDINGS[lang], k=rng.randrange(1, 4)))


def test_grams_equal_slicing():
    text = "Äb, c\n\n d3e 𝒳!"
    padded = " äb c d e 𝒳 "
    want = [padded[i:i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)]
    want = [g for g in want if " " not in g[1:-1] and g.strip()]
    assert sorted(Counter(languages.grams(text).tolist()).values()) == sorted(Counter(want).values())


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        lang = rng.choice(list(ENDINGS))
        rows.append((i, " ".join(word(rng, lang) for _ in range(rng.randrange(5, 60))), lang, 1.0))
    truth = {r[0]: r[2] for r in rows}
    rows += [(700, None, "aa", 0.0), (701, "", "aa", 0.0), (702, "12 34 !", "bb", 0.0), (703, "schung " * 20_000, None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in languages.identify(spark, docs).collect()}
    assert len(got) == len(rows)
    held = [i for i in truth if got[i].held_out]
    assert 100 < len(held) < 300
    assert sum(got[i].lang_pred == truth[i] for i in held) >= 0.98 * len(held)
    assert [got[i].lang_pred for i in (700, 701, 702, 703)] == ["und"] * 3 + ["bb"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (1, "text", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in languages.identify(spark, docs).collect()] == ["und", "und"]
    assert languages.identify(spark, docs.limit(0)).count() == 0
