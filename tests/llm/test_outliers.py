"""Quality rules: statistics against plain Python, and verdicts on generated groups."""

from __future__ import annotations

import random
import re

from flightdeck.llm import outliers
from tests.llm.test_weak_labels import plain_text


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, inside = {}, set()
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    for i, w in enumerate(windows):
        if seen[w] > 1:
            inside |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def test_statistics_equal_python(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "a", "a b", "a b c", "a a a a", "x y z x y z", "a\n\na\n \n a\na", "é 𝒳\x0b#<b>\r\n|"]
    texts += ["".join(rng.choices(["ab", "c", " ", " ", "\n", "#", "é"], k=rng.randrange(200))) for _ in range(200)]
    texts += ["long text " * 30_000]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words int")
    got = outliers.statistics(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i: plain_statistics(t) for i, t in enumerate(texts)}


def test_outliers_go_and_others_stay(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(5000)}" for _ in range(rng.randrange(60, 400))]
        if i % 10 == 0:
            words = [w + "$$$" for w in words]
        rows.append((i, " ".join(words), rng.choice(["en", None]), "big" if i % 3 else "small"))
    rows += [(900, "too short", "en", "big"), (901, None, "en", "big"), (902, plain_text(rng, 90), "xx", "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in outliers.judge(spark, docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept == (i % 10 != 0) for i in range(600))
    assert [got[i].base_failed for i in (900, 901)] == [True, True] and got[902].kept != got[902].base_failed


def test_each_statistic_rejects_alone(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{k}" for k in rng.sample(range(1000, 10_000), n)]
    rows = [(i, " ".join(words(200))) for i in range(300)]
    passage = words(48)
    rows += [(900, " ".join(w * 2 for w in words(200))),
             (901, " ".join(w[:-1] + "$" if i % 8 == 0 else w for i, w in enumerate(words(200)))),
             (902, "\n".join(" ".join(words(7)) + "\nw0000" for _ in range(25))),
             (903, " ".join(passage + words(52) + passage + words(52)))]
    docs = spark.createDataFrame([(*r, "en", "s") for r in rows], "doc_id long, text string, lang string, source string")
    got = outliers.judge(spark, docs).where("NOT base_failed").collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == {900, 901, 902, 903}


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b", None, None)] * 2, "doc_id long, text string, lang string, source string")
    assert outliers.judge(spark, docs).count() == 2
    assert outliers.judge(spark, docs.limit(0)).count() == 0
