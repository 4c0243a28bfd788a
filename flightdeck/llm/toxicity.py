"""Toxicity scores for texts that may hide their words.

Hidden words are restored first.  A candidate (``1d10t``, ``s t u p i d``,
``loooser``) becomes a lattice: each symbol may stand for some letters, blanks
and dots between single letters may fall away or part two words, and a long
repetition may be one letter or two.  Viterbi decoding picks the path that a character language model
finds likeliest.  The restored text is then scored by words and word beginnings
that are typical of toxic documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.words import fold, stored
from flightdeck.operators.joins import join_checked

# Letters that a symbol may stand for.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
        "!": "i", "|": "il", "+": "t", "€": "e"}
LETTER = "[^\\W\\d_]"
ODD = re.compile("[0-9@$!|+€._*-]|(.)\\1\\1")
SIGN = f"(?:{LETTER}|[{''.join(LEET)}])"
CANDIDATES = re.compile(
    f"(?<![\\w@$!|+€])(?:{SIGN}[.*_-]{{1,2}}){{3,}}{SIGN}(?![^\\W_])"  # single letters, set apart
    # Symbols among letters; at the end, some are punctuation.
    f"|(?<![\\w@$!|+€])(?:[0-9@$!|+€]+{LETTER}|{LETTER}+[0-9@$!|+€]+{LETTER})(?:[\\w@$€]|[!|+]+(?=[\\w@$€]))*"
    f"|(?<!{LETTER}){LETTER}*({LETTER})\\1\\1{LETTER}*")
APART = re.compile(f"{SIGN}[.*_-]{{1,2}}(?:{SIGN}[.*_-]{{1,2}})+{SIGN}")
LAST = re.compile(f"{SIGN}\\W+")
# Symbols that may also stand between two words, and what that costs before the first one.
BETWEEN = "!|+"
SKIPPED = -4.0
WORDS = re.compile(f"{LETTER}+")
STEM = 5
ALPHABET = "abcdefghijklmnopqrstuvwxyz"
# Labels are broadcast up to this many.
MAX_MARKED = 2_000_000


def character_model(counts: np.ndarray) -> np.ndarray:
    """Log-probabilities of a letter after two others, from their counts (27 x 27 x 27, 0 is the word's edge)."""
    single = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + 27)
    double = counts.sum(axis=0)
    double = (double + 5 * single) / (double.sum(axis=1, keepdims=True) + 5)
    return np.log((counts + 5 * double) / (counts.sum(axis=2, keepdims=True) + 5))


def count_characters(words: Counter) -> np.ndarray:
    """How often each letter follows two others in ``words``; other letters end a stretch."""
    counts = np.zeros((27, 27, 27))
    for word, n in words.items():
        a = b = 0
        for c in [*(ord(x) - 96 if "a" <= x <= "z" else 0 for x in word), 0]:
            counts[a, b, c] += n
            a, b = b, c
    return counts


@dataclass
class Restorer:
    """Viterbi decoder of hidden words; remembers what it has decoded."""

    model: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def _steps(self, hidden: str) -> list[list[str]]:
        """Alternatives for each place of the lattice; a blank ends a word."""
        steps = []
        apart = APART.fullmatch(hidden)
        for run in re.finditer(r"(.)\1*", re.sub(r"[ .*_-]", "", hidden)):
            letters, most = LEET.get(run[1], run[1]), min(len(run[0]), 2)
            once = 1 if len(run[0]) > 2 else len(run[0])
            options = [x * n for x in letters for n in {once, most}]
            if apart:
                if len(run[0]) > 1:  # the same letter may end one word and begin the next
                    options += [f"{x * n} {x * m}" for x in letters for n in (1, 2) for m in (1, 2) if n + m <= len(run[0])]
                options += [x + " " for x in options]
            elif run[1] in BETWEEN:
                options.append(" ")
            steps.append(options)
        if apart:
            steps[-1] = [x for x in steps[-1] if x[-1] != " "]
        return steps

    def decode(self, hidden: str) -> str:
        if not any(map(str.isalpha, hidden)):
            return hidden
        if (word := self.known.get(hidden)) is not None:
            return word
        # Each path is its score and a chain of the options taken, last one first.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for options in [*self._steps(hidden), [""]]:
            new: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (score, chain) in paths.items():
                for option in options:
                    x, y, total = a, b, score
                    for letter in option or "\0":
                        c = ord(letter) - 96 if "a" <= letter <= "z" else 0
                        if letter == " ":
                            total += self.model[x, y, 0] if x or y else SKIPPED
                            x = y = 0
                        else:
                            total += self.model[x, y, c]
                            x, y = y, c
                    if (x, y) not in new or new[x, y][0] < total:
                        new[x, y] = (total, (option, chain))
            paths = new
        chain, parts = max(paths.values(), key=lambda path: path[0])[1], []
        while chain:
            parts.append(chain[0])
            chain = chain[1]
        word = "".join(reversed(parts)).strip()
        if len(self.known) < 200_000 and len(hidden) <= 80:
            self.known[hidden] = word
        return word

    def word(self, word: str) -> str:
        """A lower-case word with what it hides decoded."""
        if not ODD.search(word):
            return word
        return CANDIDATES.sub(lambda m: self.decode(m[0]), word)

    def restore(self, text: str) -> str:
        """``text`` in lower case, single-spaced, with hidden words replaced by what they stand for."""
        return " ".join(map(self.word, join_letters(text.lower().split())))


def join_letters(words: list[str]) -> list[str]:
    """Put runs of four or more single letters, or symbols for them, together with dots, as one word.

    Punctuation may follow the last one.  Runs without any letter stay.
    """
    single = np.fromiter(map(len, words), np.int64, len(words)) == 1
    for i in np.flatnonzero(single).tolist():
        single[i] = words[i].isalpha() or words[i] in LEET
    edges = np.flatnonzero(np.diff(np.r_[False, single, False].astype(np.int8)))
    for low, high in edges.reshape(-1, 2)[::-1].tolist():
        if high - low >= 3 and high < len(words) and LAST.fullmatch(words[high]):
            high += 1
        if high - low >= 4 and any(map(str.isalpha, words[low:high])):
            words[low:high] = [".".join(words[low:high])]
    return words


def features(words: set[str]) -> set[str]:
    """Words, and the beginnings of longer ones."""
    return words | {w[:STEM] + "-" for w in words if len(w) >= STEM}


@dataclass
class Model:
    restorer: Restorer
    lexicon: dict[str, float]
    factors: np.ndarray
    seen: set[str] = field(default_factory=set)
    typical: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def _learn(self, words: set[str]) -> None:
        """Remember which of these words hide or hold entries of the lexicon."""
        if len(self.seen) > 500_000:
            self.seen.clear()
        self.seen |= words
        for word in words:
            found = [w if w in self.lexicon else w[:STEM] + "-" for w in WORDS.findall(self.restorer.word(word))]
            if entries := tuple(w for w in found if w in self.lexicon):
                self.typical[word] = entries

    def evidence(self, text: str, fewer: dict[str, float] | None = None) -> list[float]:
        """Weight of the typical words found, in total and per word, and a constant.

        For a text that the lexicon was learned from, ``fewer`` has the weights without one such text.
        """
        words = join_letters(text.lower().split())
        different = set(words)
        self._learn(different - self.seen)
        found = {entry for word in different & self.typical.keys() for entry in self.typical[word]}
        own = features(set(WORDS.findall(text.lower()))) if fewer and found else ()
        total = math.fsum(fewer[w] if w in own else self.lexicon[w] for w in found)
        return [math.log1p(total), math.log1p(50 * total / (len(words) + 20)), 1.0]

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        return float(1 / (1 + math.exp(-max(-50.0, min(50.0, float(self.factors @ self.evidence(text or "")))))))


def _logistic(rows: DataFrame) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty; ``rows`` hold ``a``, ``b``, ``toxic`` and their number ``n``."""
    x, w = [F.col("a"), F.col("b"), F.lit(1.0)], np.zeros(3)
    for _ in range(50):
        z = sum(c * float(v) for c, v in zip(x, w))
        p = 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), z))))
        off, bend = F.col("n") * (F.col("toxic") - p), F.col("n") * p * (1 - p)
        sums = np.array(rows.agg(*[F.sum(off * c) for c in x], *[F.sum(bend * c * d) for c in x for d in x]).first(), float)
        step = np.linalg.solve(sums[3:].reshape(3, 3) + 0.1 * np.eye(3), sums[:3] - 0.1 * w)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return w


def _letters(words: DataFrame) -> np.ndarray:
    """:func:`count_characters` of all rows (``word``, ``n``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 ** 3)
        for batch in batches:
            total += count_characters(dict(zip(*(c.to_pylist() for c in batch.columns)))).ravel()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    counts = np.zeros(27 ** 3)
    for row in words.mapInArrow(count, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row["at"]] = row["n"]
    return counts.reshape(27, 27, 27)


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from all labelled documents.

    They give the character model and the typical words, and weigh the evidence;
    a document's own words then count without it.  Only words clearly more frequent in
    toxic documents reach the driver.  The model is sent to every task, so it keeps
    at most 5,000 typical words, the strongest ones.
    """
    marked = stored(labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("toxic") > 0).cast("int").alias("toxic")), spark, "marked")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    rows = join_checked(texts, marked, "doc_id", "inner", MAX_MARKED).select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def total() -> pa.RecordBatch:
            names = list(seen[0] | seen[1])
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *[pa.array([seen[k][w] for w in names], pa.int64()) for k in (1, 0)]],
                ["word", "toxic", "clean"])

        seen = (Counter(), Counter())
        sizes = [0, 0]
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[toxic].update(features(set(WORDS.findall(text.as_py().lower()))))
                sizes[toxic] += 1
                if len(seen[0]) + len(seen[1]) > 500_000:
                    yield total()
                    seen[0].clear()
                    seen[1].clear()
        seen[0][""], seen[1][""] = sizes  # the empty word stands for the documents
        yield total()

    counts = stored(rows.mapInArrow(count, "word string, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), spark, "toxic-words")
    sizes = counts.where("word = ''").select("toxic", "clean").first() or (0, 0)
    ratio = (sizes[1] + 1) / (sizes[0] + 1)
    rate = (F.col("toxic") + 0.1) / (F.col("clean") + 0.5) * ratio
    typical = counts.where("toxic >= 3 AND word <> ''").withColumn("weight", F.log(rate)).where("weight > 1.6").orderBy(
        F.desc(F.col("toxic") * F.col("weight")), "word").limit(5000).collect()
    words = counts.where("word <> '' AND word NOT LIKE '%-'").select("word", (F.col("toxic") + F.col("clean")).alias("n"))
    # Words that matter for the score weigh as much as all others, or decoding would miss them.
    special = Counter({r.word: r.toxic for r in typical if not r.word.endswith("-")})
    share = (words.agg(F.sum("n")).first()[0] or 0) / max(sum(special.values()), 1)
    letters = _letters(words) + share * count_characters(special)
    model = Model(Restorer(character_model(letters)), {r.word: r.weight for r in typical}, np.zeros(3))

    def without(toxic: int) -> dict[str, float]:
        """Weights of the typical words with one document of this label less; 0 for those no longer typical."""
        left = {r.word: (r.toxic - toxic, max(r.clean - (1 - toxic), 0)) for r in typical}
        weights = {w: math.log((t + 0.1) / (c + 0.5) * ratio) for w, (t, c) in left.items()}
        return {w: x if left[w][0] >= 3 and x > 1.6 else 0.0 for w, x in weights.items()}

    fewer = without(0), without(1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.evidence(t.as_py(), fewer[k]) for t, k in zip(batch.column(0), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.float64()),
                                              pa.array([f[1] for f in found], pa.float64()), batch.column(1)], ["a", "b", "toxic"])

    evidence = stored(rows.mapInArrow(weigh, "a double, b double, toxic int").groupBy("a", "b", "toxic").agg(
        F.count("*").alias("n")), spark, "toxic-evidence")
    model.factors = _logistic(evidence) if sum(sizes) else np.array([0.0, 0.0, -50.0])
    return model


def toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
             least: float = 0.7) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) for toxicity.

    It learns from ``labels`` (``doc_id``, ``toxic``) outside the held-out fold
    (``crc32`` of the id, modulo ``folds``); labels that are NULL are skipped.
    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    ``least`` on).  NULL and empty texts are scored as texts without words; if
    nothing is labelled, all scores are near 0.  Repeated rows stay; other columns
    are ignored.
    """
    model = fit(spark, docs, labels.where(fold(F.col("doc_id"), folds) != held_out))
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([shared.value.score(t.as_py()) for t in batch.column(2)], pa.float64())],
                ["doc_id", "held_out", "score"])

    aside = fold(F.col("doc_id"), folds) == held_out
    return docs.select(F.col("doc_id").cast("long"), aside.alias("held_out"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= least).cast("int"))
