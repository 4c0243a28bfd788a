"""Quality classifier learned from overlapping heuristics instead of hand labels.

Simple labellers look at one trait of a document each and vote good, bad or not
at all.  Expectation-maximisation over the votes of all documents estimates how
each labeller votes on good and on bad documents, and from that the probability
that a document with given votes is good.  Those probabilities are the labels
from which a linear scorer over hashed features learns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GOOD, BAD, ABSTAIN = 1, 0, 2
# Which bytes count as symbols, upper case, letters, digits, bars, exclamation marks and non-blanks.
KINDS = np.array([[byte in kind for kind in (
    b"#*$%&|<>{}[]\\^~=_@+", range(65, 91), [*range(65, 91), *range(97, 123)], range(48, 58), b"|", b"!",
    set(range(256)) - set(b" \t\n\x0b\x0c\r"))] for byte in range(256)], np.int64)

# Name of each trait, where it speaks for a good document, and where for a bad one.
LABELLERS = (
    ("symbols_per_word", (0.0, 0.05), (0.3, math.inf)),
    ("upper_share", (0.0, 0.15), (0.6, 1.01)),
    ("repeated_neighbours", (0.0, 0.02), (0.2, 1.01)),
    ("variety", (0.8, 1.01), (0.0, 0.3)),
    ("bars_per_word", (0.0, 0.01), (0.15, math.inf)),
    ("shouts_per_word", (0.0, 0.03), (0.3, math.inf)),
    ("digits_per_word", (0.0, 0.5), (2.0, math.inf)),
    ("letters_per_word", (3.0, 12.0), (25.0, math.inf)),
    ("repeated_lines", (0.0, 0.1), (0.5, 1.01)),
)
TRAIT_BINS = 12
GRAM_BITS = 16


def traits(text: bytes) -> list[float]:
    """The traits that ``LABELLERS`` names, over the whole text; it must hold a word."""
    words = text.split()
    n = len(words)
    symbols, upper, letters, digits, bars, shouts, others = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ KINDS).tolist()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [symbols / n, upper / max(letters, 1), sum(map(eq, words, words[1:])) / n,
            math.log(len(set(words)) + 1) / math.log(n + 1), bars / n, shouts / n, digits / n, others / n,
            1 - len(set(lines)) / len(lines)]


def votes(values: list[float]) -> bytes:
    """One vote per labeller."""
    return bytes(GOOD if good[0] <= v < good[1] else BAD if bad[0] <= v < bad[1] else ABSTAIN
                 for v, (_, good, bad) in zip(values, LABELLERS))


@dataclass
class LabelModel:
    """How labellers vote on bad and good documents, and the share of good ones."""

    good_share: float
    vote_odds: np.ndarray  # (labeller, class, vote), class 0 is bad; an abstention tells nothing

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of being good for each row of votes."""
        logs = np.log([1 - self.good_share, self.good_share]) + sum(
            np.log(self.vote_odds[i][:, patterns[:, i]]).T for i in range(patterns.shape[1]))
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, false_alarms: float = 0.001,
                    rounds: int = 500) -> LabelModel:
    """Expectation-maximisation over vote patterns and how many documents show each.

    Labellers are chosen to speak against a document only when its trait is far
    from ordinary text, so their accuracy on good documents is bounded: at most
    ``false_alarms`` of their votes there are bad ones.  This keeps the two classes
    apart when kinds of bad documents share few traits.
    """
    weights = counts / counts.sum()
    p = np.where((patterns == BAD).any(axis=1), 0.1, 0.95)
    model = None
    for _ in range(rounds):
        odds = np.ones((patterns.shape[1], 2, 3))
        for i in range(patterns.shape[1]):
            for kind, share in enumerate((1 - p, p)):
                bad, good = ((weights * share)[patterns[:, i] == vote].sum() for vote in (BAD, GOOD))
                odds[i, kind, BAD] = (bad + 1e-5) / (bad + good + 2e-5)
            odds[i, 1, BAD] = min(odds[i, 1, BAD], false_alarms)
            odds[i, :, GOOD] = 1 - odds[i, :, BAD]
        model = LabelModel(float(np.clip((weights * p).sum(), 1e-4, 1 - 1e-4)), odds)
        new = model.posterior(patterns)
        if np.abs(new - p).max() < 1e-6:
            break
        p = new
    return model


def _grams(text: bytes) -> np.ndarray:
    """Hashed three-byte sequences of a text."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.int64)
    code = b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]
    return (code * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)


def _trait_slots(values: list[float]) -> list[int]:
    """Hashed feature of each trait: its name's place and its bin on a logarithmic scale."""
    return [(1 << GRAM_BITS) + i * TRAIT_BINS + min(TRAIT_BINS - 1, int(4 * math.log1p(8 * v)))
            for i, v in enumerate(values)]


N_FEATURES = (1 << GRAM_BITS) + len(LABELLERS) * TRAIT_BINS


GRAM_SCALE = 16.0


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: the share of each byte sequence, and one per trait."""
    grams = _grams(text)
    which, n = np.unique(grams, return_counts=True)
    slots = _trait_slots(traits(text))
    return (np.r_[which, slots].astype(np.int32),
            np.r_[GRAM_SCALE * n / max(len(grams), 1), np.ones(len(slots))].astype(np.float32))


def fit_scorer(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 150,
               rate: float = 0.5, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression by AdaGrad on soft labels; both classes weigh the same.  Bias comes last."""
    column = np.concatenate([r[0] for r in rows]).astype(np.int64)
    value = np.concatenate([r[1] for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    share = np.clip(labels.mean(), 0.01, 0.99)
    weight = labels / share + (1 - labels) / (1 - share)
    w, seen = np.zeros(N_FEATURES + 1), np.full(N_FEATURES + 1, 1e-8)
    for _ in range(steps):
        z = np.bincount(row, w[column] * value, len(rows)) + w[-1]
        error = weight * (1 / (1 + np.exp(-np.clip(z, -50, 50))) - labels) / len(rows)
        step = np.r_[np.bincount(column, error[row] * value, N_FEATURES), error.sum()] + penalty * w
        seen += step * step
        w -= rate * step / np.sqrt(seen)
    return w


def _utf8(name: str = "text"):
    return F.coalesce(F.col(name).cast("binary"), F.lit(b""))


def fit(spark: SparkSession, docs: DataFrame, sample_docs: int = 8000) -> tuple[LabelModel, np.ndarray] | None:
    """Fit the label model on the votes of all documents and the scorer on a sample.

    The scorer learns from about ``sample_docs`` documents, chosen by a hash of
    their text.  Only counts per vote pattern (at most 3 to the number of
    labellers) and the sample's features reach the driver.  None if no document
    has a word.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for x in batch.column(0) if (t := x.as_py()).strip()]
            yield pa.RecordBatch.from_arrays([pa.array([votes(traits(t)) for t in texts], pa.binary())], ["votes"])

    found = docs.select(_utf8()).mapInArrow(vote, "votes binary").groupBy("votes").count().collect()
    if not found:
        return None
    patterns = np.array([list(r.votes) for r in found])
    counts = np.array([r["count"] for r in found], float)
    model = fit_label_model(patterns, counts)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for x in batch.column(0) if (t := x.as_py()).strip()]
            rows = [_features(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([votes(traits(t)) for t in texts], pa.binary()),
                 pa.array([r[0].tobytes() for r in rows], pa.binary()),
                 pa.array([r[1].tobytes() for r in rows], pa.binary())], ["votes", "slots", "amounts"])

    part = min(1.0, sample_docs / counts.sum())
    # Copies of a text are drawn together but count once, so that a frequent text can't outgrow the sample.
    drawn = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(part * (1 << 30))).distinct()
    rows = drawn.select(_utf8()).mapInArrow(sample, "votes binary, slots binary, amounts binary").collect()
    rows.sort()
    if not rows:
        return model, np.zeros(N_FEATURES + 1)
    labels = model.posterior(np.array([list(r.votes) for r in rows]))
    return model, fit_scorer([(np.frombuffer(r.slots, np.int32), np.frombuffer(r.amounts, np.float32))
                              for r in rows], labels)


def score_text(text: bytes, weights: np.ndarray) -> float:
    """Probability that a UTF-8 text is good; 0 for one without words."""
    if not text.strip():
        return 0.0
    grams = _grams(text)
    z = weights[-1] + weights[_trait_slots(traits(text))].sum()
    if len(grams):
        z += GRAM_SCALE * weights[grams].mean()
    return 1 / (1 + math.exp(-min(max(z, -50.0), 50.0)))


def quality_score(spark: SparkSession, docs: DataFrame, **options) -> Column:
    """Learn from ``docs`` and return the score (0 to 1) of its column ``text``.

    A NULL text or one without words scores 0.  Repeated rows get equal scores, an
    empty table gives none, and columns other than ``text`` have no influence.
    """
    fitted = fit(spark, docs, **options)
    weights = spark.sparkContext.broadcast(fitted[1] if fitted else np.zeros(N_FEATURES + 1))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(t, weights.value) for t in texts], dtype="float64")

    return score(_utf8())


def quality(spark: SparkSession, docs: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """``doc_id``, ``quality_score`` and ``kept`` (the score is at least ``least``) of every row of ``docs``.

    Odd rows are scored as :func:`quality_score` states; repeated rows stay.
    """
    scored = docs.select("doc_id", quality_score(spark, docs, **options).alias("quality_score"))
    return scored.withColumn("kept", F.col("quality_score") >= least)


def good_documents(spark: SparkSession, docs: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    return docs.where(quality_score(spark, docs, **options) >= least)
