"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language, most frequent first.  A
document's own ranking is compared with each profile: every n-gram adds how many
places it is off, or the most possible if the profile lacks it.  The language with
the least sum wins (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.words import fold

RANKS = 400
LONGEST = 4
BITS = 16
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point of the basic plane is a letter."""
    return np.array([chr(c).isalpha() for c in range(1 << 16)])


def grams(text: str) -> np.ndarray:
    """Hashed n-grams of one to ``LONGEST`` characters of a text's lower-cased words.

    A run of other characters counts as one blank, which may lead or end an n-gram.
    """
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[np.minimum(code, 0xFFFF)]
    for high in np.unique(code[code > 0xFFFF]):
        letter[code == high] = chr(high).isalpha()
    if not letter.any():
        return np.zeros(0, np.uint16)
    code = np.where(letter, code, 0).astype(np.uint32)
    code = np.r_[np.uint32(0), code, np.uint32(0)]
    code = code[np.r_[True, (code[1:] != 0) | (code[:-1] != 0)]]
    out, window = [], np.zeros(len(code), np.uint32)
    inner = np.ones(len(code), bool)
    for n in range(1, min(LONGEST, len(code)) + 1):
        last = code[n - 1:]
        window = window[:len(last)] * np.uint32(0x01000193) + last + np.uint32(n)
        if n > 2:
            inner = inner[:len(last)] & (code[n - 2:-1] != 0)
        elif n == 2:
            inner = inner[:len(last)]
        keep = inner[:len(last)] if n > 1 else last != 0
        mixed = window[keep] * np.uint32(2654435761)
        out.append((mixed >> np.uint32(32 - BITS)).astype(np.uint16))
    return np.concatenate(out)


def counted(hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and their counts."""
    ordered = np.sort(hashed, kind="stable")
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
    return ordered[first], np.diff(np.r_[first, len(ordered)])


def ranked(hashed: np.ndarray, ranks: int = RANKS) -> np.ndarray:
    """The most frequent n-grams, most frequent first; equal counts rank by number."""
    which, n = counted(hashed)
    key = (n.astype(np.int64) << BITS) + ((1 << BITS) - 1 - which.astype(np.int64))
    if len(key) > ranks:
        key = key[np.argpartition(-key, ranks)[:ranks]]
    return ((1 << BITS) - 1 - (np.sort(key)[::-1] & ((1 << BITS) - 1))).astype(np.int64)


def profiles(docs: DataFrame, ranks: int = RANKS) -> list[tuple[str, np.ndarray]]:
    """Rank of every n-gram in each language of ``docs``; languages in order of name.

    Counts cover all rows with a text and a language.  Each task sends one count
    per language and n-gram, and ``ranks`` rows per language reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                total.setdefault(lang, np.zeros(1 << BITS, np.int64))
                which, n = counted(grams(text.as_py()))
                total[lang][which] += n
        for lang, n in total.items():
            which = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(which), pa.string()),
                                              pa.array(which.astype(np.int32)), pa.array(n[which])],
                                             ["lang", "gram", "n"])

    sums = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select(F.col("text").cast("string"), "lang")
            .mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = sums.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < ranks).collect()
    found: dict[str, np.ndarray] = {}
    for r in top:
        found.setdefault(r.lang, np.full(1 << BITS, -1, np.int32))[r.gram] = r.place
    return sorted(found.items())


def closest(text: str | None, places: np.ndarray, ranks: int = RANKS) -> tuple[int, float]:
    """Index of the closest profile and a score from 0 to 1; -1 for a text without letters."""
    hashed = grams(text or "")
    if not len(hashed) or not len(places):
        return -1, 0.0
    own = ranked(hashed, ranks)
    theirs = places[:, own]
    off = np.where(theirs < 0, ranks, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
    best = int(off.argmin())
    return best, float(1 - off[best] / (ranks * len(own)))


def identify(spark: SparkSession, docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Predict the language of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Profiles come from rows outside the held-out fold (``crc32`` of the id, modulo
    ``folds``).  Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.  A
    NULL text or one without letters is ``und`` with score 0, and so is every text
    if no row has a language.  Ties go to the first language by name.  Repeated
    rows stay; other columns are ignored.
    """
    aside = fold(F.col("doc_id"), folds) == held_out
    found = profiles(docs.where(~aside))
    names = [name for name, _ in found]
    table = np.array([places for _, places in found]) if found else np.zeros((0, 1 << BITS), np.int32)
    places = spark.sparkContext.broadcast(table)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [closest(t.as_py(), places.value) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([names[i] if i >= 0 else UNKNOWN for i, _ in best], pa.string()),
                 pa.array([s for _, s in best], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), aside.alias("held_out"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, held_out boolean, lang_pred string, score double")
