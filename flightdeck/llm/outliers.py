"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Documents of one language and source resemble each other in a few transformed
statistics.  Their centre and covariance are estimated by the minimum covariance
determinant: from the three quarters of the documents that lie closest together,
so that the outliers searched for do not shape the estimate.  Documents far from
the centre by Mahalanobis distance are rejected.

All of it is DataFrame operations; nothing but one sum per step reaches the
driver.  What is known of each group is a small table, which joins broadcast after
a check of its rows, so that documents are not shuffled by group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.words import SPACES, let, stored, text_or_empty, word_array
from flightdeck.operators.joins import join_checked

SUBSET = 0.75
SYMBOLS = "#*$%&|<>"
# Each transformed statistic with the spread that ordinary texts are allowed in any group.  It is small enough
# for each statistic to reject a document alone, and keeps good texts with a few repetitions where most have none.
FEATURES = (("word_length", 0.08), ("symbols", 0.2), ("repeated_lines", 0.2), ("repeated_words", 0.2))
D = len(FEATURES)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds more than once."""
    windows = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))), 1,
        F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, k: (F.get(ordered, k + 1).h == w.h)
                         | ((k > 0) & (F.get(ordered, F.greatest(k - 1, F.lit(0))).h == w.h)))
        places = F.sort_array(F.transform(again, lambda w: w.i))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda s, i: F.struct(
            (i + 3).alias("end"), (s.n + i + 3 - F.greatest(i, s.end)).alias("n")), lambda s: s.n)

    return let(F.sort_array(windows), covered)


def statistics(docs: DataFrame) -> DataFrame:
    """Text statistics of every row of ``docs``; all are 0 for a NULL text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier one; and
    ``n_repeat_words``, words in three-word windows that occur more than once.
    """
    text = text_or_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda s: F.translate(s, SPACES, "") != "")
    counts = let(word_array(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
        counts.alias("counts"), F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "counts.n_words", "word_chars", "n_symbols", "n_dup_lines",
             "counts.n_repeat_words")


def _transformed() -> dict[str, Column]:
    """The vector of a document: logarithms of its statistics per word or line."""
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return {
        "x0": F.log(F.greatest(per_word("word_chars"), F.lit(0.5))),
        "x1": F.log1p(20 * per_word("n_symbols")),
        "x2": F.log1p(20 * per_word("n_dup_lines")),
        "x3": F.log1p(5 * per_word("n_repeat_words")),
    }


def _chi2_cdf(x: float, degrees: int) -> float:
    """Distribution function of chi-squared for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def _chi2_quantile(p: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, degrees) < p else (low, middle)
    return high


# A covariance from the closest part of normal data is too small by this factor.
CONSISTENCY = SUBSET / _chi2_cdf(_chi2_quantile(SUBSET, D), D + 2)


def _estimate(rows: DataFrame) -> DataFrame:
    """Per group: centre ``m*``, and the lower triangle ``l*`` of the covariance's Cholesky factor."""
    sums = [F.avg(f"x{i}").alias(f"m{i}") for i in range(D)]
    sums += [F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(D) for j in range(i + 1)]
    out = rows.groupBy("part").agg(*sums)
    for i in range(D):
        for j in range(i + 1):
            entry = CONSISTENCY * F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)),
                                                          F.lit(0.0))
            # The allowed spread is added to the diagonal, so a constant statistic does no harm.
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(entry + FEATURES[i][1] ** 2, F.lit(FEATURES[i][1] ** 2)))
                                 if i == j else entry / F.col(f"l{j}{j}"))
    return out.select("part", *[f"m{i}" for i in range(D)], *[f"l{i}{j}" for i in range(D) for j in range(i + 1)])


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance to the estimate of the row's group."""
    out = join_checked(rows, estimate, "part")
    for i in range(D):
        rest = F.col(f"x{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return out.withColumn("d2", sum(F.col(f"z{i}") * F.col(f"z{i}") for i in range(D))).select(*rows.columns, "d2")


def robust_distances(spark: SparkSession, rows: DataFrame, most_steps: int = 12) -> DataFrame:
    """Squared distance of every row of ``rows`` (``part``, ``x0``...) to its group's robust centre.

    Concentration steps start at the medians.  Each keeps the closest three
    quarters of every group and estimates anew, which never raises the
    determinant; they end when no determinant falls any more.
    """
    middle = rows.groupBy("part").agg(*[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(D)])
    start = middle.select("part", *[f"m{i}" for i in range(D)], *[
        F.lit(FEATURES[i][1] if i == j else 0.0).alias(f"l{i}{j}") for i in range(D) for j in range(i + 1)])
    estimate, before = stored(start, spark, "estimate"), math.inf
    for _ in range(most_steps):
        near = _with_distance(rows, estimate)
        limit = stored(near.groupBy("part").agg(F.percentile_approx("d2", SUBSET, 1000).alias("limit")), spark, "limits")
        closest = join_checked(near, limit, "part", "inner").where("d2 <= limit")
        estimate = stored(_estimate(closest), spark, "estimate")
        size = estimate.agg(F.sum(sum(F.log(f"l{i}{i}") for i in range(D)))).first()[0]
        if size is None or before - size < 1e-3:
            break
        before = size
    return _with_distance(rows, estimate)


def judge(spark: SparkSession, docs: DataFrame, least_words: int = 50, most_repeated: int = 50,
          chance: float = 1e-4, least_group: int = 50) -> DataFrame:
    """Apply the rules to every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns the statistics, ``base_failed`` (under ``least_words`` words, or over
    ``most_repeated`` percent of them in repeated windows), ``distance`` and
    ``kept``.  A document goes when normal data would hold one so far out with
    probability ``chance``.  Groups with fewer than ``least_group`` documents that pass the fixed
    limits are judged with the others of their language; if those are too few as
    well, their documents have no distance and are kept.  NULL is a language and a
    source of its own.  A NULL or empty text has no words and fails.  Repeated rows
    stay; other columns are ignored.
    """
    most_distance = math.sqrt(_chi2_quantile(1 - chance, D))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    found = stored(statistics(docs).withColumn("base_failed", failed), spark, "statistics")
    named = found.withColumns({"both": F.to_json(F.struct("lang", "source")), "one": F.to_json(F.struct("lang"))})
    passed = F.count_if(~F.col("base_failed"))
    large = stored(named.groupBy("both").agg(passed.alias("n_both")), spark, "groups")
    named = join_checked(named, large, "both", "inner").withColumn("part", F.when(F.col("n_both") >= least_group, F.col("both"))
                                                 .otherwise(F.concat(F.lit("rest "), "one")))
    fits = stored(named.groupBy("part").agg(passed.alias("n_part")).where(F.col("n_part") >= least_group), spark, "parts")
    rows = stored(join_checked(named.where("NOT base_failed"), fits, "part", "inner").select(
        "doc_id", "part", *[c.alias(n) for n, c in _transformed().items()]), spark, "vectors")
    far = robust_distances(spark, rows).groupBy("doc_id").agg(F.sqrt(F.max("d2")).alias("distance"))
    return found.join(far, "doc_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= most_distance)).alias("kept"))
