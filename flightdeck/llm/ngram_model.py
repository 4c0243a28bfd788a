"""Score texts with a smoothed word-pair model held in Elias-Fano tries.

The probability of a word mixes how often it follows the word before it with how
often it occurs at all.  The more often the earlier word was seen, the more its
own followers count.  Every task gets the counts of the most frequent words, a table
of bounded size.

The trie is sharded by predicted word, and words of that table, which may be very
frequent, also by context.  If only the predicted word is in the table, the pair goes
to the shard of its context, which counts that word too; if neither is, the pair is
joined with the counts of both words.  A shard holds a level of words, monotone pointers into
a level of contexts, and quantised log-probabilities.  Every pair of a document
travels to its shard once, with the number of its occurrences: there the training
occurrences are counted, the trie is built, and all pairs are looked up by
searching the contexts of their word.  Scores are whole steps of the quantised
log-probabilities, so a shard answers each packet with a few bytes per document.
What the table of frequent words tells is worked out before sending.  The answers
to one block of documents are added up together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.elias_fano import EliasFano, mapped
from flightdeck.llm.words import fold, fold_of, stored

CONTEXTS = (1 << 16) - 2
SHARD_TOKENS = 1_500_000
CHUNK_BYTES = 4_000_000
CHUNK_DOCS = 1 << 16
BLOCK_TOKENS = 3_000_000
LOOKUPS = 500_000
END = np.uint64(0x9E3779B97F4A7C15)

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0xD1342543DE82EF95)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every token of the texts, A-Z lower-cased, and the number of its text.

    A text's words are followed by one end token.  A word's hash is a polynomial
    in its bytes, taken from running sums over all texts.
    """
    joined = b"".join(t.lower() + b" \0 " for t in texts)
    data = np.frombuffer(joined, np.uint8)
    word = np.r_[False, ~_BLANK[data], False]
    starts, ends = np.flatnonzero(~word[:-1] & word[1:]), np.flatnonzero(word[:-1] & ~word[1:])
    power = np.full(len(data) + 1, _STEP)
    power[0] = 1
    power = np.multiply.accumulate(power)
    sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * power[:-1], dtype=np.uint64)]
    back = np.full(len(data) + 1, _BACK)
    back[0] = 1
    back = np.multiply.accumulate(back)
    hashes = _mixed((sums[ends] - sums[starts]) * back[starts])
    after = np.cumsum([len(t) + 3 for t in texts])
    hashes[np.searchsorted(starts, after - 2)] = END
    return hashes, np.searchsorted(after, starts, side="right")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts in lists of about ``CHUNK_BYTES`` and at most ``CHUNK_DOCS`` texts."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= CHUNK_BYTES or len(ids) == CHUNK_DOCS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _sums(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def word_counts(docs: DataFrame, folds: int, held_out: int) -> DataFrame:
    """``word`` (its hash) and ``n``, over all rows outside the held-out fold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def total(parts: list[np.ndarray]) -> pa.RecordBatch:
            word, n = _sums(np.concatenate(parts))
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

        parts, size = [], 0
        for ids, texts in _chunks(batches):
            kept = [t for i, t in zip(ids, texts) if fold_of(i, folds) != held_out]
            if kept:
                parts.append(tokens(kept)[0])
                size += len(parts[-1])
            if size > BLOCK_TOKENS:
                yield total(parts)
                parts, size = [], 0
        if parts:
            yield total(parts)

    return docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Frequent words with their counts, and the totals that smoothing needs."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int, once: int, twice: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.total, self.distinct = total, distinct
        # Absolute discount; what it takes from seen words is the share of unseen ones.
        self.discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.1
        seen = np.r_[self.counts, max(total - int(counts.sum()), 0)].astype(float)
        self.context_total = np.maximum(seen, 1.0)
        self.plain_share = self.share(seen)

    @staticmethod
    def share(counts: np.ndarray) -> np.ndarray:
        """Weight of the plain word distribution after contexts seen so many times; it falls with the count."""
        return np.where(counts > 0, 1 / (1 + (counts / 20) ** 0.35), 1.0)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the table; its length for words that are not in it."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))

    def plain(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words seen so many times; of all unseen words together for 0."""
        unseen = self.discount * self.distinct / max(self.total, 1) if self.total else 1.0
        return np.where(counts > 0, (counts - self.discount) / max(self.total, 1), unseen)

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.distinct + 1)))


class PairTrie:
    """Words, the contexts each was seen in, and quantised log-probabilities (base 10)."""

    STEP = 1 / 2048

    def __init__(self, words: np.ndarray, word_counts: np.ndarray, pair_word: np.ndarray, pair_context: np.ndarray,
                 pair_counts: np.ndarray, vocabulary: Vocabulary, turned: bool = False):
        """Pairs are sorted by word number and context.

        In a ``turned`` trie ``words`` are the contexts, and each has the places of its followers.
        """
        if turned:
            own, other = vocabulary.share(word_counts), vocabulary.plain(np.r_[vocabulary.counts, 0])
            share, total = own[pair_word], np.maximum(word_counts, 1)[pair_word]
        else:
            own, other = vocabulary.plain(word_counts), vocabulary.plain_share
            share, total = other[pair_context], vocabulary.context_total[pair_context]
        mixed = (1 - share) * pair_counts / total + own[pair_word] * other[pair_context]
        self.other_codes = self._code(other)
        self.words = mapped(words)
        self.pointers = EliasFano(np.r_[0, np.cumsum(np.bincount(pair_word, minlength=len(words)))])
        self.contexts = mapped(pair_context.astype(np.uint16))
        self.word_codes, self.pair_codes = (mapped(self._code(p)) for p in (own, mixed))

    def _code(self, p: np.ndarray) -> np.ndarray:
        return np.minimum(np.rint(-np.log10(p) / self.STEP), 65535).astype(np.uint16)

    def score(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Log-probability of each word, which the trie must hold, after its context."""
        return self.codes(words, contexts) * -self.STEP

    def codes(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Negative log-probabilities in whole steps."""
        at = np.searchsorted(self.words, words)
        low, end = self.pointers[at], self.pointers[at + 1]
        high = end.copy()
        while (open_ := low < high).any():  # binary search among the contexts of each word
            middle = (low + high) // 2
            less = open_ & (self.contexts[np.minimum(middle, len(self.contexts) - 1)] < contexts)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        out = self.other_codes[contexts].astype(np.int64) + self.word_codes[at]
        if len(self.contexts):
            place = np.minimum(low, len(self.contexts) - 1)
            hit = (low < end) & (self.contexts[place] == contexts)
            out[hit] = self.pair_codes[place[hit]]
        return out


def _narrow(numbers: np.ndarray) -> bytes:
    """Whole numbers of at least 0 in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _wide(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`_narrow` wrote."""
    return np.frombuffer(data, f"u{len(data) // n}" if n else np.uint8).astype(np.int64)


# ``places`` are the packet's frequent words, by place in the vocabulary, and ``words`` its others, by hash.
# ``before`` are contexts outside the vocabulary, by hash; ``contexts`` has the places of their followers.
# ``pairs``: how many pairs of each of these follow; ``times``: occurrences of each pair in its document.
# ``docs``: place of each pair's document in the block, where the first ``learned`` documents are for training.
# One packet of each block also holds its documents' ids and what is known of them before any shard answers.
PACKET = {"shard": pa.int32(), "block": pa.int64(), "learned": pa.int32(), "places": pa.binary(), "words": pa.binary(),
          "before": pa.binary(), "pairs": pa.binary(), "times": pa.binary(), "contexts": pa.binary(), "docs": pa.binary(),
          "doc_ids": pa.list_(pa.int64()), "begun": pa.binary()}
# Documents of a packet with their scores in steps; those with words outside the vocabulary, with the known
# ones among these and their part of the base score.
ANSWER = {"block": pa.int64(), "docs": pa.binary(), "steps": pa.binary(), "rare_docs": pa.binary(),
          "rare_known": pa.binary(), "rare_base": pa.binary(), "doc_ids": pa.list_(pa.int64()), "begun": pa.binary()}


def _ddl(columns: dict[str, pa.DataType]) -> str:
    kinds = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{name} {kinds[kind]}" for name, kind in columns.items())


def _send(vocabulary, shards: int, folds: int, held_out: int):
    """Cut the documents' word pairs into one packet per shard."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        base = v.base(v.counts)
        for block, (ids, texts) in enumerate(_chunks(batches), TaskContext.get().partitionId() << 32):
            aside = np.array([fold_of(i, folds) == held_out for i in ids])
            order = np.argsort(aside, kind="stable").tolist()
            ids = [ids[i] for i in order]
            words, doc = tokens([texts[i] for i in order])
            known = v.find(words)
            context = np.r_[v.find(np.array([END])), known[:-1]]
            rare = known == len(v.words)
            turned = ~rare & (context == len(v.words))
            listed = doc[~rare]
            begun = np.array([np.bincount(doc, minlength=len(ids)), np.bincount(listed, minlength=len(ids)),
                              np.bincount(listed, base[known[~rare]], len(ids))], float)
            key = np.where(rare | turned, np.where(turned, np.r_[END, words[:-1]], words),
                           _mixed(words + context.astype(np.uint64) * _STEP))
            shard = (key % np.uint64(shards)).astype(np.int64)
            kind = rare + 2 * turned
            words, context = np.where(turned, key, words), np.where(turned, known, context)
            order = np.lexsort((doc, context, words, kind, shard))
            same = np.ones(len(order) + 1, bool)  # where another pair or document begins
            same[1:-1] = np.any([x[order[1:]] != x[order[:-1]] for x in (words, context, doc, kind)], axis=0)
            starts = np.flatnonzero(same)
            order, times = order[starts[:-1]], np.diff(starts)
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = []
            for s in np.flatnonzero(np.diff(bounds)).tolist():
                here = slice(bounds[s], bounds[s + 1])
                part = order[here]
                ends = (words[part[1:]] != words[part[:-1]]) | (kind[part[1:]] != kind[part[:-1]])
                starts = np.flatnonzero(np.r_[True, ends, True])
                places, others, before = (part[starts[:-1]][kind[part[starts[:-1]]] == k] for k in range(3))
                rows.append((s, block, len(ids) - int(aside.sum()), known[places].astype(np.uint16).tobytes(),
                             words[others].tobytes(), words[before].tobytes(), _narrow(np.diff(starts)), _narrow(times[here]),
                             context[part].astype(np.uint16).tobytes(), doc[part].astype(np.uint16).tobytes(),
                             None if rows else ids, None if rows else begun.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), PACKET.values())], list(PACKET))

    return send


def _answer(vocabulary):
    """Build a shard's trie from the training tokens and score all tokens with it."""
    def answer(table: pa.Table) -> pa.Table:
        v = vocabulary.value
        read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
        before = read("before", np.uint64)
        words = [np.r_[v.words[p], w, b] for p, w, b in zip(read("places", np.uint16), read("words", np.uint64), before)]
        pairs = [_wide(x.as_buffer(), len(w)) for w, x in zip(words, table["pairs"])]
        word = np.concatenate([np.repeat(w, n) for w, n in zip(words, pairs)])
        turned = np.concatenate([np.repeat(np.arange(len(n)) >= len(n) - len(b), n) for b, n in zip(before, pairs)])
        docs = read("docs", np.uint16)
        times = np.concatenate([_wide(x.as_buffer(), len(d)) for d, x in zip(docs, table["times"])])
        context = np.concatenate(read("contexts", np.uint16))
        sizes = [len(d) for d in docs]
        doc = np.concatenate(docs)
        train = doc < np.repeat(table["learned"].to_numpy(), sizes)
        distinct, number = np.unique(word, return_inverse=True)
        learned = train & ~turned
        counts = np.bincount(number[learned], times[learned], len(distinct)).astype(np.int64)
        place = v.find(distinct)
        rare = (place == len(v.words))[number] & ~turned
        counts = np.where(place < len(v.words), np.r_[v.counts, 0][place], counts)
        steps = np.zeros(len(word))
        # Pairs of two words outside the vocabulary only count here; _rare_scores scores them.
        for role, rows in enumerate((~turned & ~(rare & (context == len(v.words))), turned)):
            rows, learned = np.flatnonzero(rows), np.flatnonzero(rows & train)
            pairs, place = np.unique(number[learned] << 16 | context[learned], return_inverse=True)
            seen = np.bincount(place, times[learned], len(pairs)).astype(np.int64)
            trie = PairTrie(distinct, counts, pairs >> 16, pairs & 0xFFFF, seen, v, bool(role))
            for at in range(0, len(rows), LOOKUPS):  # each lookup needs several numbers of working memory
                part = rows[at:at + LOOKUPS]
                steps[part] = trie.codes(word[part], context[part])
        packet = np.repeat(np.arange(len(sizes)), sizes) << 16 | doc

        def per_packet(rows, values: list[np.ndarray], writers: list) -> list[list[bytes]]:
            """The documents of each packet among ``rows``, and sums of ``values`` for them."""
            keys, to = np.unique(packet[rows], return_inverse=True)
            cuts = np.searchsorted(keys, np.arange(1, len(sizes)) << 16)
            sums = [np.bincount(to, times[rows] * x[rows], len(keys)) for x in values]
            return [[write(x) for x in np.split(column, cuts)]
                    for column, write in zip([keys & 0xFFFF, *sums], [lambda d: d.astype(np.uint16).tobytes(), *writers])]

        columns = [table["block"], *per_packet(slice(None), [steps], [_narrow]),
                   *per_packet(rare, [counts[number] > 0, v.base(counts)[number]], [_narrow, np.ndarray.tobytes]),
                   table["doc_ids"], table["begun"]]
        return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, k) for c, k in zip(columns, ANSWER.values())],
                        names=list(ANSWER))

    return answer


def _add_up(table: pa.Table) -> pa.Table:
    """One row per document of a block, from the answers of all shards."""
    own = next(i for i, ids in enumerate(table["doc_ids"]) if ids.is_valid)
    ids = table["doc_ids"][own].values
    n_tokens, n_known, base = np.frombuffer(table["begun"][own].as_buffer()).reshape(3, -1).copy()
    steps = np.zeros(len(ids), np.int64)
    for docs, part, rare, known, rare_base in zip(*(table[c].to_pylist() for c in list(ANSWER)[1:6])):
        docs, rare = np.frombuffer(docs, np.uint16), np.frombuffer(rare, np.uint16)
        steps[docs] += _wide(part, len(docs))
        n_known[rare] += _wide(known, len(rare))
        base[rare] += np.frombuffer(rare_base)
    return pa.table({"doc_id": ids, "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64),
                     "base_score": base, "score": steps * -PairTrie.STEP})


def _rare_scores(docs: DataFrame, counts: DataFrame, vocabulary, folds: int, held_out: int) -> DataFrame:
    """``doc_id`` and the ``score`` of its pairs of two words that are both outside the vocabulary."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        for ids, texts in _chunks(batches):
            words, doc = tokens(texts)
            rare = v.find(words) == len(v.words)
            at = np.flatnonzero(rare & np.r_[v.find(np.array([END])) == len(v.words), rare[:-1]])
            before, word, doc = np.r_[END, words[:-1]][at], words[at], doc[at]
            order = np.lexsort((word, before, doc))
            new = np.ones(len(order) + 1, bool)
            new[1:-1] = np.any([x[order[1:]] != x[order[:-1]] for x in (before, word, doc)], axis=0)
            starts = np.flatnonzero(new) if len(order) else np.zeros(1, np.int64)
            first = order[starts[:-1]]
            aside = np.array([fold_of(i, folds) == held_out for i in ids])
            for low in range(0, len(first), LOOKUPS):
                part = first[low:low + LOOKUPS]
                times = np.diff(starts[low:low + LOOKUPS + 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i in doc[part].tolist()], pa.int64()), pa.array(before[part].view(np.int64)),
                     pa.array(word[part].view(np.int64)), pa.array(times), pa.array(np.where(aside[doc[part]], 0, times))],
                    ["doc_id", "before", "word", "times", "learned"])

    v = vocabulary.value
    rows = docs.mapInArrow(pairs, "doc_id long, before long, word long, times long, learned long")
    rows = rows.join(counts.select(F.col("word").alias("before"), F.col("n").alias("n_before")), "before", "left")
    rows = rows.withColumn("seen", F.sum("learned").over(Window.partitionBy("before", "word"))).join(counts, "word", "left")
    before, n = F.coalesce("n_before", F.lit(0)), F.coalesce("n", F.lit(0))
    share = F.when(before > 0, 1 / (1 + F.pow(before / 20, F.lit(0.35)))).otherwise(1.0)
    plain = F.when(n > 0, (n - v.discount) / max(v.total, 1)).otherwise(float(v.plain(np.zeros(1))[0]))
    p = (1 - share) * F.col("seen") / F.greatest(before, F.lit(1)) + share * plain
    return rows.groupBy("doc_id").agg(F.sum(F.col("times") * F.log10(p)).alias("score"))


def score_texts(spark: SparkSession, docs: DataFrame, folds: int = 10, held_out: int = 0) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) with a model of those outside the held-out fold.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10-probability under single words with 0.1 added to each count) and
    ``score`` (under the model).  A NULL or empty text is one end token.  Rows that
    share a ``doc_id`` are one document, whose numbers add up.  An empty table
    gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    counts = stored(word_counts(texts, folds, held_out), spark, "word-counts")
    n, distinct, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1),
                                          F.count_if(F.col("n") == 2)).first()
    # The end token is always a context: it stands for the start of the next text.
    end = int(np.array([END]).view(np.int64)[0])
    top = counts.orderBy(F.desc(F.col("word") == end), F.desc("n"), "word").limit(CONTEXTS).toPandas()
    vocabulary = spark.sparkContext.broadcast(Vocabulary(
        top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), n, distinct, once, twice))
    shards = n // SHARD_TOKENS + 1
    packets = texts.mapInArrow(_send(vocabulary, shards, folds, held_out), _ddl(PACKET))
    answers = packets.groupBy("shard").applyInArrow(_answer(vocabulary), _ddl(ANSWER))
    sums = answers.groupBy("block").applyInArrow(
        _add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    rest = _rare_scores(texts, counts, vocabulary, folds, held_out).select(
        "doc_id", *[F.lit(0).cast(sums.schema[c].dataType).alias(c) for c in sums.columns[1:-1]], "score")
    total = sums.unionByName(rest).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in sums.columns[1:]])
    return total.select("doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "n_tokens", "n_known",
                        F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
