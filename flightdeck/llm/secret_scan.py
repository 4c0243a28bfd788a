"""Find secrets in texts: known formats, and random-looking strings by entropy.

Everything is a column expression, so the scan runs inside the JVM.

Known formats are assignments such as ``token = "..."``, access keys and long
hexadecimal strings.  Beyond them, a window slides over every long unbroken
string that mixes letters and digits.  The counts of its characters are updated
by the one that enters and the one that leaves, and with them the window's
Shannon entropy.  A string is a secret when some window reaches the limit of the
string's character class.  Strings on the allow list are left alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import free_name, let, text_or_empty

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = ("((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?"
          "([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = "(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
# Character classes with the least entropy, in bits, that a window of random characters exceeds.
CLASSES = (("[0-9]+", 99.0), ("[0-9a-fA-F]+", 2.9), ("[A-Z0-9]+", 3.5), ("[a-z0-9]+", 3.5),
           ("[A-Za-z0-9+/_=-]+", 3.9))
# Words and numbers joined by separators, UUIDs, and alphabets written out.  Possessive
# quantifiers keep long strings from recursing in the regex engine.
_WORD = "(?:(?:[A-Z]?[a-z]++|[A-Z]++)[0-9]{0,4}+|[0-9]++)"
ALLOWED = (f"{_WORD}(?:[-_/+=]++{_WORD})*+[-_/+=]*+",
           "[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}",
           "(?i).*(?:abcdefghij|0123456789|qwertyuiop).*")

_SPANS = "array<struct<start:int,kind:int,end:int>>"
_MARK, _OTHER = "\x01", "\x02"


def _spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans of the leftmost matches of ``pattern`` for which ``keep`` holds.

    Matches are set between marks, and the lengths of the parts give their
    places.  A mark that a text holds itself is first replaced by another
    control character, which no pattern knows.
    """
    parts = F.split(F.regexp_replace(F.translate(text, _MARK, _OTHER), F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}")),
                    _MARK, -1)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"),
                     F.array().cast(_SPANS).alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state.at + F.length(part)
        span = F.array(F.struct(state.at.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))).cast(_SPANS)
        taken = state.inside & keep(part) if keep else state.inside
        return F.struct(end.alias("at"), (~state.inside).alias("inside"),
                        F.when(taken, F.concat(state.found, span)).otherwise(state.found).alias("found"))

    found = F.aggregate(parts, start, step, lambda s: s.found)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` neighbouring characters of ``string``."""
    return let(F.transform(F.split(string, ""), lambda c: F.instr(F.lit(SYMBOLS), c)),
               lambda codes: _highest_entropy(codes, window))


def _highest_entropy(codes: Column, window: int) -> Column:
    weigh = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 2)])
    start = F.struct(F.lit(0).alias("i"), F.array_repeat(F.lit(0), len(SYMBOLS)).alias("counts"),
                     F.lit(0.0).alias("weight"), F.lit(1e9).alias("least"))

    def step(state: Column, code: Column) -> Column:
        gone = F.when(state.i >= window, F.element_at(codes, F.greatest(state.i - window + 1, F.lit(1))))
        same = gone.isNotNull() & (gone == code)
        more = F.element_at(state.counts, code)
        fewer = F.element_at(state.counts, F.coalesce(gone, F.lit(1)))
        weight = (state.weight
                  + F.when(same, 0.0).otherwise(F.get(weigh, more + 1) - F.get(weigh, more))
                  + F.when(gone.isNull() | same, 0.0).otherwise(F.get(weigh, F.greatest(fewer - 1, F.lit(0)))
                                                               - F.get(weigh, fewer)))
        counts = F.transform(state.counts, lambda n, k: n + F.when(k + 1 == code, 1).otherwise(0)
                             - F.when(k + 1 == F.coalesce(gone, F.lit(0)), 1).otherwise(0))
        least = F.when(state.i + 1 >= window, F.least(state.least, weight)).otherwise(state.least)
        return F.struct((state.i + 1).alias("i"), counts.alias("counts"), weight.alias("weight"),
                        least.alias("least"))

    return F.lit(math.log2(window)) - F.aggregate(codes, start, step, lambda s: s.least) / window


def looks_random(string: Column) -> Column:
    """Whether a long string of letters and digits is a secret by its entropy and on no allow list."""
    limit = F.coalesce(*[F.when(string.rlike(f"^(?:{c})$"), F.lit(bits)) for c, bits in CLASSES], F.lit(99.0))
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(f"^(?:{pattern})$")
    return F.when(allowed, False).otherwise(highest_entropy(string) >= limit)


def _covered(span: Column, known: Column) -> Column:
    """Whether the sorted spans ``known`` together cover all of ``span``."""
    reach = F.aggregate(known, span.start, lambda at, k: F.when(k.start <= at, F.greatest(at, k.end)).otherwise(at))
    return reach >= span.end


def secret_spans(text: Column) -> Column:
    """All secrets of a text as an array of (start, kind, end), sorted; ``kind`` counts along ``KINDS``.

    Places are code points, the end is exclusive.  A string found by entropy
    is listed unless known formats cover all of it, so spans may overlap.
    """
    text = text_or_empty(text)
    long_value = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8
    known = F.sort_array(F.concat(_spans(text, ASSIGN, 0, long_value), _spans(text, ACCESS, 1), _spans(text, HEX, 2)))
    random_ones = _spans(text, CANDIDATE, 3, looks_random)
    # One-element arrays bind the two lists, so that each is computed once.
    both = F.transform(F.array(F.struct(known.alias("known"), random_ones.alias("others"))), lambda x: F.concat(
        x.known, F.filter(x.others, lambda o: ~_covered(o, x.known))))
    return F.sort_array(F.get(both, 0))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs``.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the matches of
    each known format; ``base_sha256``, a digest of their spans; and ``spans``,
    all spans as ``kind:start:end``, joined by commas.  A NULL or empty text has
    none.  Repeated rows stay; other columns are ignored.
    """
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda k: F.size(F.filter("found", lambda s: s.kind == k)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("found", lambda s: s.kind < 3)), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``docs.text`` by ``mask``; columns and all other text stay as they are.

    A NULL or empty text stays as it is.  Repeated rows are treated alike, an
    empty table gives no rows, and further columns of any name are kept.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    text, found = F.col("text"), free_name("found", docs)

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state.at + 1, span.start - state.at)
        return F.struct(F.greatest(state.at, span.end).alias("at"),
                        F.when(span.start >= state.at, F.concat(state.out, kept, F.lit(mask)))
                        .otherwise(state.out).alias("out"))

    clean = F.aggregate(found, start, step, lambda s: F.concat(s.out, F.substring(text, s.at + 1, F.length(text))))
    changed = F.size(found) > 0
    out = docs.withColumn(found, secret_spans(text)).withColumn("text", F.when(changed, clean).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
