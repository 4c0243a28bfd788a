"""Column expressions checked against plain-Python rules on generated values."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from pyspark.sql import functions as F

from flightdeck.functions import text as TX
from flightdeck.functions import values as V

from . import brute

ALPHABET = 'ab ,"é x1-.'


def random_fields(rng: random.Random) -> list[str]:
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12)))
            for _ in range(rng.randint(1, 15))]


def test_split_and_unquote_invert_a_csv_writer(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        fields = random_fields(rng)
        buf = io.StringIO()
        csv.writer(buf, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                   lineterminator="").writerow(fields)
        rows.append((i, buf.getvalue(), fields))
    df = spark.createDataFrame([(i, line) for i, line, _ in rows], "i int, line string")
    parsed = df.select("i", F.transform(TX.split_fields(TX.clean_line(F.col("line"))), TX.unquote)
                       .alias("fields"))
    got = {r["i"]: r["fields"] for r in parsed.collect()}
    for i, line, fields in rows:
        want = [f if f != "" else None for f in fields]
        if line == "":
            continue
        assert got[i] == want, line


def test_numbers_dates_and_flags_follow_their_patterns(spark):
    # Made-up field texts, the awkward ones included.
    texts = ["-7.00", "12", "+3.5", "12,5", "abc", "N/A", "NaN", "-", "1.", ".5", " 5", "1e3",
             "2024-02-29", "2024-02-30", "2024-2-3", "2024-13-01", "0959", "1.00", "0.99", "-1.5"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    out = df.select("t", V.is_number(F.col("t")).alias("num"), V.to_float(F.col("t")).alias("f"),
                    V.to_flag(F.col("t")).alias("flag"), V.parse_strict_date(F.col("t")).alias("d"),
                    V.parse_loose_date(F.col("t")).alias("ld")).collect()
    for r in out:
        t = r["t"]
        assert bool(r["num"]) == brute.is_number(t)
        assert r["f"] == brute.f32(t)
        assert r["flag"] == brute.flag(t)
        assert r["d"] == brute.strict_date(t)
    loose = {r["t"]: r["ld"] for r in out}
    assert loose["2024-2-3"] == dt.date(2024, 2, 3) and loose["2024-13-01"] is None


def test_delay_flag_and_percentage(spark):
    df = spark.createDataFrame([(-1.0, 1, 4), (0.0, 0, 4), (1.0, 3, 0), (None, None, 2)],
                               "d float, part long, whole long")
    got = df.select(V.delay_flag(F.col("d")).alias("f"),
                    V.percentage(F.col("part"), F.col("whole")).alias("p")).collect()
    assert [r["f"] for r in got] == [0, 0, 1, None]
    assert [r["p"] for r in got] == [25.0, 0.0, None, None]


def test_line_separators_inside_values(spark):
    from flightdeck.functions import text, values

    lines = ['"a\u0085b",1', '"a\rb","x""y"', '"12"5,"cut off', 'a\u2028b,""']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    fields = text.split_fields(F.col("line"))
    got = [tuple(r) for r in df.select(text.field_at(fields, F.lit(0)), text.field_at(fields, F.lit(1))).collect()]
    assert got == [("a\u0085b", "1"), ("a\rb", 'x"y'), ("125", "cut off"), ("a\u2028b", None)]
    numbers = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "t string")
    assert [r[0] for r in numbers.select(values.is_number(F.col("t"))).collect()] == [True, False, False]
