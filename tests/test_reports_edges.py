"""Report and streak rules on small invented flight rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightdeck.operators import reports as R
from flightdeck.operators import streaks as S
from flightdeck.schema import FLIGHT_NAMES, FLIGHT_SCHEMA

from .conftest import rows_of


def flights(spark, rows):
    """Invented flights: dicts with a date and a few measures; the rest NULL."""
    full = []
    for r in rows:
        d = r["fl_date"]
        base = dict.fromkeys(FLIGHT_NAMES)
        base.update(year=d.year, month=d.month, dayofmonth=d.day, dayofweek=d.isoweekday() % 7 + 1)
        base.update(r)
        a = base["arr_delay"]
        base["is_delay"] = None if a is None else int(a > 0)
        full.append(tuple(base[n] for n in FLIGHT_NAMES))
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


def day(y, m, d):
    return dt.date(y, m, d)


def test_delay_keeps_all_null_groups_and_null_carrier(spark):
    df = flights(spark, [
        {"fl_date": day(2024, 1, 1), "op_carrier": "AA", "dep_delay": 10.0, "arr_delay": -4.0},
        {"fl_date": day(2024, 1, 2), "op_carrier": "AA", "dep_delay": None, "arr_delay": 6.0},
        {"fl_date": day(2024, 1, 2), "op_carrier": "CX", "cancelled": 1},
        {"fl_date": day(2024, 1, 2), "op_carrier": None, "dep_delay": 3.0},
        {"fl_date": day(2024, 1, 2), "op_carrier": "aa ", "dep_delay": 1.0},
    ])
    got = {r["op_carrier"]: (r["avg_dep_delay"], r["avg_arr_delay"])
           for r in R.carrier_report(R.daily_cube(df), "delay", "total").collect()}
    assert got == {"AA": (10.0, 1.0), "CX": (None, None), None: (3.0, None), "aa ": (1.0, None)}


def test_disruption_counts_only_flags_equal_to_one(spark):
    df = flights(spark, [{"fl_date": day(2024, 3, d), "op_carrier": "AA", "cancelled": c, "diverted": v}
                         for d, c, v in [(1, 1, 0), (2, 0, None), (3, None, 1), (4, 0, 0)]])
    r = R.carrier_report(R.daily_cube(df), "disruption", "year").first()
    assert (r["canc_count"], r["div_count"], r["total_flights"]) == (1, 1, 4)
    assert r["canc_perc"] == 25.0 and r["div_perc"] == 25.0


def test_distance_drops_groups_without_distance(spark):
    df = flights(spark, [
        {"fl_date": day(2024, 3, 1), "op_carrier": "AA", "distance": 100.0, "cancelled": 1},
        {"fl_date": day(2024, 3, 1), "op_carrier": "AA", "distance": 250.0},
        {"fl_date": day(2024, 3, 1), "op_carrier": "BB", "distance": None},
    ])
    got = [tuple(r) for r in R.carrier_report(R.daily_cube(df), "distance", "total").collect()]
    assert got == [("AA", 350.0)]


def test_reports_from_cube_equal_direct_grouping(spark, sf01):
    from flightdeck.sources.tables import read_table
    hist = read_table(spark, sf01, "flight_history")
    cube = R.carrier_report_cube(hist)
    for kind in R.REPORT_KINDS:
        for grain in R.GRAINS:
            a = rows_of(R.carrier_report(cube, kind, grain))
            b = rows_of(R.carrier_report(R.daily_cube(hist), kind, grain))
            c = rows_of(R.carrier_report_from_flights(hist, kind, grain))
            assert a == b == c, (kind, grain)


def streak_input(spark, days):
    return flights(spark, [{"fl_date": d, "op_carrier": c, "arr_delay": a} for c, d, a in days])


def test_streak_splits_at_new_year_and_breaks(spark):
    df = streak_input(spark, [
        ("AA", day(2023, 12, 30), 5.0), ("AA", day(2023, 12, 31), 5.0),
        ("AA", day(2024, 1, 1), 5.0), ("AA", day(2024, 1, 2), 5.0),
        ("AA", day(2024, 2, 1), 1.0), ("AA", day(2024, 2, 2), 0.0), ("AA", day(2024, 2, 3), 1.0),
        ("AA", day(2024, 2, 4), None), ("AA", day(2024, 2, 5), 2.0),
        ("BB", day(2024, 5, 1), -1.0),
        ("CC", day(2024, 6, 1), 3.0), ("CC", day(2024, 6, 1), -2.0), ("CC", day(2024, 6, 2), 1.0),
    ])
    delayed = S.delayed_days(S.daily_arrival_delay(df))
    got = {(r["op_carrier"], r["year"]): r["max_consec_delay_days"]
           for r in S.max_delay_streak(delayed).collect()}
    assert got == {("AA", 2023): 2, ("AA", 2024): 2, ("CC", 2024): 2}
    runs = {(r["op_carrier"], r["fl_date"]): (r["run_start"], r["day_in_run"])
            for r in S.delay_streak_days(delayed).collect()}
    assert runs[("AA", day(2024, 1, 2))] == (day(2024, 1, 1), 2)
    assert runs[("AA", day(2024, 2, 3))] == (day(2024, 2, 3), 1)
    assert runs[("AA", day(2024, 2, 5))] == (day(2024, 2, 5), 1)


def test_streaks_equal_a_naive_loop(spark, sf01):
    from flightdeck.sources.tables import read_table
    daily = S.daily_arrival_delay(read_table(spark, sf01, "flight_history"))
    delayed = S.delayed_days(daily)
    days = {}
    for r in delayed.collect():
        days.setdefault((r["op_carrier"], r["year"]), set()).add(r["fl_date"])
    want = {}
    for key, ds in days.items():
        best = 0
        for d in ds:
            if d - dt.timedelta(days=1) in ds and (d - dt.timedelta(days=1)).year == d.year:
                continue
            n = 1
            while (d + dt.timedelta(days=n)) in ds and (d + dt.timedelta(days=n)).year == d.year:
                n += 1
            best = max(best, n)
        want[key] = best
    got = {(r["op_carrier"], r["year"]): r["max_consec_delay_days"]
           for r in S.max_delay_streak(delayed).collect()}
    assert got == want
    assert daily.where(F.col("avg_daily_arr_delay").isNull()).count() == 0


def test_generated_streaks_equal_a_naive_loop(spark):
    import random

    rng = random.Random(5)
    start = day(2022, 12, 1)
    # Invented flights: random carriers (a NULL one included) on random days
    # around two New Years, with delays that make some days delayed.
    rows = []
    for _ in range(1500):
        d = start + dt.timedelta(days=rng.randint(0, 430))
        carrier = rng.choice(["AA", "BB", None, "aa "])
        delay = rng.choice([None, -10.0, -1.0, 0.0, 1.0, 5.0, 30.0])
        rows.append((carrier, d, delay))
    df = streak_input(spark, rows)
    sums = {}
    for c, d, a in rows:
        if a is not None:
            s, n = sums.get((c, d), (0.0, 0))
            sums[(c, d)] = (s + a, n + 1)
    delayed = {}
    for (c, d), (s, n) in sums.items():
        if s / n > 0:
            delayed.setdefault((c, d.year), set()).add(d)
    want_runs, want_max = {}, {}
    for (c, y), ds in delayed.items():
        for d in ds:
            first = d
            while first - dt.timedelta(days=1) in ds and (first - dt.timedelta(days=1)).year == y:
                first -= dt.timedelta(days=1)
            pos = (d - first).days + 1
            want_runs[(c, d)] = (y, first, pos)
            want_max[(c, y)] = max(want_max.get((c, y), 0), pos)
    got_delayed = S.delayed_days(S.daily_arrival_delay(df))
    runs = {(r["op_carrier"], r["fl_date"]): (r["year"], r["run_start"], r["day_in_run"])
            for r in S.delay_streak_days(got_delayed).collect()}
    assert runs == want_runs
    got_max = {(r["op_carrier"], r["year"]): r["max_consec_delay_days"]
               for r in S.max_delay_streak(got_delayed).collect()}
    assert got_max == want_max
