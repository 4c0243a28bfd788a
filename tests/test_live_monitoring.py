"""Route delays, input drift and retraining, against plain Python."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import classifier as CL
from flightdeck.operators import input_drift as ID
from flightdeck.operators import retraining as RT
from flightdeck.plans import live
from flightdeck.schema import MESSAGE_SCHEMA
from flightdeck.session import path_exists
from flightdeck.sources import message_log as ML
from flightdeck.streaming import jobs as J

PAST = "origin string, dest string, fl_date date, arr_delay float"


def plain_comparison(flights, history):
    """``flights`` maps (date, route) keys to delays; compares each with every past flight."""
    out = {}
    for (day, carrier, number, origin, dest), delay in flights.items():
        past = [h[3] for h in history if h[:2] == (origin, dest) and h[2] < day and h[3] is not None]
        out[day, carrier, number, origin, dest] = (
            delay, len(past), 100 * sum(x < delay for x in past) / len(past) if past else None)
    return out


def test_route_delays_follow_corrections(spark, tmp_path):
    rng = random.Random(3)
    first = date(2024, 11, 20)
    history = [(rng.choice(["JFK", "LAX", None]), rng.choice(["SFO", "LAX"]), first + timedelta(days=rng.randrange(40)),
                rng.choice([None, *map(float, range(-5, 6))])) for _ in range(800)]
    history += history[:50]
    latest, parts = {}, []
    for part in range(3):  # made-up flight reports, each of which may correct an earlier one
        rows = []
        for i in range(120):
            day = first + timedelta(days=rng.randrange(-2, 45))
            body = {"FL_DATE": str(day), "OP_CARRIER": "AA", "OP_CARRIER_FL_NUM": str(rng.randrange(2)),
                    "ORIGIN": rng.choice(["JFK", "XXX"]), "DEST": "SFO", "ARR_DELAY": rng.choice([None, -6.0, 0.0, 3.0, 9.0]),
                    "CANCELLED": rng.choice([0, 0, None, 1]), "DIVERTED": rng.choice([0, 0, 0, None, 1])}
            offset = part * 1000 + i
            rows.append((None, bytearray(json.dumps(body).encode()), "t", 0, offset, datetime(2025, 1, 1) + timedelta(seconds=offset)))
            latest[day, "AA", body["OP_CARRIER_FL_NUM"], body["ORIGIN"], "SFO"] = body
        parts.append(rows)
    log = ML.MessageLog.files(str(tmp_path / "log"))
    for rows in parts:
        ML.append_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1), log)
        J.await_all([J.start_route_delays(spark, log, spark.createDataFrame(history, PAST), str(tmp_path / "out"),
                                          str(tmp_path / "checkpoint"), trigger=J.Trigger(available_now=True))])
    arrived = {k: b["ARR_DELAY"] for k, b in latest.items()
               if b["ARR_DELAY"] is not None and b["CANCELLED"] != 1 and b["DIVERTED"] != 1}
    got = {tuple(r)[:5]: tuple(r)[5:] for r in J.read_route_delays(spark, str(tmp_path / "out")).collect()}
    assert got == plain_comparison(arrived, history)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_route_delays(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    history = [tuple(r) for r in spark.read.parquet(folder + "/flight_history.parquet").select(
        "origin", "dest", "fl_date", "arr_delay").collect()]
    status = live.live_flight_status(spark, folder).where("arr_delay IS NOT NULL").collect()
    arrived = {tuple(r)[:5]: r.arr_delay for r in status if r.cancelled != 1 and r.diverted != 1}
    sample = dict(sorted(arrived.items())[:300])
    got = {tuple(r)[:5]: tuple(r)[5:] for r in live.live_delays_against_history(spark, folder).collect()}
    assert got.keys() == arrived.keys()
    assert {k: got[k] for k in sample} == plain_comparison(sample, history)


def plain_drift(training, live_rows):
    out = {}
    for at, feature in enumerate(ID.NUMBERS + ID.TEXTS):
        t, l = (Counter(r[at] for r in rows if r[at] is not None) for rows in (training, live_rows))
        nt, nl = sum(t.values()), sum(l.values())
        drift = None
        if nt and nl:
            values = sorted({*t, *l})
            gaps = [t[x] / nt - l[x] / nl for x in values]
            drift = (sum(map(abs, gaps)) / 2 if feature in ID.TEXTS
                     else max(abs(sum(gaps[:i + 1])) for i in range(len(values))))
        out[feature] = (nt, nl, len(live_rows) - nl, sum(n for x, n in l.items() if x not in t),
                        None if drift is None else pytest.approx(drift, abs=1e-9))
    return out


@pytest.mark.parametrize("sizes", [(300, 200), (0, 50), (50, 0), (0, 0)])
def test_input_drift(spark, sizes):
    rng = random.Random(5)
    row = lambda low: (rng.choice([None, *range(low, 13)]), rng.randrange(1, 29), rng.randrange(1, 8),
                       rng.choice([None, 100.5, 200.0, 300.0 + low]), rng.choice([None, "AA", "aa", f"C{low}"]))
    training, flown = [row(1) for _ in range(sizes[0])], [row(6) for _ in range(sizes[1])]
    columns = "month int, dayofmonth int, dayofweek int, distance float, op_carrier string"
    got = ID.input_drift(*[spark.createDataFrame(rows, columns) for rows in (training, flown)]).collect()
    assert {r.feature: tuple(r)[1:] for r in got} == plain_drift(training, flown)


def made_up_history(spark, late_carrier: str, months: list[int], n: int = 300):
    """Flights of which exactly those of one carrier arrive late."""
    rows = [(2024, m, i % 28 + 1, i % 7 + 1, c, "JFK", "LAX", 20.0 if c == late_carrier else -5.0, 100.0 + i % 9,
             int(c == late_carrier)) for m in months for i in range(n) for c in [("AA", "DL")[i % 2]]]
    return spark.createDataFrame(rows, "year int, month int, dayofmonth int, dayofweek int, op_carrier string, origin string, "
                                       "dest string, arr_delay float, distance float, is_delay int")


def test_the_better_model_is_served(spark, tmp_path):
    old, new = made_up_history(spark, "AA", [1, 2]), made_up_history(spark, "DL", [2, 3])
    for name, history, refreshed, served in (("a", old, new, "retrained"), ("b", new, new, "current"),
                                             ("c", old.limit(0), new, "retrained"), ("d", old, new.limit(0), "current")):
        path = str(tmp_path / name)
        got = {r.model: r for r in RT.retrain_delay_model(history, refreshed, path).collect()}
        assert [m for m, r in got.items() if r.served] == [served], name
        assert path_exists(spark, path) == (name != "d")
        if name == "d":
            assert all(r.train_rows == r.test_rows == 0 and r.f1 is None for r in got.values())
            continue
        assert got["retrained"].test_rows == 300 and got["retrained"].train_rows == 300
        assert got["retrained"].accuracy == got["retrained"].f1 == 1.0
        newest = new.where("month = 3")
        scored = CL.score(CL.load_model(path), newest)
        assert scored.where(F.col("prediction") == F.col("is_delay")).count() == 300
