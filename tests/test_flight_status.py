"""Current flight status and what builds on it, against plain Python over the same messages."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import cleaning as C
from flightdeck.operators import flight_status as FS
from flightdeck.operators import messages as M
from flightdeck.operators.raw_files import RawFiles
from flightdeck.plans import live
from flightdeck.schema import MESSAGE_SCHEMA
from flightdeck.sources import message_log as ML
from flightdeck.sources.tables import read_table
from flightdeck.streaming import jobs as J
from flightdeck.streaming.sinks import ChangeFolderSink, read_upserted

from .conftest import rows_of


def plain_status(messages) -> dict[tuple, list]:
    """Latest decoded event, number of messages and last time per flight."""
    events = M.enrich_events(M.decode_messages(messages, keep=("timestamp", "partition", "offset"))).collect()
    flights = defaultdict(list)
    for e in events:
        key = tuple(e[c] for c in FS.FLIGHT_KEY)
        if None not in key:
            flights[key].append(((e.timestamp, e.partition, e.offset), tuple(e[c] for c in FS.STATUS_VALUES)))
    return {k: [*max(v)[1], len(v), max(v)[0][0]] for k, v in flights.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_equals_the_latest_messages(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {tuple(r)[:5]: list(r)[5:] for r in live.live_flight_status(spark, folder).collect()}
    assert got == plain_status(read_table(spark, folder, "flight_messages"))


def made_up_messages(seed: int) -> list[tuple]:
    """Reports of few flights, many of them sent again or corrected."""
    rng = random.Random(seed)
    start = datetime(2025, 1, 1)
    rows = []
    for offset in range(400):
        body = {"FL_DATE": f"2024-12-{rng.randrange(1, 4)}", "OP_CARRIER": rng.choice(["AA", "DL"]), "OP_CARRIER_FL_NUM": "1",
                "ORIGIN": rng.choice(["JFK", None, "LAX"]), "DEST": "SFO", "ARR_DELAY": rng.choice([None, -3.0, 12.0]),
                "CANCELLED": rng.choice([0, 1, None]), "DISTANCE": rng.choice([100.0, None])}
        rows.append((None, bytearray(json.dumps(body).encode()), "t", rng.randrange(3), offset,
                     start + timedelta(seconds=rng.randrange(50))))
    return rows


def drain(spark, parts, tmp_path):
    """Feed the parts to the stream one after the other, with a restart between them."""
    log = ML.MessageLog.files(str(tmp_path / "log"))
    for part in parts:
        ML.append_messages(spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1), log)
        J.await_all([J.start_flight_status(spark, log, str(tmp_path / "status"), str(tmp_path / "checkpoint"),
                                           stats_path=str(tmp_path / "stats"), trigger=J.Trigger(available_now=True))])
    return ChangeFolderSink(str(tmp_path / "status"), FS.FLIGHT_KEY).read(spark), read_upserted(spark, str(tmp_path / "stats"))


def test_order_of_reading_changes_nothing_and_corrections_replace(spark, tmp_path):
    rows = made_up_messages(1)
    shuffled = random.Random(2).sample(rows, len(rows))
    status, stats = drain(spark, [rows[:150], rows[150:]], tmp_path / "a")
    other, other_stats = drain(spark, [shuffled[:100], shuffled[100:300], shuffled[300:]], tmp_path / "b")
    assert rows_of(status) == rows_of(other)
    assert rows_of(stats) == rows_of(other_stats) == rows_of(FS.monthly_status_stats(status))
    assert {tuple(r)[:5]: list(r)[5:] for r in status.collect()} == plain_status(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    again = max(rows, key=lambda r: (r[5], r[3], r[4]))
    repeated, _ = drain(spark, [[*rows, (*again[:4], 9999, again[5] + timedelta(hours=1))]], tmp_path / "c")
    assert rows_of(repeated.drop("messages", "last_seen")) == rows_of(status.drop("messages", "last_seen"))


def test_changes_are_merged_and_replays_are_harmless(spark, tmp_path):
    sink = ChangeFolderSink(str(tmp_path), ["k"], merge_after=3)
    want = {}
    for i in range(8):
        batch = {k: (i * 10 + k) if k else None for k in range(i % 4 + 1)}
        want |= batch
        df = spark.createDataFrame(list(batch.items()), "k int, v int")
        sink(df, i)
        sink(df, i)
        assert dict(map(tuple, sink.read(spark).collect())) == want
    assert sorted(p.name for p in (tmp_path / "merged").iterdir()) == ["batch_id=2", "batch_id=5"]


def test_reconciliation_follows_its_definition(spark):
    day, other = date(2024, 12, 1), date(2025, 3, 1)
    key = lambda n, d=day: (d, "AA", str(n), "JFK", "LAX")
    # (flight, cancelled, diverted, arrival delay), made up: several file rows of one flight count once.
    filed = [(*key(1), 0, 0, 5.0), (*key(1), 1, 0, 7.0), (*key(2), 0, 0, None), (*key(3), 1, None, 3.0), (*key(4), 0, 0, 1.0),
             (*key(5), 0, 1, -2.0), (*key(5), 0, 1, 4.0), (day, None, "9", "JFK", "LAX", 0, 0, 1.0)]
    live_rows = [(*key(1), 1, 0, 5.0), (*key(2), 0, 0, 0.0), (*key(3), 0, 0, 9.0), (*key(5), 0, 0, 1.0), (*key(6), 0, 0, 0.0),
                 (*key(7, other), 0, 0, 0.0)]
    columns = "{} date, op_carrier string, op_carrier_fl_num string, origin string, dest string, cancelled int, diverted int, arr_delay float"
    flights = spark.createDataFrame(filed, columns.format("fl_date")).withColumns(
        {"year": F.year("fl_date"), "month": F.month("fl_date")})
    compared = FS.compare_with_files(flights, spark.createDataFrame(live_rows, columns.format("fl_date_ts")))
    assert FS.reconciliation(compared).collect() == [("AA", 2024, 12, 5, 5, 4, 1, 1, 2, 2)]
    findings = {r.op_carrier_fl_num: r.finding for r in FS.reconciliation_findings(compared).collect()}
    assert findings == {"3": "differs", "4": "missed", "5": "differs", "6": "unconfirmed"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reconciliation_adds_up(spark, scale):
    rows = live.reconcile_live_feed(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).collect()
    assert sum(r.file_flights for r in rows) > 0 and sum(r.live_flights for r in rows) > 0
    for r in rows:
        assert r.matched + r.missed == r.file_flights and r.matched + r.unconfirmed == r.live_flights
        assert max(r.status_differs, r.delay_differs) <= r.matched


def test_files_sent_as_messages_are_confirmed(spark, sf01):
    raw = RawFiles(read_table(spark, sf01, "raw_csv_lines")).raw_rows()
    sent, rejects = M.encode_messages(raw, zero_fill=True)
    messages = sent.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                           F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    compared = FS.compare_with_files(C.dedup_flights(C.typed_flights(raw)), FS.flight_status(messages))
    rows = FS.reconciliation(compared).collect()
    assert sum(r.missed for r in rows) <= rejects.count() < sum(r.matched for r in rows)
    assert sum(r.unconfirmed + r.status_differs + r.delay_differs for r in rows) == 0
