"""Message decoding, rejects, encoding and the live streams."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import messages as M
from flightdeck.operators.raw_files import RawFiles
from flightdeck.plans import live
from flightdeck.schema import EVENT_FIELDS, EVENT_NAMES, MESSAGE_SCHEMA
from flightdeck.sources.tables import read_table

from . import brute
from .conftest import rows_of


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_and_rejects_match_python_json(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    msgs = read_table(spark, folder, "flight_messages")
    want_ok, want_bad = [], []
    for r in msgs.collect():
        reason, values = brute.decode(r["value"])
        if reason is None:
            want_ok.append((r["partition"], r["offset"], *values))
        else:
            want_bad.append((r["partition"], r["offset"], reason))
    assert rows_of(M.decode_messages(msgs)) == sorted(want_ok, key=repr)
    got_bad = rows_of(M.message_rejects(msgs).select("partition", "offset", "reason"))
    assert got_bad == sorted(want_bad, key=repr)


def test_odd_values_decode_as_documented(spark):
    # Made-up message bodies covering the awkward cases.
    bodies = [
        b'{"FL_DATE": "2024-12-5", "DEP_DELAY": "n/a", "CANCELLED": 1.0, "EXTRA": 3}',
        b'{}', b'{"FL_DATE": "2024-12-0', b'\xff\xfe{}', None, b'[1]',
        b'{"ARR_DELAY": 0.0, "DIVERTED": 1}', b'{"a": 1} trailing',
        b'{"DEP_DELAY": NaN}', b"{'FL_DATE': '2024-12-05'}", b'{"TAXI_IN": 4}\n',
        b'{"FL_DATE": 20241205, "ORIGIN": null, "DISTANCE": 1e60, "DIVERTED": 3000000000}',
        b'{"OP_CARRIER": "AA", "CANCELLED": true, "AIR_TIME": "55"}',
    ]
    df = spark.createDataFrame([(None, b, "t", 0, i, None) for i, b in enumerate(bodies)],
                               "key binary, value binary, topic string, partition int, "
                               "offset long, timestamp timestamp")
    reasons = {r["offset"]: r["reason"] for r in M.message_rejects(df).collect()}
    assert reasons == {2: "not_json", 3: "not_utf8", 4: "null_value", 5: "not_json", 7: "not_json",
                       8: "not_json", 9: "not_json"}
    got = {r["offset"]: r for r in M.enrich_events(M.decode_messages(df)).collect()}
    assert got[0]["fl_date_ts"].day == 5 and got[0]["dep_delay"] is None and got[0]["cancelled"] is None
    assert got[1]["fl_date"] is None and got[1]["year"] is None
    assert got[6]["arr_delay"] == 0.0 and got[6]["is_delay_actual"] == 0 and got[6]["diverted"] == 1
    assert got[10]["taxi_in"] == 4.0
    assert got[11]["fl_date"] is None and got[11]["distance"] is None and got[11]["diverted"] is None
    assert got[12]["op_carrier"] == "AA" and got[12]["cancelled"] is None and got[12]["air_time"] is None


def test_only_one_whole_object_is_accepted(spark):
    # Made-up bodies, in a session that leaves the JSON settings at their defaults.
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    tails = ["", " ", "\n", "]", "}", ",", " x", "] x", "}]", '], "end": 1}', '}, "end": "1"}', ", {}", "{}", "//", "null", "\0"]
    heads = ['{"ORIGIN":"A"}', "{}", '{"ORIGIN":"B","ORIGIN":"A"}', '{"x":[1,{"y":2}],"ORIGIN":"A"}', '{"ORIGIN":"A"', '["A"]', '"A"',
             '{"ORIGIN":"A",}', "{'ORIGIN':'A'}", '{"ORIGIN":"A","x":NaN}', '{"ORIGIN":"A","x":01}']
    bodies = [(h + t).encode() for h in heads for t in tails]
    df = spark.createDataFrame([(None, bytearray(b), "t", 0, i, None) for i, b in enumerate(bodies)], MESSAGE_SCHEMA)
    got = {r["offset"]: r["origin"] for r in M.decode_messages(df).collect()}
    decoded = [brute.decode(b) for b in bodies]
    assert got == {i: values[EVENT_NAMES.index("origin")] for i, (reason, values) in enumerate(decoded) if reason is None}
    assert {r["offset"] for r in M.message_rejects(df).collect()} == set(range(len(bodies))) - set(got)


def test_messages_have_all_fields(spark, sf01):
    sent, _ = M.encode_messages(RawFiles(read_table(spark, sf01, "raw_csv_lines")).raw_rows())
    bodies = [json.loads(r.value.decode()) for r in sent.select("value").collect()]
    assert all(list(b) == [name for name, *_ in EVENT_FIELDS] for b in bodies)
    assert any(None in b.values() for b in bodies)


@pytest.mark.parametrize("zero_fill", [False, True])
def test_encoding_round_trips_through_decoding(spark, sf01, zero_fill):
    from pyspark.sql import Window
    raw = RawFiles(read_table(spark, sf01, "raw_csv_lines"))
    rows = raw.raw_rows()
    encoded, rejects = M.encode_messages(rows, zero_fill=zero_fill)
    file_id = F.dense_rank().over(Window.orderBy("file_name")).cast("int")
    msgs = encoded.select("file_name", "key", "value", F.lit("t").alias("topic"),
                          file_id.alias("partition"), F.col("line_no").alias("offset"),
                          F.current_timestamp().alias("timestamp"))
    files = {r["partition"]: r["file_name"] for r in msgs.select("partition", "file_name").distinct().collect()}
    decoded = {(files[r["partition"]], r["offset"]): tuple(r[c] for c in EVENT_NAMES)
               for r in M.decode_messages(msgs.drop("file_name")).collect()}
    assert len(decoded) == encoded.count() == rows.count() - rejects.count()
    expected, bad = {}, set()
    for r in rows.collect():
        vals = []
        for _, _, kind, raw_name in EVENT_FIELDS:
            v = r[raw_name]
            if kind.typeName() in ("float", "integer"):
                if v is not None and not brute.is_number(v):
                    bad.add((r["file_name"], r["line_no"]))
                conv = brute.f32 if kind.typeName() == "float" else brute.flag
                v = conv(v) if brute.is_number(v) else ((0.0 if kind.typeName() == "float" else 0)
                                                        if zero_fill else None)
            vals.append(v)
        expected[(r["file_name"], r["line_no"])] = tuple(vals)
    numeric = {raw for _, _, kind, raw in EVENT_FIELDS if kind.typeName() != "string"}
    assert numeric == set(M.ENCODED_NUMBER_FIELDS)
    assert set(decoded) == set(expected) - bad
    assert all(decoded[k] == expected[k] for k in decoded)
    keys = {(r["file_name"], r["line_no"]): r["key"] for r in encoded.collect()}
    assert all((keys[k] is None) == (expected[k][0] is None) for k in decoded)


def _batch_stats(spark, folder, zero_fill=False):
    msgs = read_table(spark, folder, "flight_messages")
    return M.monthly_stats(M.enrich_events(M.decode_messages(msgs)), zero_fill)


@pytest.mark.parametrize("zero_fill", [False, True])
def test_stream_statistics_equal_batch(spark, sf01, zero_fill):
    query = live.stream_monthly_stats_zero_fill if zero_fill else live.stream_monthly_stats
    assert rows_of(query(spark, sf01)) == rows_of(_batch_stats(spark, sf01, zero_fill))


def test_echo_and_enrich_streams_keep_every_message(spark, sf01):
    msgs = read_table(spark, sf01, "flight_messages")
    assert rows_of(live.echo_messages(spark, sf01)) == rows_of(msgs)
    want = M.enrich_events(M.decode_messages(msgs)).select(*M.ENRICHED_NAMES)
    assert rows_of(live.stream_enrich(spark, sf01)) == rows_of(want)


def test_fallback_scores_nothing_and_keeps_rows(spark, sf001):
    out = live.stream_score_fallback(spark, sf001)
    msgs = read_table(spark, sf001, "flight_messages")
    assert out.count() == M.decode_messages(msgs).count()
    assert out.where(F.col("predicted_is_delay").isNotNull()).count() == 0
    assert dict(out.dtypes)["predicted_is_delay"] == "int"


def test_late_messages_follow_append_dates(spark, sf01):
    import datetime as dt

    msgs = read_table(spark, sf01, "flight_messages")
    want = {}
    for r in msgs.collect():
        reason, values = brute.decode(r["value"])
        if reason is not None or values[0] is None:
            continue
        import re
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", values[0])
        if not m:
            continue
        try:
            d = dt.date(int(m[1]), int(m[2]), int(m[3]))
        except ValueError:
            continue
        nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
        key = (values[1], d.year, d.month)
        n, late = want.get(key, (0, 0))
        want[key] = (n + 1, late + (r["timestamp"].date() >= nxt))
    got = {(r["op_carrier"], r["year"], r["month"]): (r["messages"], r["late_messages"])
           for r in M.late_messages_by_month(msgs).collect()}
    assert got == want


def test_generated_messages_decode_like_strict_python_json(spark):
    import json
    import random

    rng = random.Random(11)
    # Made-up message bodies: random field values of every JSON type, missing
    # and extra fields, and some bodies cut short or garbled.
    choices = [lambda: rng.randint(-5, 5), lambda: rng.randint(2**31, 2**33), lambda: rng.random() * 100,
               lambda: round(rng.uniform(-50, 50), 2), lambda: "2024-12-%d" % rng.randint(1, 31),
               lambda: "n/a", lambda: None, lambda: True, lambda: [1], lambda: {"x": 1}]
    bodies = []
    for _ in range(300):
        obj = {}
        for j, _, _, _ in EVENT_FIELDS:
            if rng.random() < 0.85:
                obj[j] = rng.choice(choices)()
        if rng.random() < 0.2:
            obj["EXTRA"] = 1
        text = json.dumps(obj)
        cut = rng.random()
        if cut < 0.1:
            text = text[: rng.randint(0, len(text))]
        elif cut < 0.15:
            text = text + " x"
        bodies.append(text.encode("utf-8"))
    df = spark.createDataFrame([(None, b, "t", 0, i, None) for i, b in enumerate(bodies)],
                               "key binary, value binary, topic string, partition int, "
                               "offset long, timestamp timestamp")
    want_ok, want_bad = [], []
    for i, b in enumerate(bodies):
        reason, values = brute.decode(b)
        (want_ok if reason is None else want_bad).append(
            (0, i, *values) if reason is None else (0, i, reason))
    from .conftest import _norm
    normalized = sorted((tuple(_norm(v) for v in r) for r in want_ok), key=repr)
    assert rows_of(M.decode_messages(df)) == normalized
    assert rows_of(M.message_rejects(df).select("partition", "offset", "reason")) == \
        sorted(want_bad, key=repr)


def test_publishing_to_the_file_log_keeps_headers_and_unique_positions(spark, tmp_path, sf001):
    from flightdeck.sources import message_log as ML

    raw = RawFiles(read_table(spark, sf001, "raw_csv_lines"))
    messages, _ = M.encode_messages(raw.raw_rows())
    log = ML.MessageLog.files(str(tmp_path / "topic"))
    ML.publish(M.with_source_headers(messages), log, partitions=3)
    stored = spark.read.parquet(log.path)
    assert stored.count() == messages.count()
    assert stored.groupBy("partition", "offset").count().where("count > 1").count() == 0
    assert stored.where("key IS NULL AND partition <> 0").count() == 0
    back = stored.select(ML.header_value("file_name").alias("file_name"),
                         ML.header_value("line_no").cast("long").alias("line_no"), "key", "value")
    key = lambda r: (r["file_name"], r["line_no"], bytes(r["value"]))
    assert sorted(map(key, back.collect())) == sorted(map(key, messages.collect()))


def test_only_one_whole_object_decodes(spark):
    # Invented message bodies.
    bodies = ['{"ORIGIN":"A"}', ' {"ORIGIN":"A"} \n', '{"ORIGIN":"A"}{"ORIGIN":"B"}', '{"ORIGIN":"A"} x}',
              '{"ORIGIN":"A"},{"ORIGIN":"B"}', '{"ORIGIN":"A","ORIGIN":"B"}', "", "[{}]"]
    df = spark.createDataFrame([(0, i, None, b.encode()) for i, b in enumerate(bodies)],
                               "partition int, offset long, key binary, value binary")
    assert {r["offset"] for r in M.message_rejects(df).collect()} == {2, 3, 4, 6, 7}
