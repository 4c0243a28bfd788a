"""Live queries: failures surface, replays add nothing, state width is fixed."""

from __future__ import annotations

import os

import pytest

from flightdeck.operators import messages as M
from flightdeck.plans.live import stored_log
from flightdeck.sources import message_log as ML
from flightdeck.sources.tables import read_table
from flightdeck.streaming import jobs as J
from flightdeck.streaming.sinks import UpsertFolderSink, read_appended, read_upserted


def test_a_failing_query_is_raised_while_the_other_runs(spark, tmp_path, sf001):
    out = str(tmp_path)
    log = stored_log(sf001)

    def failing_sink(batch, batch_id):
        raise RuntimeError("sink unavailable")

    broken = (M.decode_messages(J.ML.read_stream(spark, log)).writeStream
              .foreachBatch(failing_sink).option("checkpointLocation", out + "/ck-broken").start())
    steady = J.start_monthly_stats(spark, log, out + "/stats", out + "/ck-stats",
                                   trigger=J.Trigger("5 seconds"))
    with pytest.raises(Exception, match="sink unavailable"):
        J.await_all([steady, broken])
    assert not steady.isActive


def test_replayed_batch_adds_no_events(spark, tmp_path, sf001):
    out = str(tmp_path)
    log = ML.MessageLog.files(out + "/log", options={"maxFilesPerTrigger": 1})
    messages = read_table(spark, sf001, "flight_messages")
    ML.append_messages(messages, log, messages_per_file=messages.count() // 3)
    drain = J.Trigger(available_now=True)
    ck = out + "/ck-events"
    J.await_all([J.start_events(spark, log, out + "/events", out + "/rejects", ck, None,
                                allow_no_model=True, trigger=drain)])
    commits = sorted((n for n in os.listdir(ck + "/commits") if n.isdigit()), key=int)
    assert len(commits) >= 2
    # Remove the last commit marker of this test's own checkpoint, as a crash would.
    from flightdeck.session import delete_own_path
    delete_own_path(spark, os.path.join(ck, "commits", commits[-1]))
    J.await_all([J.start_events(spark, log, out + "/events", out + "/rejects", ck, None,
                                allow_no_model=True, trigger=drain)])
    events = read_appended(spark, out + "/events")
    msgs = read_table(spark, sf001, "flight_messages")
    assert events.count() == M.decode_messages(msgs).count()
    assert events.groupBy("partition", "offset").count().where("count > 1").count() == 0
    rejects = read_appended(spark, out + "/rejects")
    assert rejects.count() == M.message_rejects(msgs).count()


def test_statistics_state_keeps_its_width(spark, tmp_path, sf001):
    out = str(tmp_path)
    log = stored_log(sf001)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        J.await_all([J.start_monthly_stats(spark, log, out + "/stats", out + "/ck",
                                           trigger=J.Trigger(available_now=True))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    state = os.listdir(os.path.join(out, "ck", "state", "0"))
    assert len([d for d in state if d.isdigit()]) == J.STATE_PARTITIONS
    assert read_upserted(spark, out + "/stats").count() > 0


def test_upserts_keep_other_groups_and_few_folders(spark, tmp_path):
    path = str(tmp_path / "stats")
    sink = UpsertFolderSink(path, ["k"])
    schema = "k string, n long"
    sink(spark.createDataFrame([("a", 0), (None, 0)], schema), 0)
    for i in range(1, 9):
        sink(spark.createDataFrame([("a", i)], schema), i)
    sink(spark.createDataFrame([("a", 8)], schema), 8)  # a replay
    assert {tuple(r) for r in read_upserted(spark, path).collect()} == {("a", 8), (None, 0)}
    assert len(os.listdir(path)) == UpsertFolderSink.KEPT
    # A folder left half written by a crash is passed over.
    os.makedirs(path + "/batch_id=9")
    assert read_upserted(spark, path).count() == 2


def test_both_live_queries_drain_the_log(spark, tmp_path, sf001):
    out = str(tmp_path)
    J.await_all(J.run_live(spark, stored_log(sf001), out, None, allow_no_model=True, drain=True))
    messages = read_table(spark, sf001, "flight_messages")
    decoded = M.decode_messages(messages)
    assert read_appended(spark, out + "/events").count() == decoded.count()
    assert read_appended(spark, out + "/rejects").count() == M.message_rejects(messages).count()
    expected = M.monthly_stats(M.enrich_events(decoded), False)
    live = read_upserted(spark, out + "/stats").select(*J.STATS_KEYS)
    assert sorted(map(str, live.collect())) == sorted(map(str, expected.select(*J.STATS_KEYS).collect()))


def test_a_table_of_many_files_streams_in_place(spark, tmp_path, sf001):
    messages = read_table(spark, sf001, "flight_messages")
    messages.repartition(3).write.parquet(str(tmp_path / "flight_messages.parquet"))
    J.await_all([J.start_echo(spark, stored_log(str(tmp_path)), str(tmp_path / "echo"), str(tmp_path / "ck"),
                              J.Trigger(available_now=True))])
    assert spark.read.parquet(str(tmp_path / "echo")).count() == messages.count()


def test_publishes_continue_the_offsets(spark, tmp_path):
    log = ML.MessageLog.files(str(tmp_path / "topic"))
    # Made-up messages.
    rows = spark.createDataFrame([(b"a", b"{}"), (None, b"{}")], "key binary, value binary")
    ML.publish(rows, log)
    ML.publish(rows, log)
    assert ML.read_batch(spark, log).select("partition", "offset").distinct().count() == 4


def test_document_keys_keep_null_parts_apart(spark):
    from flightdeck.streaming.sinks import document_key
    # Made-up keys: a NULL carrier and a carrier literally named "null".
    df = spark.createDataFrame([(None, 2024, 1), ("null", 2024, 1), ("AA", None, 1)],
                               "op_carrier string, year int, month int")
    keys = [r[0] for r in df.select(document_key("op_carrier", "year", "month")).collect()]
    assert len(set(keys)) == 3


def test_live_predictions_equal_batch_scoring(spark, tmp_path, sf01):
    from flightdeck.operators import classifier as CL
    out = str(tmp_path)
    model_path = out + "/model"
    CL.train_label(read_table(spark, sf01, "flight_history"), "is_delay", model_path)
    log = stored_log(sf01)
    J.await_all([J.start_events(spark, log, out + "/events", out + "/rejects", out + "/ck",
                                model_path, trigger=J.Trigger(available_now=True))])
    live = {(r["partition"], r["offset"]): r["predicted_is_delay"]
            for r in read_appended(spark, out + "/events").collect()}
    enriched = M.enrich_events(M.decode_messages(read_table(spark, sf01, "flight_messages")))
    batch = {(r["partition"], r["offset"]): r["prediction"]
             for r in CL.score(CL.load_model(model_path), enriched).collect()}
    assert live == batch
    assert any(v is None for v in live.values()) and any(v == 1 for v in live.values())
