"""Command-line entry: ``python -m flightdeck <job> [options]``.

Jobs: prepare, refresh, cube, publish, nightly, train, live.  Paths may be any
Hadoop-compatible URI.  Delivered files are given either as a table in the
``(file_name, line_no, line)`` layout (``--lines-table``) or as a glob of text
files (``--files``).
"""

from __future__ import annotations

import argparse
import json

from flightdeck import jobs
from flightdeck.session import LARGE_CLUSTER_CONF, build_session
from flightdeck.sources.delivered_files import read_delivered_files
from flightdeck.sources.message_log import MessageLog
from flightdeck.sources.serving import ServingSink
from flightdeck.sources.tables import read_flights


def _lines(spark, args):
    if args.files:
        return read_delivered_files(spark, args.files)
    return spark.read.parquet(args.lines_table)


def _sink(args) -> ServingSink:
    if args.sink == "elasticsearch":
        opts = dict(kv.split("=", 1) for kv in args.es_option or [])
        return ServingSink("elasticsearch", options=opts)
    return ServingSink("files", args.sink_root)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="flightdeck")
    parser.add_argument("--large-cluster", action="store_true",
                        help="size shuffles and input splits for many terabytes")
    sub = parser.add_subparsers(dest="job", required=True)

    def delivered(p):
        g = p.add_mutually_exclusive_group(required=True)
        g.add_argument("--files", help="glob of delivered text files")
        g.add_argument("--lines-table", help="Parquet table of (file_name, line_no, line)")
        p.add_argument("--rejects", required=True, help="folder for refused files and lines")

    def serving(p):
        p.add_argument("--sink", choices=["files", "elasticsearch"], default="files")
        p.add_argument("--sink-root", help="root folder for the files sink")
        p.add_argument("--es-option", action="append", help="connector option key=value")

    for name in ("prepare", "refresh"):
        p = sub.add_parser(name)
        delivered(p)
        p.add_argument("--table", required=True)
    p = sub.add_parser("publish")
    p.add_argument("--table", required=True)
    p.add_argument("--cube", help="publish from this stored per-day aggregate instead")
    serving(p)
    p = sub.add_parser("cube", help="build the stored per-day aggregate of a table")
    p.add_argument("--table", required=True)
    p.add_argument("--cube", required=True)
    p = sub.add_parser("nightly")
    delivered(p)
    p.add_argument("--table", required=True)
    p.add_argument("--cube", help="stored per-day aggregate, updated for the touched months only")
    serving(p)
    p = sub.add_parser("train")
    p.add_argument("--table", required=True)
    p.add_argument("--models", required=True)
    p = sub.add_parser("live")
    p.add_argument("--kafka-servers")
    p.add_argument("--topic", default="flight-events")
    p.add_argument("--log-dir", help="file-backed message log instead of Kafka")
    p.add_argument("--source-option", action="append", default=[],
                   help="stream source option key=value, such as maxOffsetsPerTrigger=1000000")
    p.add_argument("--model", help="saved delay model")
    p.add_argument("--allow-no-model", action="store_true")
    p.add_argument("--zero-fill", action="store_true")
    p.add_argument("--out", required=True, help="folder for sinks and checkpoints")
    p.add_argument("--drain", action="store_true", help="stop once the log is read")
    p.add_argument("--index-option", action="append",
                   help="write events and statistics to serving indexes; connector option key=value")
    args = parser.parse_args(argv)

    spark = build_session(f"flightdeck-{args.job}", conf=LARGE_CLUSTER_CONF if args.large_cluster else None)
    if args.job == "prepare":
        print(json.dumps(jobs.prepare(spark, _lines(spark, args), args.table, args.rejects)))
    elif args.job == "refresh":
        print(json.dumps(jobs.refresh(spark, _lines(spark, args), args.table, args.rejects)))
    elif args.job == "publish":
        if args.cube:
            out = jobs.publish(spark, None, _sink(args), daily=jobs.read_daily_cube(spark, args.cube))
        else:
            out = jobs.publish(spark, read_flights(spark, args.table), _sink(args))
        out.show(truncate=False)
    elif args.job == "cube":
        jobs.update_daily_cube(spark, args.table, args.cube)
    elif args.job == "nightly":
        jobs.nightly(spark, _lines(spark, args), args.table, args.rejects, _sink(args),
                     cube_path=args.cube).show(truncate=False)
    elif args.job == "train":
        jobs.train(spark, read_flights(spark, args.table), args.models).show(truncate=False)
    elif args.job == "live":
        from flightdeck.streaming import jobs as live
        options = dict(kv.split("=", 1) for kv in args.source_option)
        log = (MessageLog.files(args.log_dir, args.topic, options) if args.log_dir
               else MessageLog("kafka", args.topic, args.kafka_servers, options=options))
        index_options = dict(kv.split("=", 1) for kv in args.index_option) if args.index_option else None
        live.await_all(live.run_live(spark, log, args.out, args.model,
                                     allow_no_model=args.allow_no_model, zero_fill=args.zero_fill,
                                     drain=args.drain, index_options=index_options))


if __name__ == "__main__":
    main()
