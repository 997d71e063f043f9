"""Command line: run a named job over a folder of tables and write its result.

    python -m examflow list
    python -m examflow run predicted_class_shares --tables /data/tables --out /data/out/shares
    python -m examflow run score_with_coefficients --tables /data/tables --out /data/out/scored \\
        --param model_id=exam_lr_v1 --format csv

    python -m examflow stream landing --source broker:9092 --format kafka \
        --out /lake/landed --checkpoint /lake/_ck/landing --every 60

    python -m examflow train --landed /lake/landed --model-path /lake/models/exam_lr
    python -m examflow score --landed /lake/landed --model-path /lake/models/exam_lr --out /lake/predictions
    python -m examflow compact --landed /lake/landed --compacted /lake/landed_compacted

Jobs are the public functions of ``examflow.plans`` whose first two
parameters are ``(spark, tables_dir)``; ``--param`` sets their keyword
parameters (values are parsed as int or float when they look like one).
``stream`` starts one of the streaming queries and waits for it; without
``--every`` it drains what is available and stops.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from examflow.plans import evaluation, exams, fitting, logs, messages, monitoring, records, streams

_MODULES = (exams, messages, records, evaluation, fitting, logs, monitoring, streams)


def jobs() -> dict[str, Callable]:
    """Named jobs, discovered from the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="examflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--param", action="append", default=[], help="keyword parameter, key=value")
    run.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    publish = sub.add_parser("publish", help="encode a raw export in CSV files and publish it on a topic")
    publish.add_argument("--csv", required=True, help="header CSV file or folder")
    publish.add_argument("--target", required=True, help="Kafka bootstrap servers or a log folder")
    publish.add_argument("--format", default="parquet", help="kafka, or the file format of the log")
    publish.add_argument("--topic", default="exams.v1")
    publish.add_argument("--master", default=None)
    summarize = sub.add_parser("summarize-log", help="print each class's count and share from prediction logs")
    summarize.add_argument("--log", required=True, help="a log file or folder")
    summarize.add_argument("--master", default=None)
    landed = {name: sub.add_parser(name, help=text) for name, text in (
        ("train", "train a model on a landed folder"), ("score", "score a landed folder with a stored model"),
        ("compact", "merge the small parts of a landed folder"))}
    for command in landed.values():
        command.add_argument("--landed", required=True, help="folder that a landing stream writes")
        command.add_argument("--landed-format", default="parquet", choices=["parquet", "csv"])
        command.add_argument("--compacted", required=command is landed["compact"], help="where merged parts and their record are")
        command.add_argument("--master", default=None)
    for name in ("train", "score"):
        landed[name].add_argument("--model-path", required=True, help="weight table")
    landed["train"].add_argument("--model-id", default="exam_lr")
    landed["train"].add_argument("--c", type=float, default=None, help="inverse penalty; trains on all records")
    landed["score"].add_argument("--out", required=True, help="folder for the predicted classes")
    landed["compact"].add_argument("--target-bytes", type=int, default=128 * 1024 * 1024)
    stream = sub.add_parser("stream", help="start a streaming query")
    stream.add_argument("kind", choices=sorted(_STREAMS))
    stream.add_argument("--source", required=True, help="Kafka bootstrap servers or a log folder")
    stream.add_argument("--format", default="parquet", help="kafka, or the file format of the log")
    stream.add_argument("--topic", default="exams.v1")
    stream.add_argument("--out", default=None, help="output folder (table; the log goes to <out>_log)")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--model-path", default=None, help="stored weight table (scoring, class-counts)")
    stream.add_argument("--every", type=int, default=None, help="trigger interval in seconds")
    stream.add_argument("--sink-format", default="parquet", choices=["parquet", "csv"], help="format of landed records")
    stream.add_argument("--option", action="append", default=[], help="source option, key=value")
    stream.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "stream":
        if not args.out and args.kind != "console":
            parser.error("--out is required for " + args.kind)
        return _stream(args)
    if args.command in ("train", "score", "compact"):
        return _landed(args)
    if args.command in ("publish", "summarize-log"):
        return _publish(args) if args.command == "publish" else _summarize(args)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    from examflow.session import build_session
    spark = build_session(app_name=f"examflow-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0


def _publish(args) -> int:
    from examflow.session import build_session
    spark = build_session(app_name="examflow-publish", master=args.master)
    sent = exams.publish_exam_csv(spark, args.csv, args.target, args.topic, args.format)
    print(f"published {sent} messages to {args.topic}")
    return 0


def _landed(args) -> int:
    from examflow.plans import landed as L
    from examflow.session import build_session
    spark = build_session(app_name=f"examflow-{args.command}", master=args.master)
    if args.command == "compact":
        parts = L.compact_landed(spark, args.landed, args.compacted, args.landed_format, args.target_bytes)
        print(f"readers take {parts} parts now")
        return 0
    records = L.read_landed(spark, args.landed, args.landed_format, args.compacted)
    if args.command == "score":
        L.score_landed(records, args.model_path, args.out)
        return 0
    accuracy = L.train_from_landed(records, args.model_path, args.model_id, args.c)
    print(f"model stored at {args.model_path}" + ("" if accuracy is None else f", holdout accuracy {accuracy:.4f}"))
    return 0


def _summarize(args) -> int:
    from examflow.operators.summary import log_summary
    from examflow.session import build_session
    from examflow.sources.files import read_log_lines
    spark = build_session(app_name="examflow-summarize-log", master=args.master)
    for row in log_summary(read_log_lines(spark, args.log)).collect():  # one row per class
        print(row["line"])
    return 0


_STREAMS = {"console", "landing", "scoring", "replay", "follow", "parse-counts", "class-counts"}


def _stream(args) -> int:
    from examflow.operators.models import LinearModel
    from examflow.plans import streams as S
    from examflow.session import build_session

    spark = build_session(app_name=f"examflow-stream-{args.kind}", master=args.master)
    trigger = {"processingTime": f"{args.every} seconds"} if args.every else {"availableNow": True}
    common = dict(topic=args.topic, fmt=args.format, trigger=trigger,
                  source_options=dict(o.split("=", 1) for o in args.option))
    if args.kind in ("console", "scoring", "class-counts"):
        if not args.model_path:
            raise SystemExit("--model-path is required for " + args.kind)
        model = LinearModel.load(spark, args.model_path)
    if args.kind == "landing":
        q = S.run_landing(spark, args.source, args.out, args.checkpoint, sink_format=args.sink_format, **common)
    elif args.kind == "replay":
        q = S.run_replay(spark, args.source, args.out, args.checkpoint, **common)
    elif args.kind == "follow":
        q = S.run_follow(spark, args.source, args.out, args.checkpoint, **common)
    elif args.kind == "console":
        q = S.run_console(spark, args.source, model, args.checkpoint, **common)
    elif args.kind == "scoring":
        q = S.run_scoring(spark, args.source, model, args.out, args.out + "_log", args.checkpoint, **common)
    elif args.kind == "parse-counts":
        q = S.run_parse_counts(spark, args.source, args.out, args.checkpoint, **common)
    else:
        q = S.run_class_counts(spark, args.source, model, args.out, args.checkpoint, **common)
    S.drain(q)
    return 0


if __name__ == "__main__":
    sys.exit(main())
