"""Run one job from the command line and write its result as Parquet, or score a topic.

    python -m quotecast JOB DATA_DIR OUTPUT_DIR [--master local[8]]
    python -m quotecast --list
    python -m quotecast score-topic --broker B --topic T --tickers FILE --output DIR --checkpoint DIR
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quotecast.functions.model import TEST_MODEL
from quotecast.plans import (
    archive,
    bars_table,
    event_bars,
    forecasts,
    ingest,
    messages,
    models,
    monitoring,
    series,
    streams,
)
from quotecast.sources import registry, topic
from quotecast.streaming.scorer import AVAILABLE_NOW, Trigger

JOB_MODULES = [messages, ingest, streams, archive, models, forecasts, bars_table, monitoring, event_bars, series]


def jobs() -> dict:
    """Every public job of the plan modules: functions taking (spark, data_dir, ...)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _session(name: str, master: str | None):
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"quotecast-{name}").config("spark.sql.session.timeZone", "UTC")
    return (builder.master(master) if master else builder).getOrCreate()


def score_topic(argv: list[str]) -> int:
    """Score the new records of a topic; a later run with the same folders goes on from there."""
    parser = argparse.ArgumentParser(prog="quotecast score-topic", description=score_topic.__doc__)
    parser.add_argument("--broker", required=True, help="bootstrap servers, or the folder of topic folders")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--transport", choices=topic.TRANSPORTS, default="files")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="passed to the connector")
    parser.add_argument("--tickers", required=True, help="Parquet table of symbols and their time zones")
    parser.add_argument("--output", required=True, help="folder of the scored bars")
    parser.add_argument("--checkpoint", required=True, help="folder that remembers what was scored")
    parser.add_argument("--registry", help="folder of models; default: the built-in test model")
    parser.add_argument("--model", type=int, help="model_id in the registry; default: the promoted one")
    parser.add_argument("--every", metavar="INTERVAL", help="keep running, e.g. every '5 seconds'")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)
    if args.model is not None and not args.registry:
        parser.error("--model needs a --registry")
    if bad := [option for option in args.option if "=" not in option]:
        parser.error(f"not NAME=VALUE: {bad}")
    spark = _session("score-topic", args.master)
    streams.score_topic(
        spark,
        spark.read.parquet(args.tickers),
        args.broker,
        args.topic,
        args.output,
        args.checkpoint,
        args.transport,
        dict(option.split("=", 1) for option in args.option),
        Trigger(args.every) if args.every else AVAILABLE_NOW,
        registry.load_model(spark, args.registry, args.model) if args.registry else TEST_MODEL,
    )
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["score-topic"]:
        return score_topic(argv[1:])
    parser = argparse.ArgumentParser(prog="quotecast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available or not args.data_dir or not args.output_dir:
        parser.error(f"need a known job, a data folder and an output folder; jobs: {', '.join(sorted(available))}")
    spark = _session(args.job, args.master)
    result = available[args.job](spark, args.data_dir)
    result.write.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
