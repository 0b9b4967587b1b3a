"""The command line: `python -m txnrisk COMMAND`, or `spark-submit txnrisk/__main__.py COMMAND` on a cluster."""

import argparse
import csv
import dataclasses
import importlib
import inspect
import logging
import os
import pkgutil
import sys
import time
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from txnrisk import plans
from txnrisk.model.holdout import train_and_report
from txnrisk.model.scoring import Model, PythonModel
from txnrisk.model.training import load_model
from txnrisk.model.type_codes import codes_for_model, learn_type_codes
from txnrisk.operators.history import profile_files
from txnrisk.session import build_session
from txnrisk.settings import Settings, load_settings
from txnrisk.sinks.history import HistoryStore
from txnrisk.sinks.webhook import WebhookSender, send_nowhere
from txnrisk.sources.csv_files import read_csv_lines
from txnrisk.sources.topics import Topic, open_topic, read_alert_stream
from txnrisk.streaming.alerts import start_notifier
from txnrisk.streaming.job import StreamJob
from txnrisk.streaming.monitoring import ProgressLog
from txnrisk.streaming.publishing import Pace, Publisher, publish_transactions
from txnrisk.streaming.scoring import start_live_scoring

WEBHOOK_ENV_VAR = "TXNRISK_WEBHOOK_URL"

_MAX_DISPLAY_ROWS = 100


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs of `txnrisk.plans` by name."""
    found = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    modules = (
        importlib.import_module(name)
        for name in found
        if not name.endswith((".common", "_sql"))
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _topic(address: str, settings: Settings) -> Topic:
    return open_topic(address, settings.starting_offsets, settings.batch_limit)


def _load_configured_model(spark: SparkSession, settings: Settings) -> Model:
    if settings.model.endswith((".pkl", ".pickle")):
        return PythonModel.load(spark, settings.model, settings.type_codes)
    return load_model(spark, settings.model)


def _load_history(spark: SparkSession, files: str, folder: str) -> HistoryStore:
    history = HistoryStore(spark, folder)
    history.load_files(files)
    return history


def _profile(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Describe every column of every CSV file, as lines of CSV or in a saved table."""
    profile = profile_files(read_csv_lines(spark, args.csv)).orderBy(
        "file_name", "column_no"
    )
    if args.save:
        profile.write.parquet(args.save)
    else:
        csv.writer(sys.stdout, lineterminator="\n").writerows(
            chain([profile.columns], profile.toLocalIterator())
        )


def _train(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Add CSV files to the history, train a forest on all of it, save it and show its hold-out report."""
    records = _load_history(spark, args.csv, f"{settings.output}/history").valid()
    codes = (
        codes_for_model(learn_type_codes(records))
        if args.learn_type_codes
        else settings.type_codes
    )
    run = train_and_report(
        records,
        "line_id",
        settings.model,
        f"{settings.output}/report",
        settings.forest,
        codes,
    )
    run.report.show(truncate=False)


def _publish(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Publish to the transaction topic those records of CSV files that are not published yet."""
    folder = f"{settings.output}/published/{args.name}"
    given = {
        field.name: getattr(args, field.name)
        for field in dataclasses.fields(Pace)
        if field.name in args
    }
    pace = Pace(**{"start_ms": time.time_ns() // 1_000_000, **given}) if given else None
    publisher = Publisher(spark, folder, _topic(settings.transactions, settings))
    publish_transactions(
        publisher, _load_history(spark, args.csv, f"{folder}/history"), pace
    )


def _score(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run the live job: score the transaction topic, store the scores and publish alerts."""
    source = _topic(settings.transactions, settings)
    alerts = _topic(settings.alerts, settings)
    with StreamJob(
        spark, f"{settings.output}/scoring", settings.trigger_interval, args.once
    ) as job:
        start_live_scoring(
            job, source, _load_configured_model(spark, settings), alerts, settings
        )
        job.wait(ProgressLog(job).record)


def _notify(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run the notifier: log each alert and post it to the webhook in TXNRISK_WEBHOOK_URL, if there is one."""
    sender = (
        WebhookSender(url) if (url := os.environ.get(WEBHOOK_ENV_VAR)) else send_nowhere
    )
    with StreamJob(
        spark, f"{settings.output}/notifier", settings.trigger_interval, args.once
    ) as job:
        alerts = read_alert_stream(spark, _topic(settings.alerts, settings))
        start_notifier(
            job, alerts, sender, settings.notify_every_s, settings.concurrent_sends
        )
        job.wait(ProgressLog(job).record)


def _run(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run one job over a folder of Parquet tables, and show or save its result."""
    job = get_table_jobs()[args.job]
    writes = "out_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        args.data,
        **({"out_dir": f"{settings.output}/{args.job}"} if writes else {}),
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_DISPLAY_ROWS, False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Fraud scoring for money transfers on Spark."
    )
    parser.add_argument(
        "--settings",
        metavar="FILE",
        help="TOML file that overrides the default settings",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    profile, train, publish, score, notify, run = map(
        command, (_profile, _train, _publish, _score, _notify, _run)
    )
    for reader in (profile, train, publish):
        reader.add_argument("csv", help="a CSV file, a folder of them or a pattern")
    train.add_argument(
        "--learn-type-codes",
        action="store_true",
        help="number the types found, in sorted order",
    )
    publish.add_argument(
        "--name",
        default="history",
        help="give another name to send the same records as new events",
    )
    pacing = publish.add_argument_group(
        "pacing", "publish in bounded batches", argument_default=argparse.SUPPRESS
    )
    pacing.add_argument(
        "--rate",
        dest="rows_per_second",
        type=int,
        help="records per second of event time",
    )
    pacing.add_argument(
        "--start-ms", type=int, help="the first event time; by default now"
    )
    pacing.add_argument(
        "--batch-rows",
        type=int,
        help="most records in a batch; by default a quarter of them",
    )
    for stream in (score, notify):
        stream.add_argument(
            "--once",
            action="store_true",
            help="stop when everything so far is processed",
        )
    run.add_argument(
        "job", choices=get_table_jobs(), metavar="JOB", help="one of: %(choices)s"
    )
    run.add_argument("data", help="the folder that holds the tables")
    for report in (profile, run):
        report.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new folder as Parquet",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    settings = load_settings(args.settings) if args.settings else Settings()
    args.action(SparkSession.getActiveSession() or build_session(), settings, args)
