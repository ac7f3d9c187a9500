"""Command-line interface: `hushgate <job>` runs batch jobs and `hushgate live <job>` runs streaming jobs."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from hushgate.catalog import JOBS, LIVE_JOBS
from hushgate.formats import ALL_FORMATS, FILTERED_TOPIC
from hushgate.session import build_session
from hushgate.sources.datasets import InputData, get_table_filename
from hushgate.sources.schemas import TABLE_SCHEMAS
from hushgate.sources.topics import Broker, BrokerTopic, FolderTopic
from hushgate.streaming.inputs import BrokerInput, FolderInput, StreamInput, StartMode

# Supported job parameters. Each subcommand exposes those in the signature of its job function or constructor.
OPTIONS = {
    "output": {
        "metavar": "FOLDER",
        "required": True,
        "help": "where the job keeps its tables",
    },
    "progress": {
        "metavar": "FOLDER",
        "help": "where the job saves its progress (default: within the output)",
    },
    "cut": {
        "type": int,
        "metavar": "SEQ",
        "help": "the last seq of the past (default: the middle of the message log)",
    },
    "up_to_seq": {
        "type": int,
        "metavar": "SEQ",
        "help": "the last seq to take (default: the end of the logs)",
    },
    "first_day": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the first UTC day whose messages are kept",
    },
    "runs": {"type": int, "help": "how many runs share the logs"},
    "count": {"type": int, "help": "how many to list"},
    "max_lateness": {
        "metavar": "INTERVAL",
        "help": "ignore records later than this, such as '7 days', to free state",
    },
    "broker": {
        "metavar": "SERVERS",
        "help": "publish to these Kafka servers, not to folders",
    },
    "strict": {"action": "store_true", "help": "halt at the first malformed record"},
    "unicode_case": {
        "action": "store_true",
        "help": "match letters of all scripts across case, not only ASCII",
    },
}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_command(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in inspect.signature(job).parameters:
        if parameter in OPTIONS:
            command.add_argument(
                _to_cli_flag(parameter), default=argparse.SUPPRESS, **OPTIONS[parameter]
            )
    return command


def _add_batch_command(subparsers, name: str, job: Callable) -> None:
    command = _add_command(subparsers, name, job)
    command.set_defaults(run=_run_batch_job, job=job)
    command.add_argument(
        "--data", metavar="FOLDER", help="a folder that holds the input tables"
    )
    command.add_argument(
        "--servers", help="read the three logs from these Kafka servers"
    )
    for table in TABLE_SCHEMAS:
        command.add_argument(
            _to_cli_flag(table), metavar="PATH", help="read this table from elsewhere"
        )
    command.add_argument(
        "--save",
        metavar="PATH",
        help="store the result as a new table instead of previewing it",
    )


def _add_streaming_command(subparsers, name: str, job: Callable) -> None:
    command = _add_command(subparsers, name, job)
    command.set_defaults(run=_run_streaming_job, job=job)
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--topics", metavar="FOLDER", help="a folder with one subfolder per topic"
    )
    source_group.add_argument(
        "--servers", help="the Kafka servers that hold the topics"
    )
    command.add_argument(
        "--format", default="parquet", help="the file format of topic folders"
    )
    for record_format in ALL_FORMATS:
        command.add_argument(
            f"--{record_format.source}-topic",
            default=record_format.topic,
            metavar="NAME",
            help="(%(default)s)",
        )
    if "topic" in inspect.signature(job).parameters:
        command.add_argument(
            "--publish-to",
            nargs="?",
            const=FILTERED_TOPIC,
            metavar="NAME",
            help="deliver to a topic (%(const)s)",
        )
    command.add_argument(
        "--start",
        choices=list(StartMode),
        default=StartMode.EARLIEST,
        help="where a first start begins",
    )
    command.add_argument(
        "--interval", default="1 second", help="the time between batches (%(default)s)"
    )
    command.add_argument(
        "--once", action="store_true", help="take what the topics hold, then stop"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hushgate", description="Chat moderation on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--connector-option",
        action="append",
        default=[],
        type=lambda option: option.split("=", 1),
        metavar="NAME=VALUE",
        help="an option for Spark's Kafka connector, such as maxOffsetsPerTrigger; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    live_parser = subparsers.add_parser("live", help="Run a job on live topics.")
    live_subparsers = live_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in LIVE_JOBS.items():
        _add_streaming_command(live_subparsers, name, job)
    for name, job in JOBS.items():
        _add_batch_command(subparsers, name, job)
    return parser


def _build_broker(arguments: argparse.Namespace, servers: str) -> Broker:
    return Broker(servers, dict(arguments.connector_option))


def _get_job_options(arguments: argparse.Namespace) -> dict:
    options = {
        name: value for name, value in vars(arguments).items() if name in OPTIONS
    }
    if "broker" in options:
        options["broker"] = _build_broker(arguments, arguments.broker)
    if getattr(arguments, "publish_to", None):
        options["topic"] = _topic(arguments, arguments.publish_to)
    return options


def _resolve_data_source(
    spark: SparkSession, arguments: argparse.Namespace
) -> InputData:
    overrides = (
        dict(BrokerInput(_build_broker(arguments, arguments.servers)).logs(spark))
        if arguments.servers
        else {}
    )
    overrides |= {
        table: getattr(arguments, table)
        for table in TABLE_SCHEMAS
        if getattr(arguments, table)
    }
    if arguments.data and overrides:
        return {
            table: f"{arguments.data}/{get_table_filename(table)}"
            for table in TABLE_SCHEMAS
        } | overrides
    return arguments.data or overrides


def _run_batch_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = arguments.job(
        spark, _resolve_data_source(spark, arguments), **_get_job_options(arguments)
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=60)


def _topic(arguments: argparse.Namespace, name: str) -> BrokerTopic | FolderTopic:
    if arguments.servers:
        return BrokerTopic(_build_broker(arguments, arguments.servers), name)
    return FolderTopic(f"{arguments.topics}/{name}", arguments.format)


def _build_input(arguments: argparse.Namespace) -> StreamInput:
    topic_names = {
        record_format: getattr(arguments, f"{record_format.source}_topic")
        for record_format in ALL_FORMATS
    }
    if arguments.servers:
        return BrokerInput(
            _build_broker(arguments, arguments.servers),
            StartMode(arguments.start),
            topic_names,
        )
    return FolderInput(
        {
            record_format: _topic(arguments, name)
            for record_format, name in topic_names.items()
        },
        StartMode(arguments.start),
    )


def _run_streaming_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = arguments.job(spark, **_get_job_options(arguments))
    if arguments.once:
        job.catch_up(_build_input(arguments))
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    job.run_until(_build_input(arguments), stop_event, arguments.interval)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hushgate").setLevel(logging.INFO)
    arguments.run(build_session(arguments.master), arguments)
