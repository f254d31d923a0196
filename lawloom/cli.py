"""Command-line interface: ``python -m lawloom <job> <data folder> [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from lawloom import plans, streaming
from lawloom.operators.notifications import Route
from lawloom.plans.document_reads import Search
from lawloom.plans.supervision import RunFailedError
from lawloom.session import build_session
from lawloom.sources.scratch import get_shared_dir
from lawloom.sources.topic_log import FolderLog, KafkaLog, TopicLog

_KAFKA_SCHEME = "kafka://"


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _search(text: str) -> Search:
    return Search(**json.loads(text))


def _routes(text: str) -> dict[str, Route]:
    return {level: Route(**settings) for level, settings in json.loads(text).items()}


# argparse settings for each job parameter type. Parameters of other types are only available to Python callers.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": _utc_time, "metavar": "ISO_TIME"},
    Sequence[str]: {"nargs": "+"},
    Sequence[Search]: {"type": _search, "nargs": "+", "metavar": "JSON"},
    Mapping[str, str]: {"type": json.loads, "metavar": "JSON"},
    Mapping[str, Route]: {"type": _routes, "metavar": "JSON"},
    TopicLog: {"metavar": f"FOLDER|{_KAFKA_SCHEME}HOST:PORT"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                first_parameters = list(inspect.signature(function).parameters)[:2]
                if not name.startswith("_") and first_parameters == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser(now: datetime) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. By default, times derive from ``now`` and failed runs raise."""
    today = now.date()
    defaults = {
        "now": now,
        "run_date": today - timedelta(days=1),
        "first_day": today,
        "raise_on_failure": True,
    }
    parser = argparse.ArgumentParser(
        prog="lawloom", description="Run one of the statute jobs and show its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.add_argument("data_dir", help="the folder of tables to read")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(_unwrap_optional(param.annotation))
            if kwargs:
                default = defaults.get(param.name, param.default)
                help_text = None if default is None else "default: %(default)s"
                command.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=default,
                    help=help_text,
                    **kwargs,
                )
        if "log" in inspect.signature(job).parameters:
            command.add_argument(
                "--per-batch",
                type=int,
                help="files or Kafka records of --log per micro-batch",
            )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new Parquet folder instead",
        )
    return parser


def run(
    spark: SparkSession,
    job: str,
    show: int,
    save: str | None,
    per_batch: int | None = None,
    **options: Any,
) -> None:
    """Run a job with parsed options, and print or save its result."""
    if options.get("log"):
        options["log"] = open_topic_log(spark, options["log"], per_batch)
    if "out_dir" in options and options["out_dir"] is None:
        print(
            f"No --out-dir: this is a trial run that writes under {get_shared_dir(spark)}",
            file=sys.stderr,
        )
    result = discover_jobs()[job](spark, **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=60)


def open_topic_log(
    spark: SparkSession, address: str, per_batch: int | None = None
) -> TopicLog:
    if address.startswith(_KAFKA_SCHEME):
        return KafkaLog(spark, address.removeprefix(_KAFKA_SCHEME), per_batch)
    return FolderLog(spark, address, per_batch)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser(
        datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    ).parse_args(argv)
    _configure_logging()
    try:
        run(build_session(), **vars(args))
    except (FileNotFoundError, RunFailedError) as error:
        sys.exit(f"lawloom: {error}")


def _configure_logging() -> None:
    handler = logging.StreamHandler()
    handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    logger = logging.getLogger("lawloom")
    logger.addHandler(handler)
    logger.setLevel(logging.INFO)


def _unwrap_optional(annotation: Any) -> Any:
    if isinstance(annotation, UnionType):
        return next(member for member in get_args(annotation) if member is not NoneType)
    return annotation
