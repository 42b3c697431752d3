"""Command-line interface: ``python -m courtline <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from courtline.catalog import discover_jobs
from courtline.days import DayRange
from courtline.ml.recipe import DEFAULT_TRAINING_CONFIG
from courtline.runtime.reporting import log
from courtline.runtime.session import build_session
from courtline.sources.inputs import CATALOG_PREFIX
from courtline.sources.warehouse import Warehouse
from courtline.stats import MARKET_STATS
from courtline.streaming.runner import TriggerConfig


def days(text: str) -> DayRange:
    first, separator, last = text.partition("..")
    bounds = (first, last if separator else first)
    return DayRange(*(date.fromisoformat(bound) if bound else None for bound in bounds))


def pace(text: str) -> TriggerConfig:
    return (
        TriggerConfig(files_per_batch=int(text))
        if text.isdigit()
        else TriggerConfig(interval=text)
    )


# argparse settings for each job keyword argument. ``recipe`` is only available to Python callers.
OPTIONS = {
    "warehouse": {
        "help": "folder of the stored tables and models; without it, a trial run"
    },
    "days": {
        "type": days,
        "help": "DAY or FIRST..LAST, where either end may be left out",
    },
    "day": {"type": date.fromisoformat, "help": "the day to show"},
    "season": {"type": int, "help": "the year in which the season starts"},
    "whole_season": {
        "action": "store_true",
        "help": "take every game that a log lists",
    },
    "market": {"choices": list(MARKET_STATS)},
    "player": {"help": "a player's name in any spelling"},
    "zone": {"help": "the time zone whose calendar days count"},
    "games": {"type": int, "help": "how many games per player"},
    "seed": {"type": int},
    "classifier": {"choices": list(DEFAULT_TRAINING_CONFIG.classifiers)},
    "pace": {
        "type": pace,
        "help": "files per batch, or an interval such as '1 minute' to run on",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtline")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "data_dir", help="folder of the input tables, or catalog:<database>"
        )
        command.add_argument(
            "--output", help="new Parquet folder, or catalog:<table> to append to"
        )
        for option in filter(OPTIONS.__contains__, inspect.signature(job).parameters):
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(flag, default=argparse.SUPPRESS, **OPTIONS[option])
    compact = subparsers.add_parser(
        "compact", help="Rewrite stored tables as one version each."
    )
    compact.add_argument("warehouse")
    compact.add_argument("tables", nargs="+")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()

    command = options.pop("command")
    if command == "compact":
        store = Warehouse(spark, options["warehouse"])
        for name in options["tables"]:
            store.tables[name].compact()
        return
    output = options.pop("output")
    write_result(discover_jobs()[command](spark, **options), output)


def write_result(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show()
    elif output.startswith(CATALOG_PREFIX):
        df.write.saveAsTable(output.removeprefix(CATALOG_PREFIX), mode="append")
    else:
        df.write.parquet(output)
