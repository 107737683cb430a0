"""Command-line interface: ``python -m takerflow <plan> <data_dir> [options]``.

Every public function in ``takerflow.plans`` is a subcommand, with its keyword arguments as options.
"""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from takerflow.functions.clock import KST
from takerflow.plans import (
    archive,
    collector,
    indicators,
    ingest,
    models,
    serving,
    stages,
    storage,
    streams,
)

PLAN_MODULES = (
    ingest,
    streams,
    storage,
    serving,
    archive,
    indicators,
    collector,
    models,
    stages,
)

OPTION_HELP = {
    "output_dir": "where the job keeps its tables; give the same folder again to resume",
    "source": "read the payloads table, the files under landed/, or the payload archive",
    "exchange": "binance, bitmex, bybit or all_exchange",
    "dedup": "recognise repeats by trade id, or by row as the legacy collector does",
    "align": "pair buy and sell minutes by time, or by position as the legacy collector does",
    "strict": "fail on unusable input instead of setting it aside",
    "created_at": "the load time as ISO text, in KST unless it has a zone; now by default",
    "through": "the last day of polls to apply",
    "every": 'keep running, with a batch at this interval, such as "2 seconds"',
    "url": "the JDBC address of the database",
    "properties": "a file of connection properties, such as user and password",
    "connections": "the most connections per table",
    "symbol": "one symbol; all by default",
    "from_s": "the first epoch second of the range; open by default",
    "to_s": "the last epoch second of the range; open by default",
    "limit": "10 to 100 bars, or 500 to 1,000 trades; other limits are reset",
    "latest": "serve only the latest version of each minute",
    "as_json": "give the answer as one JSON response",
    "fields": "the fields to show beside each trade's id and time",
    "range_scope": "the exchanges that the range restricts; the legacy service restricts bybit",
    "side": "only trades with exactly this side",
    "start_time": "the first trade time as ISO text, in KST unless it has a zone",
    "end_time": "the last trade time, likewise",
    "newest_first": "start from the newest trade",
    "start_row": "the number of trades to skip",
    "cutoff": "learn from what lies before this ISO time, and score the rest",
}


def get_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public plan functions, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per plan."""
    parser = argparse.ArgumentParser(
        prog="takerflow", description="Taker volume jobs and reports."
    )
    subparsers = parser.add_subparsers(dest="plan", metavar="plan", required=True)
    for name, plan in get_plans().items():
        doc = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for param in inspect.signature(plan).parameters.values():
            if param.default is not param.empty:
                subparser.add_argument(
                    "--" + param.name.replace("_", "-"),
                    default=param.default,
                    help=OPTION_HELP[param.name]
                    + (" [%(default)s]" if param.default else ""),
                    **_get_argparse_kwargs(param.annotation),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one plan, and save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("plan")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("takerflow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"takerflow {name}").getOrCreate()
    result = get_plans()[name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(100, truncate=False)


def _instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to KST if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=KST)


def _json_file(path: str) -> dict[str, str]:
    """Load properties from a JSON file, keeping credentials out of ``ps`` and shell history."""
    return json.loads(Path(path).read_text())


def _get_argparse_kwargs(annotation: object) -> dict[str, object]:
    """Map a type annotation to ``add_argument`` keyword arguments."""
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if typing.get_origin(annotation) is typing.Literal:
        return {"choices": typing.get_args(annotation)}
    if typing.get_origin(annotation) is Mapping:
        return {"type": _json_file, "metavar": "JSON_FILE"}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "*"}
    if annotation is bool:
        return {"action": "store_true"}
    return {
        "type": {datetime: _instant, date: date.fromisoformat}.get(
            annotation, annotation
        )
    }
