"""Run a job or report on a data folder.

Secrets come from the environment, never from arguments. ROADLEDGER_STATIONS_KEY is the station feed's
API key. If ROADLEDGER_JDBC_URL is set, counts are loaded into that database, and any other
ROADLEDGER_JDBC_<NAME> sets a connection property such as USER or PASSWORD. Otherwise counts are written to
catalog tables under the output folder.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import SparkSession

from roadledger.catalog import get_available_queries
from roadledger.jobs.counts import PULLS_PER_STEP
from roadledger.session import build_session
from roadledger.sinks.csv import csv_writer
from roadledger.sinks.jdbc import JdbcWarehouse
from roadledger.sources.http import COMPLAINTS_URL, Fetcher

# argparse settings by parameter name. An option is added only if the query accepts that parameter.
_OPTIONS = {
    "output_dir": {
        "required": True,
        "help": "where the job keeps its files and its progress",
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "the date to stamp on the landed pull (default: today)",
    },
    "strict": {
        "action": "store_true",
        "help": "abort on bad input instead of setting it aside",
    },
    "json_files": {
        "action": "store_true",
        "help": "the data folder holds one JSON file per response",
    },
    "infer_schema": {
        "action": "store_true",
        "help": "keep every key that occurs, documented or not",
    },
    "keep_undocumented": {
        "action": "store_true",
        "help": "carry keys that the feed does not document into the detail",
    },
    "base_url": {
        "default": COMPLAINTS_URL,
        "help": "the address of the complaint feed",
    },
    "planned_at": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp on the requests (default: now)",
    },
    "redo": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": (),
        "help": "finished pulls to compute again",
    },
    "pulls_per_step": {
        "type": int,
        "default": PULLS_PER_STEP,
        "help": "the most pulls that a stop may cost",
    },
    "history_dir": {
        "help": "read the connector counts from this table of a backfill instead of cleaning again"
    },
    "stop_after": {"help": "the last step to carry out"},
    "make": {"required": True},
    "model": {"required": True},
    "model_year": {"required": True},
}


def _build_parser(queries: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--csv", metavar="FOLDER", help="write the result to this new folder as CSV"
        )
        output_group.add_argument(
            "--parquet",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        for parameter in inspect.signature(query).parameters:
            if parameter in _OPTIONS:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
            elif parameter == "fetcher":
                subparser.add_argument(
                    "--tasks",
                    type=int,
                    default=Fetcher.tasks,
                    help="tasks that make calls",
                )
                subparser.add_argument(
                    "--threads",
                    type=int,
                    default=Fetcher.threads,
                    help="open calls per task",
                )
    return parser


def _create_warehouse(spark: SparkSession) -> JdbcWarehouse | None:
    prefix = "ROADLEDGER_JDBC_"
    settings = {
        name.removeprefix(prefix).lower(): os.environ[name]
        for name in os.environ
        if name.startswith(prefix)
    }
    url = settings.pop("url", None)
    return JdbcWarehouse(spark, url, settings) if url else None


def _create_fetcher(args: Mapping[str, Any]) -> Fetcher:
    api_key = os.environ.get("ROADLEDGER_STATIONS_KEY")
    concurrency_limits = {
        name: args[name] for name in ("tasks", "threads") if name in args
    }
    return Fetcher({"stations": api_key} if api_key else {}, **concurrency_limits)


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] | None = None
) -> None:
    """Run the named query. Exceptions propagate, so the process exits with a non-zero status on failure."""
    queries = queries or get_available_queries()
    args = vars(_build_parser(queries).parse_args(argv))
    query = queries[args.pop("query")]
    csv_folder = args.pop("csv")
    parquet_folder = args.pop("parquet")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("roadledger").setLevel(logging.INFO)

    spark = build_session()
    dependencies = {
        "warehouse": _create_warehouse(spark),
        "fetcher": _create_fetcher(args),
    }
    parameters = inspect.signature(query).parameters
    result_df = query(
        spark,
        **{
            name: value
            for name, value in (args | dependencies).items()
            if name in parameters
        },
    )
    if parquet_folder:
        result_df.write.parquet(parquet_folder)
    elif csv_folder:
        csv_writer(result_df).save(csv_folder)
    else:
        result_df.show(truncate=40)
