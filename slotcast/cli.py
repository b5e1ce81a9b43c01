"""Command-line interface with subcommands for scheduled jobs and predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.levels import LabelRule
from slotcast.jobs import hourly, scoring, training
from slotcast.jobs.dashboard import read_dashboard
from slotcast.jobs.lakehouse import Lakehouse
from slotcast.ml.classifier import STANDARD_PARAMS, BoostingParams
from slotcast.ml.dataset import split_by_time
from slotcast.plans import (
    accuracy,
    audits,
    ingestion,
    layers,
    lines,
    live,
    models,
    serving,
    usage,
)
from slotcast.session import build_session
from slotcast.sources import landing
from slotcast.sources.datasets import Datasets
from slotcast.sources.schemas import LINE_STATUS, WEATHER

Job = Callable[[Lakehouse, argparse.Namespace], None]

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingestion,
        layers,
        audits,
        lines,
        models,
        serving,
        accuracy,
        usage,
        live,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, reusing the active SparkSession or creating one if needed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("slotcast").setLevel(logging.INFO)
    if options.command == "queries":
        for name, function in QUERIES.items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
    elif options.command == "query":
        _run_query(build_session(), options)
    else:
        options.job(Lakehouse(build_session(), options.lake), options)


def _land(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Write polls from the input tables to the landing zone as raw JSON."""
    reader = Datasets(lake.spark, options.data_dir)
    landing.land_polls(reader.status_polls(), lake.landing, LINE_STATUS)
    landing.land_polls(reader.weather_polls(), lake.landing, WEATHER)


def _refresh(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Load newly landed files and bring bronze, silver and gold up to date."""
    lake.refresh(options.full)


def _relabel(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Rebuild silver and gold from the raw polls using the given label rule."""
    lake.relabel(LabelRule(ignore_planned=options.ignore_planned))


def _compact(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Compact the small files that refreshes leave in the silver status table."""
    lake.compact()


def _train(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Train and register a model, and promote it if it beats the baseline."""
    split = split_by_time(lake.features.read())
    training.train(
        split, lake.registry, options.as_of, options.params, options.defend_champion
    )


def _retrain_weekly(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Train a model for each new week and evaluate it for promotion."""
    training.retrain_weekly(lake.features.read(), lake.registry, options.params)


def _score(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Score the latest hour and merge the forecasts into the history."""
    hourly.score_last_hour(lake, options.as_of)


def _backfill(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Score the recent slots that hourly runs missed."""
    version = lake.registry.serving()
    scoring.backfill(
        lake.features.read(), lake.registry, version, lake.history, options.as_of
    )


def _publish(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Replace the JSON snapshot of the latest forecast and the track record."""
    hourly.publish(lake, options.as_of)


def _hourly(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Refresh, score and publish, training an initial model if none exists."""
    hourly.run_hourly(lake, options.as_of, options.params)


def _dashboard(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Show the headline, the board, the track record and the last day's forecasts."""
    read_dashboard(lake, options.as_of, options.line_name).show()


def _sql(lake: Lakehouse, options: argparse.Namespace) -> None:
    """Run Spark SQL over the stored tables, such as gold.predictions."""
    lake.name_tables()
    lake.spark.sql(options.statement).show(truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    query_params = inspect.signature(query).parameters
    cli_args = {
        "as_of": options.as_of,
        "line_name": options.line_name,
        "params": options.params,
    }
    query_kwargs = {
        name: value for name, value in cli_args.items() if name in query_params
    }
    result = query(spark, options.data_dir, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slotcast", description="Next-hour disruption forecasts."
    )
    parser.add_argument(
        "--as-of",
        type=_instant,
        default=datetime.now(UTC),
        help="the ISO-8601 time to take as now",
    )
    parser.add_argument(
        "--trees",
        dest="params",
        type=lambda num_trees: BoostingParams(max_trees=int(num_trees)),
        default=STANDARD_PARAMS,
        metavar="N",
        help=f"the boosting rounds of any model trained; {STANDARD_PARAMS.max_trees} by default",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_job(name: str, job: Job) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "lake", help="the folder that holds all of the service's data"
        )
        job_parser.set_defaults(job=job)
        return job_parser

    add_job("land", _land).add_argument("data_dir", help="the folder of input tables")
    add_job("refresh", _refresh).add_argument(
        "--full",
        action="store_true",
        help="rebuild weather and features from all polls",
    )
    add_job("relabel", _relabel).add_argument(
        "--ignore-planned", action="store_true", help="give planned work no delay level"
    )
    add_job("compact", _compact)
    add_job("train", _train).add_argument(
        "--defend-champion",
        action="store_true",
        help="also require beating the sitting champion",
    )
    add_job("retrain-weekly", _retrain_weekly)
    add_job("score", _score)
    add_job("backfill", _backfill)
    add_job("publish", _publish)
    add_job("hourly", _hourly)
    add_job("dashboard", _dashboard).add_argument(
        "--line-name", help="the one line whose forecasts to list"
    )
    add_job("sql", _sql).add_argument(
        "statement", help="a query, such as SHOW TABLES IN gold"
    )

    subparsers.add_parser("queries", help="List the ready-made queries.")
    query = subparsers.add_parser("query", help="Run a ready-made query.")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those in 'queries'"
    )
    query.add_argument("data_dir", help="the folder of input tables")
    query.add_argument(
        "--line-name", help="the one line to show, for a query that takes it"
    )
    query.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )
    return parser
