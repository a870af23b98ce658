"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from headway.jobs import (
    feeds,
    incremental,
    layers,
    route_training,
    station_training,
    warehouse,
)
from headway.plans.catalog import discover_queries
from headway.session import build_session
from headway.streaming import feeds as feed_streams
from headway.streaming import predictions, progress
from headway.streaming import stations as station_streams


def query(
    spark: SparkSession, name: str, tables: str, output_path: str | None = None
) -> DataFrame | None:
    """Run a named query on a directory of tables, and show the result or write it to a new Parquet directory."""
    result = discover_queries()[name](spark, tables)
    return result.write.parquet(output_path) if output_path else result


JOBS: tuple[Callable, ...] = (
    station_streams.ingest_bronze,
    progress.ingest_bronze_monitored,
    layers.preview_layer,
    layers.build_silver,
    layers.validate_silver,
    layers.build_gold,
    layers.check_gold,
    layers.refresh_layers,
    layers.refresh_with_quarantine,
    layers.rebuild_layers,
    layers.keep_rejected_messages,
    layers.publish_events,
    layers.compact_bronze,
    incremental.seed_silver,
    incremental.merge_into_silver,
    incremental.recover_dead_letters,
    incremental.compact_silver,
    incremental.seed_gold,
    incremental.upsert_gold,
    incremental.read_gold,
    station_streams.feed_silver,
    station_streams.maintain_gold,
    station_streams.maintain_delay_board,
    station_streams.monitor_quality,
    station_streams.raise_alarms,
    feed_streams.ingest_snapshots,
    feed_streams.land_events,
    feed_streams.maintain_route_features,
    feed_streams.maintain_trip_status,
    feed_streams.read_trip_status,
    feed_streams.track_alert_episodes,
    feed_streams.read_alert_episodes,
    feed_streams.match_delays_with_alerts,
    feeds.archive_snapshots,
    feeds.backfill_events,
    feeds.build_change_feed,
    feeds.extract_events,
    feeds.sort_out_messages,
    feeds.build_route_features,
    feeds.validate_route_features,
    feeds.build_trip_history,
    incremental.restate_route_features,
    warehouse.append_gold,
    warehouse.load_route_features,
    warehouse.load_snapshots,
    warehouse.upsert_route_features,
    station_training.retrain,
    station_training.answer_requests,
    station_training.refresh_and_retrain,
    station_training.store_daily_models,
    predictions.serve_predictions,
    route_training.train_route_model,
    route_training.train_route_model_on_gold,
    route_training.score_features,
    route_training.export_train_and_score,
    route_training.select_route_model,
    query,
)

_CONVERTERS = {
    int: int,
    float: float,
    dt.date | None: dt.date.fromisoformat,
    dt.datetime | None: dt.datetime.fromisoformat,
}


def _add_command(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(
        job.__name__.replace("_", "-"), help=summary, description=description
    )
    command.set_defaults(job=job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = "--" + name.replace("_", "-")
        required = parameter.default is parameter.empty
        if parameter.annotation is bool:
            command.add_argument(flag, action="store_true")
        elif job is query and name == "name":
            command.add_argument(
                flag,
                required=True,
                choices=discover_queries(),
                metavar="NAME",
                help="%(choices)s",
            )
        elif parameter.kind is not parameter.KEYWORD_ONLY:
            kwargs = (
                {}
                if required
                else {"default": parameter.default, "help": "default: %(default)s"}
            )
            command.add_argument(
                flag,
                type=_CONVERTERS.get(parameter.annotation, str),
                required=required,
                **kwargs
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="headway", description="Public-transit delay analytics on Apache Spark."
    )
    parser.add_argument("--log-level", default="INFO", help="default: %(default)s")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` and print its result."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("headway").setLevel(arguments.pop("log_level").upper())
    result = arguments.pop("job")(build_session(), **arguments)
    if isinstance(result, DataFrame):
        result.show(arguments.get("rows", layers.PREVIEW_ROWS), truncate=False)
    elif result is not None:
        print(result)
