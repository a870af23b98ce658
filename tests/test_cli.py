"""Test the command-line interface."""

import datetime as dt
import inspect

import pytest

from headway import cli
from headway.sources.tables import table_path


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_command_has_help_and_matches_job_signature(capsys):
    parser = cli.build_parser()
    assert "refresh-layers" in parser.format_help()
    for job in cli.JOBS:
        command, signature = job.__name__.replace("_", "-"), inspect.signature(job)
        required = [
            name
            for name, param in signature.parameters.items()
            if param.default is param.empty
        ][1:]
        args = vars(
            parser.parse_args(
                [command, *(f"--{name.replace('_', '-')}=retrain" for name in required)]
            )
        )
        assert args.pop("job") is job and args.pop("log_level") == "INFO"
        signature.bind(None, **args)
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])


def test_options_are_parsed_as_job_parameter_types():
    path_options = ["--warehouse=w", "--model-path=m", "--metrics-path=j"]
    args = cli.build_parser().parse_args(
        ["retrain", *path_options, "--run-time=2026-01-02T03:00"]
    )
    assert args.run_time == dt.datetime(2026, 1, 2, 3)


def test_missing_path_option_is_a_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["train-route-model", "--model-path=model"])
    assert "--csv-path" in capsys.readouterr().err


def test_end_to_end_from_ingestion_to_predictions(spark, awkward_dir, at, capsys):
    bronze, checkpoint, silver, gold, model, metrics, predictions, rejects = (
        f"--{name}-path={at(name)[0]}"
        for name in (
            "bronze",
            "checkpoint",
            "silver",
            "gold",
            "model",
            "metrics",
            "predictions",
            "rejects",
        )
    )
    topic_path = table_path(awkward_dir, "station_messages")
    requests_path = table_path(awkward_dir, "prediction_requests")
    cli.main(
        [
            "ingest-bronze",
            "--source",
            topic_path,
            bronze,
            checkpoint,
            "--trigger=catch-up",
        ]
    )
    cli.main(
        [
            "refresh-and-retrain",
            bronze,
            silver,
            gold,
            model,
            metrics,
            "--warehouse",
            *at("warehouse"),
        ]
    )
    capsys.readouterr()
    cli.main(
        [
            "answer-requests",
            "--requests-path",
            requests_path,
            model,
            predictions,
            rejects,
        ]
    )
    assert "predicted_delay" in capsys.readouterr().out
    assert (
        sum(spark.read.parquet(path).count() for path in at("predictions", "rejects"))
        == 40
    )


def test_named_query_writes_to_output_path(spark, awkward_dir, at):
    cli.main(
        [
            "query",
            "--name=feed_event_profile",
            "--tables",
            awkward_dir,
            "--output-path",
            *at("profile"),
        ]
    )
    assert spark.read.parquet(*at("profile")).count() == 18
