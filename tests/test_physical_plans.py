"""Test the physical plan properties that determine whether the reports scale."""

import re

import pytest

from headway.jobs.feeds import events_and_rejects
from headway.jobs.incremental import build_fetch_time_filter
from headway.operators import graphs, quality
from headway.plans import audits, feeds, models, network, stations
from headway.sources.tables import read_table, read_topic
from headway.sources.workspace import spool

REPORTS = [
    audits.layer_reconciliation,
    audits.station_schema_drift,
    audits.ingest_lateness,
    audits.feed_poll_gaps,
    audits.feed_event_profile,
    feeds.feature_csv_scan,
    stations.station_delay_rollup,
    stations.worst_stations_daily,
    stations.station_rolling_delay,
    stations.station_delay_outliers,
    stations.station_disruption_episodes,
    stations.station_delay_drift,
    network.route_punctuality,
    network.distinct_trips_estimate,
    network.frequent_delayed_stops,
    network.alert_onset_impact,
    network.segment_delay_gain,
    network.arrival_forecast_error,
    models.route_alert_models,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_python_udfs_and_use_only_equi_joins(
    spark, awkward_dir, plan_of, report
):
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop",
        plan_of(report(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "report",
    [audits.ingest_lateness, audits.station_schema_drift, audits.layer_reconciliation],
)
def test_messages_are_parsed_once(spark, awkward_dir, plan_of, report):
    assert plan_of(report(spark, awkward_dir)).count("from_json(") == 1


@pytest.mark.parametrize(
    "report",
    [
        stations.station_rolling_delay,
        stations.station_delay_outliers,
        stations.station_disruption_episodes,
        audits.feed_poll_gaps,
    ],
)
def test_plan_branches_share_one_scan(spark, awkward_dir, plan_of, report):
    result_df = report(spark, awkward_dir)
    result_df.toArrow()
    assert plan_of(result_df).partition("== Initial Plan ==")[0].count("FileScan") == 1


def test_quality_rules_are_evaluated_in_one_scan(spark, awkward_dir, plan_of):
    report_df = quality.evaluate(
        read_table(spark, awkward_dir, "route_hours"), quality.route_feature_rules()
    )
    assert plan_of(report_df).count("FileScan") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(network.route_delay_quantiles(spark, awkward_dir), "formatted")
    assert "EqualTo(event_type,TRIP_UPDATE)" in plan
    assert (
        "ReadSchema: struct<event_type:string,route_id:string,delay_seconds:bigint>"
        in plan
    )
    assert "content" not in plan_of(
        audits.feed_poll_gaps(spark, awkward_dir), "formatted"
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(stations.worst_stations_daily(spark, awkward_dir)),
    )


def test_small_topic_file_is_read_without_shuffle(spark, awkward_dir, plan_of):
    assert "Exchange" not in plan_of(read_topic(spark, awkward_dir, "station_messages"))


def test_fetch_time_filter_pushes_down_padded_date_ranges(spark, awkward_dir, plan_of):
    plan = plan_of(
        read_table(spark, awkward_dir, "feed_events").where(
            build_fetch_time_filter([0, 20_388])
        ),
        "formatted",
    )
    pushed_bounds = re.findall(
        r"\d{4}-\d\d-\d\dT\d\d", re.search("PushedFilters.*", plan)[0]
    )
    assert pushed_bounds == [
        "1969-12-31T00",
        "1970-01-02T24",
        "2025-10-26T00",
        "2025-10-28T24",
    ]


def test_rejects_are_filtered_before_snapshots_are_exploded(
    spark, awkward_dir, plan_of
):
    with events_and_rejects(read_table(spark, awkward_dir, "feed_snapshots")) as (
        events_df,
        rejects_df,
    ):
        assert "json_object_keys" not in plan_of(
            events_df
        ).lower() and "jsonObjectKeys" not in plan_of(events_df)
        assert re.search(
            "Filter.*fetched_at",
            plan_of(rejects_df).partition("Generate explode(entity")[2],
        )


def test_expand_frontier_joins_edges_only_to_frontier(spark, plan_of):
    edges_df = spool(spark.range(50_000).selectExpr("id AS src", "id + 1 AS dst"))
    frontier_df = spool(spark.range(7, 8).selectExpr("id AS node", "7 AS hops"))
    next_frontier_df = graphs.expand_frontier(
        frontier_df,
        edges_df,
        spool(spark.range(8).selectExpr("id AS node", "int(id) AS hops")),
    )
    plan = plan_of(next_frontier_df)
    assert plan.count("Inner") == 1 and "hashpartitioning(coalesce(src" not in plan
    assert next_frontier_df.collect() == [(8, 8)]
