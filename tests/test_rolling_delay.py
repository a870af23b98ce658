"""Test that rolling delays match for sparse and dense stations, and that only dense stations require a join."""

from pyspark.sql import functions as F

from headway.functions.times import DAY, HOUR
from headway.operators.station_delays import compute_rolling_delay
from headway.schemas import DOUBLE, INT, TEXT, record
from headway.sources.workspace import create_small_dataframe
from tests.comparing import assert_rows_equal

# Each row holds a delay and timestamp, then the expected count and mean delay of prior events in the window.
HISTORY = [
    (4, -0.5, 0, None),
    (2, 0.0, 1, 4.0),
    (6, DAY - HOUR + 0.0, 0, None),
    (None, DAY - 1.0, 1, 6.0),
    (3, DAY + 0.25, 2, 3.0),
    (3, DAY + 0.25, 2, 3.0),
    (10, DAY + 0.75, 2, 3.0),
    (1, DAY + 1.0, 4, 4.0),
]


def events(spark, rows):
    df = create_small_dataframe(
        spark,
        [row[:3] for row in rows],
        record(station=TEXT, delay_minutes=INT, timestamp=DOUBLE),
    )
    return df.withColumn("event_time", F.timestamp_seconds("timestamp"))


def get_final_plan(df, capsys) -> str:
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_sparse_stations_use_one_shuffle_and_no_join(spark, capsys):
    rows = [(station, *event) for station in ("Halt", "", None) for event in HISTORY]
    result_df = compute_rolling_delay(events(spark, [*rows, ("Halt", 9, None)]))
    assert_rows_equal(result_df.drop("event_time"), rows)
    plan = get_final_plan(result_df, capsys)
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_dense_stations_use_join_and_return_same_results(spark, capsys):
    rows = [
        (station, *event) for station in ("Hub", "Halt", "", None) for event in HISTORY
    ]
    for station in ("Hub", None):
        rows += [
            (station, 5, 3 * DAY + step / 1e4, 0, None) for step in range(HOUR + 1)
        ]
        rows += [(station, 0, 3.0 * DAY + 1, HOUR + 1, 5.0)]
    result_df = compute_rolling_delay(events(spark, rows))
    assert_rows_equal(result_df.drop("event_time"), rows)
    assert "SortMergeJoin" in get_final_plan(result_df, capsys)


def test_empty_input_returns_no_rows(spark):
    assert compute_rolling_delay(events(spark, [])).collect() == []
