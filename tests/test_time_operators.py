"""Tests for sessionization and range sums against brute-force results, using times near block and day boundaries."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from headway.functions.times import DAY
from headway.operators import sessions
from headway.operators.time_ranges import add_range_sums
from headway.schemas import LONG, TEXT, record
from headway.sources.workspace import create_small_dataframe
from tests.comparing import assert_rows_equal

POINT = record(key=TEXT, second=LONG, amount=LONG)


@pytest.mark.parametrize("cells_per_block", [1, 5, 1_024])
def test_sessionize_is_independent_of_block_size(spark, monkeypatch, cells_per_block):
    monkeypatch.setattr(sessions, "CELLS_PER_BLOCK", cells_per_block)
    rng = random.Random(0)
    points = [
        (
            rng.choice(["hot"] * 5 + ["a", "a", "b"]),
            rng.randint(-400, 400),
            rng.randrange(9),
        )
        for _ in range(900)
    ]
    expected = []
    for key, group in groupby(sorted(points), lambda point: point[0]):
        prev_second = None
        for _, second, amount in group:
            if prev_second is None or second - prev_second > 4:
                expected.append([key, second, second, 0])
            expected[-1][2:] = prev_second, _ = second, expected[-1][3] + amount
    sessions_df = sessions.sessionize(
        create_small_dataframe(spark, points, POINT),
        ["key"],
        F.col("second"),
        4,
        {"amount": F.sum},
    )
    assert_rows_equal(sessions_df, expected)


def test_range_sums_span_day_boundaries(spark):
    rng = random.Random(0)
    key_time_pairs = {
        (rng.choice("ab"), rng.randint(-3, 3) * DAY + rng.randint(-12, 12))
        for _ in range(200)
    }
    series = [(*pair, rng.randint(-5, 50)) for pair in sorted(key_time_pairs)]
    ranges = {"before": (-10, -1), "after": (0, 7), "long_ago": (-2 * DAY, -DAY)}

    def sum_range(key: str, low: int, high: int) -> int:
        return sum(
            amount
            for row_key, second, amount in series
            if row_key == key and low <= second <= high
        )

    expected = [
        (
            key,
            second,
            amount,
            *(
                sum_range(key, second + start, second + end)
                for start, end in ranges.values()
            ),
        )
        for key, second, amount in series
    ]
    assert_rows_equal(
        add_range_sums(
            create_small_dataframe(spark, series, POINT), ["key"], ["amount"], ranges
        ),
        expected,
    )
