"""Slicing a skewed vessel's track distributes its rows without changing any results."""

import random

import pytest

from moorline.operators.timeline import HEAVY_ROWS_SETTING, Timeline
from tests.comparison import assert_same_table
from tests.rows import at, table

FULL_TRACK_WINDOW = "PARTITION BY mmsi, lane ORDER BY observed_at, value NULLS LAST"


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    records = (
        {
            "mmsi": rng.choice([1, 1, 1, -2, 3]),
            "lane": rng.choice("aaab"),
            "observed_at": at(seconds=60 * rng.randrange(400)),
            "value": rng.choice([None, 1, 2, 3]),
        }
        for _ in range(900)
    )
    return table(
        spark, records, "mmsi long, lane string, observed_at timestamp_ntz, value int"
    )


@pytest.fixture(
    params=[(20, None), (31, None), (31, 32)],
    ids=["one instant per slice", "many instants per slice", "all tracks cut"],
)
def timeline(request):
    slice_bits, period_bits = request.param
    return Timeline(
        {1: slice_bits, -2: 33},
        {1: 8, -2: 2},
        repeaters=[1, 3],
        period_bits=period_bits,
    )


def test_neighbours_match_lag_and_lead_across_slices(rows, timeline):
    rows = rows.distinct()
    actual_df = timeline.with_neighbours(
        rows,
        previous=["value"],
        following=["observed_at"],
        within=["lane"],
        then_by=["value"],
    )
    expected_df = rows.selectExpr(
        "*",
        f"lag(value) OVER ({FULL_TRACK_WINDOW}) AS prev",
        f"lead(observed_at) OVER ({FULL_TRACK_WINDOW}) AS next",
    )
    flatten_exprs = [
        "* EXCEPT (prev, next)",
        "prev.value AS prev",
        "next.observed_at AS next",
    ]
    assert_same_table(actual_df.selectExpr(*flatten_exprs), expected_df)


def test_running_counts_accumulate_across_slices(rows, timeline):
    rows = rows.distinct()
    conditions = {"n": "value > 1"}
    actual_df = timeline.with_running_counts(
        rows, conditions, within=["lane"], then_by=["value"]
    )
    expected_df = rows.selectExpr(
        "*", f"count_if(value > 1) OVER ({FULL_TRACK_WINDOW}) AS n"
    )
    assert_same_table(actual_df.select(expected_df.columns), expected_df)


def test_deduplication_keeps_top_ranked_row_per_vessel_and_timestamp(rows, timeline):
    rank_expr = "row_number() OVER (PARTITION BY mmsi, observed_at ORDER BY value NULLS LAST, lane)"
    expected_df = (
        rows.selectExpr("*", f"{rank_expr} AS rank").filter("rank = 1").drop("rank")
    )
    assert_same_table(timeline.first_per_instant(rows, ["value", "lane"]), expected_df)


def test_aggregating_duplicates_preserves_row_counts(rows, timeline):
    actual_df = timeline.fold_copies(rows).groupBy(*rows.columns).sum("copies")
    expected_df = rows.groupBy(*rows.columns).count()
    assert_same_table(actual_df.toDF(*expected_df.columns), expected_df)


def test_range_join_matches_each_containing_period_once(spark, rows, timeline):
    intervals = [(1, -50, 2), (1, 1, 1), (1, 1, 30), (3, 2, 3), (4, 0, 9)]
    periods_df = table(
        spark,
        (
            {"mmsi": mmsi, "opens": at(start), "closes": at(end)}
            for mmsi, start, end in intervals
        ),
        "mmsi long, opens timestamp_ntz, closes timestamp_ntz",
    )
    expected_df = rows.join(periods_df, "mmsi").filter(
        "observed_at BETWEEN opens AND closes"
    )
    assert_same_table(
        timeline.join_periods(rows, periods_df, "opens", "closes"), expected_df
    )


@pytest.mark.parametrize(
    "seconds",
    ["id * 10", "IF(id % 50 = 0, id * 1000, id / 100)"],
    ids=["steady", "in a burst"],
)
def test_skewed_key_is_split_into_bounded_groups(spark, seconds):
    session = spark.newSession()
    session.conf.set(HEAVY_ROWS_SETTING, 2000)
    df = session.range(90_000).selectExpr(
        "IF(id % 3 = 0, 7, 100 + id % 500) AS mmsi",
        f"TIMESTAMP_NTZ '2024-01-14' + INTERVAL 1 SECOND * ({seconds}) AS observed_at",
    )
    timeline = Timeline.measure(df)
    group_sizes_df = timeline.sliced(df).groupBy(*timeline.keys()).count()
    max_size, slice_count = group_sizes_df.selectExpr(
        "max(count)", "count_if(mmsi = 7)"
    ).first()
    assert list(timeline.slice_bits) == [7] and not timeline.repeaters
    assert max_size <= 2000 and slice_count <= 2000


def test_key_skewed_by_duplicates_is_aggregated_not_sliced(spark):
    df = spark.range(180_000).selectExpr(
        "IF(id % 3 = 0, 7, 100 + id) AS mmsi",
        "TIMESTAMP_NTZ '2024-01-14' AS observed_at",
    )
    timeline = Timeline.measure(df)
    assert timeline == Timeline(repeaters=[7])
    assert timeline.fold_copies(df).filter("mmsi = 7").collect() == [(7, at(), 60_000)]


def test_unskewed_vessels_are_not_sliced(rows):
    assert Timeline.measure(rows).keys() == ["mmsi"]
