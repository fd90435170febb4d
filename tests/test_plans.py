"""Test the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path

import pytest

from moorline.operators import cleaning, profiling, tracks, visits
from moorline.operators.boxes import PortAreas, filter_near_ports
from moorline.operators.timeline import Timeline
from moorline.sources.archive import Archive
from moorline.sources.scratch import materialize, scratch_scope, shared_root
from tests.rows import at, table


@pytest.fixture
def plan(capsys):
    """Return a function that renders a DataFrame's physical plan as text without expression IDs."""

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture
def archive(spark, sample):
    return Archive(spark, sample)


def shuffle_keys(plan_text: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_text)


def speeds(archive: Archive, timeline: Timeline):
    sliced_df = timeline.sliced(cleaning.valid_reports(archive.reports))
    return tracks.implied_speeds(
        cleaning.deduplicate_pings(sliced_df, timeline), timeline
    )


def test_landing_avoids_shuffle_and_decodes_each_point_once(plan, archive):
    plan_text = plan(
        filter_near_ports(archive.reports, PortAreas.around(archive.ports))
    )
    assert shuffle_keys(plan_text) == [] and "BroadcastHashJoin" in plan_text
    assert plan_text.count("conv(") == 2


def test_cleaning_and_speeds_share_one_shuffle_and_one_sort(plan, archive):
    plan_text = plan(speeds(archive, Timeline()))
    assert shuffle_keys(plan_text) == ["mmsi"]
    assert plan_text.count("Sort [") == 1


def test_skewed_mmsi_shuffles_only_slice_summaries_by_vessel(plan, archive):
    plan_text = plan(speeds(archive, Timeline(slice_bits={1: 32})))
    all_rows_key, join_back_key, summary_key, skewed_rows_key = shuffle_keys(plan_text)
    assert all_rows_key == join_back_key == skewed_rows_key == "mmsi, _slice"
    assert summary_key == "mmsi"
    assert (
        "Aggregate" in plan_text.split("hashpartitioning(mmsi, 8)")[1].splitlines()[1]
    )


def test_single_shuffle_also_range_partitions_pings_by_time(plan, archive):
    timeline = Timeline(slice_bits={1: 32}, period_bits=38)
    sliced_df = timeline.sliced(cleaning.valid_reports(archive.reports))
    deduplicated_df = cleaning.deduplicate_pings(sliced_df, timeline)
    plan_text = plan(tracks.speeds_within_segments(deduplicated_df, timeline.keys()))
    assert re.findall(r"Exchange (\w+\(\w+)", plan_text) == ["rangepartitioning(_slice"]
    assert plan_text.count("Sort [") == 1


def test_heavily_duplicated_mmsi_is_deduplicated_before_shuffle(plan, archive):
    plan_text = plan(cleaning.clean_positions(archive.reports, Timeline(repeaters=[1])))
    assert re.search(r"WindowGroupLimit .* Partial", plan_text)


def test_port_matching_uses_broadcast_hash_join(plan, archive):
    pings_df = cleaning.valid_reports(archive.reports)
    plan_text = plan(visits.match_ports(pings_df, visits.index_ports(archive.ports)))
    assert "BroadcastHashJoin [cell]" in plan_text and "NestedLoop" not in plan_text


@pytest.mark.parametrize(
    ("days", "join"), [(3, "BroadcastHashJoin"), (2_000_000, "SortMergeJoin")]
)
def test_periods_are_broadcast_only_when_they_span_few_days(
    plan, spark, archive, days, join
):
    periods_df = table(
        spark,
        [{"mmsi": 1, "opens": at(), "closes": at(24 * days)}],
        "mmsi long, opens timestamp_ntz, closes timestamp_ntz",
    )
    pings_df = cleaning.valid_reports(archive.reports)
    joined_df = Timeline(shares={1: 4}).join_periods(
        pings_df, periods_df, "opens", "closes"
    )
    assert re.findall(r"\w+Join", plan(joined_df)) == [join]


def test_unused_columns_are_pruned_from_scan(plan, archive):
    fixes_df = cleaning.clean_positions(
        archive.reports, Timeline(), columns=["mmsi", *tracks.FIX_COLUMNS]
    )
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan(fixes_df, "formatted"))
    assert re.findall(r"(\w+):", schema) == [
        "mmsi",
        "base_date_time",
        "geometry",
        "sog",
        "status",
    ]


def test_filters_on_stored_columns_are_pushed_down(plan, archive):
    plan_text = plan(profiling.filter_area(archive.reports), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(vessel_type,70\)", plan_text
    )


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    def write_scratch_file() -> Path:
        return Path(
            materialize(spark.range(1), "test").inputFiles()[0].removeprefix("file:")
        )

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_file = write_scratch_file()
    assert unscoped_file.is_relative_to(shared_root(spark).removeprefix("file:"))
    assert unscoped_file.exists() and not scoped_file.exists()
