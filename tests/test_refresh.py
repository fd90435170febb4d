"""Test incremental refresh of the call table from landed partitions, including failure recovery."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from moorline import Rules
from moorline.operators.vessels import PROFILE_COLUMNS
from moorline.plans.landing import landed_table
from moorline.plans.model import TrafficModel
from moorline.plans.refresh import CallTable
from moorline.sources.archive import Archive
from moorline.sources.tables import DayTable, distinct_days
from tests.comparison import assert_same_table
from tests.rows import AWAY, at, ports, report, reports, values

SATURDAY, SUNDAY, MONDAY = (date(2024, 1, day) for day in (13, 14, 15))

WEEKEND_REPORTS = [
    report(at(-24), mmsi=9, vessel_type=37),
    *(report(at(hours), mmsi=1) for hours in (1, 3)),
    *(report(at(hours), mmsi=2) for hours in (17, 19)),
    *(report(at(hours), mmsi=3) for hours in (21, 23)),
    *(report(at(hours), mmsi=4) for hours in (5, 7)),
]
MONDAY_REPORTS = [
    report(at(26), mmsi=3),
    report(at(4), mmsi=4, file_date=MONDAY),
    *(report(at(hours), AWAY, mmsi=5) for hours in (40, 42)),
]
EXPECTED_MONDAY_CHANGES = [
    (2, "update"),
    (3, "update"),
    (4, "delete"),
    (4, "insert"),
    (5, "insert"),
]
EXPECTED_CALLS_AFTER_MONDAY = [
    (1, 2.0, True),
    (2, 2.0, True),
    (3, 5.0, True),
    (4, 3.0, True),
    (5, 2.0, False),
]


@pytest.fixture
def landed(spark, tmp_path):
    table = landed_table(spark, str(tmp_path / "landed"))
    table.replace_days(reports(spark, *WEEKEND_REPORTS), [SATURDAY, SUNDAY])
    return table


@pytest.fixture
def calls(spark, tmp_path, landed):
    """Return the call table as of Sunday, with Monday's reports landed but not yet processed."""
    table = CallTable(str(tmp_path / "live"), ports(spark))
    table.refresh(landed)
    landed.replace_days(reports(spark, *MONDAY_REPORTS), [MONDAY])
    return table


def published(calls: CallTable) -> list[tuple]:
    return values(calls.read(), "mmsi", "at_rest_hours", "is_complete")


def test_new_partition_extends_completes_and_rekeys_calls_and_can_be_reverted(
    spark, landed, calls
):
    as_of_sunday = published(calls)
    changes_df = calls.refresh(landed, [MONDAY])
    assert values(changes_df, "mmsi", "change_type") == EXPECTED_MONDAY_CHANGES
    calls.merge(changes_df)
    assert calls.refresh(landed, [MONDAY]).isEmpty()
    assert published(calls) == EXPECTED_CALLS_AFTER_MONDAY

    landed.replace_days(reports(spark), [MONDAY])
    calls.refresh(landed, [MONDAY])
    assert published(calls) == as_of_sunday


@pytest.mark.parametrize("victim", ["digests", "calls", "ledger"])
def test_refresh_recovers_from_interrupted_partition_overwrite(
    monkeypatch, landed, calls, victim
):
    original_replace_days = DayTable.replace_days

    def drop_partitions_and_fail(table, df, days):
        if Path(table.path).name == victim:
            original_replace_days(table, df.limit(0), days)
            raise InterruptedError
        original_replace_days(table, df, days)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayTable, "replace_days", drop_partitions_and_fail)
        calls.refresh(landed, [MONDAY])
    assert (published(calls) == []) == (victim == "calls")

    assert (
        values(calls.refresh(landed), "mmsi", "change_type") == EXPECTED_MONDAY_CHANGES
    )
    assert (
        values(calls.last_changes(), "mmsi", "change_type") == EXPECTED_MONDAY_CHANGES
    )
    assert published(calls) == EXPECTED_CALLS_AFTER_MONDAY


@pytest.mark.parametrize("open_days", [7, -1], ids=["recent", "summarised"])
def test_unchanged_partitions_are_not_reread_even_when_vessel_type_changes(
    spark, tmp_path, open_days
):
    landed = landed_table(spark, str(tmp_path / "landed"))
    calls = CallTable(str(tmp_path / "live"), ports(spark), open_days=open_days)
    yacht_reports = (report(at(hours), vessel_type=37) for hours in (-20, -19, -18))
    landed.replace_days(reports(spark, *yacht_reports), [SATURDAY])
    assert calls.refresh(landed).isEmpty()

    for saturday_file in tmp_path.glob("landed/*/*.parquet"):
        saturday_file.write_bytes(b"made-up damage that would fail any read")
    cargo_reports = (report(at(hours), AWAY, sog=9.0) for hours in (40, 41, 42, 43))
    landed.replace_days(reports(spark, *cargo_reports), [MONDAY])
    calls.refresh(landed)
    assert published(calls) == [(1, 2.0, False)]


def test_incremental_refresh_skips_old_digest_call_and_ledger_partitions(
    spark, tmp_path
):
    landed = landed_table(spark, str(tmp_path / "landed"))
    calls = CallTable(str(tmp_path / "live"), ports(spark))
    landed.replace_all(
        reports(spark, *WEEKEND_REPORTS, report(at(480), mmsi=9, vessel_type=37))
    )
    calls.refresh(landed)

    old_files = list(tmp_path.glob("**/*=2024-01-1?/*.parquet"))
    assert {file.parents[1].name for file in old_files} == {
        "landed",
        "digests",
        "calls",
        "ledger",
    }
    for file in old_files:
        file.write_bytes(b"made-up damage that would fail any read")
    landed.replace_days(
        reports(spark, report(at(504)), report(at(506))), [at(504).date()]
    )
    assert values(calls.refresh(landed), "entered_at", "change_type") == [
        (at(504), "insert")
    ]


def test_refresh_with_summarised_days_matches_full_rebuild(spark, sample, tmp_path):
    archive = Archive(spark, sample)
    landed = landed_table(spark, str(tmp_path / "landed"))
    calls = CallTable(str(tmp_path / "live"), archive.ports, open_days=2)
    days = distinct_days(archive.reports, "file_date")
    for batch_days in (days[:6], days[6:10], days[10:]):
        landed.replace_days(archive.reports, batch_days)
        calls.refresh(landed)
    rebuilt = TrafficModel(archive.reports, archive.ports, carry=PROFILE_COLUMNS)
    assert_same_table(calls.read(), rebuilt.call_facts)


def test_rule_change_reprocesses_all_partitions_and_matches_full_rebuild(
    spark, awkward, tmp_path
):
    archive = Archive(spark, awkward)
    landed = landed_table(spark, str(tmp_path / "landed"))
    landed.replace_all(archive.reports)
    CallTable(str(tmp_path / "live"), archive.ports).refresh(landed)

    rules = Rules(
        visit_gap=timedelta(hours=30), max_implied_knots=35, max_daily_jumps=8
    )
    calls = CallTable(str(tmp_path / "live"), archive.ports, rules)
    calls.refresh(landed)
    rebuilt = TrafficModel(archive.reports, archive.ports, rules, carry=PROFILE_COLUMNS)
    assert_same_table(calls.read(), rebuilt.call_facts)
