"""Test that streaming jobs produce the same tables regardless of batching, file order and failures."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moorline import Rules, schemas
from moorline.queries.statements import statement
from moorline.sources.archive import Archive
from moorline.streaming.jobs import CallStream, LandingStream, read_report_stream
from moorline.streaming.ports import (
    CrossingStream,
    HourlyCountStream,
    SessionStream,
    SilenceStream,
)
from moorline.streaming.vessels import ConflictStream, PositionStream, RegisterStream
from tests.comparison import assert_same_table, run_sql
from tests.rows import AWAY, arrow_table, at, ports, report, reports, values

UPSERT_JOBS = {
    "stream_call_facts": CallStream,
    "stream_clean_positions": PositionStream,
    "stream_vessel_register": RegisterStream,
    "stream_identity_conflicts": ConflictStream,
    "stream_port_hourly_counts": HourlyCountStream,
    "stream_port_sessions": SessionStream,
    "stream_port_crossings": CrossingStream,
    "stream_feed_outages": SilenceStream,
}


def run_roughly(spark, kind, archive: str, root: Path):
    """Run a stream with days split across files, one file out of order and a pre-commit failure."""
    rows = pq.read_table(f"{archive}/ais_reports.parquet").sort_by("file_date")
    chunk_size = rows.num_rows // 4 + 1
    input_dir = root / "inbox"
    input_dir.mkdir()

    class FailingOnce(kind):
        def absorb(self, batch, batch_id):
            super().absorb(batch, batch_id)
            if batch_id == 1:
                raise InterruptedError

    def ingest_parts(job_class, *parts: int):
        for part in parts:
            pq.write_table(
                rows.slice(part * chunk_size, chunk_size), input_dir / f"{part}.parquet"
            )
        job = job_class(str(root), Archive(spark, archive).ports)
        return job.catch_up(
            read_report_stream(spark, str(input_dir), files_per_batch=1)
        )

    with pytest.raises(StreamingQueryException):
        ingest_parts(FailingOnce, 0, 2)
    ingest_parts(kind, 3)
    return ingest_parts(kind, 1)


@pytest.fixture(scope="module")
def rough_runs(spark, awkward, tmp_path_factory):
    with ThreadPoolExecutor(len(UPSERT_JOBS)) as pool:
        return {
            name: pool.submit(
                run_roughly, spark, job_class, awkward, tmp_path_factory.mktemp(name)
            )
            for name, job_class in UPSERT_JOBS.items()
        }


@pytest.mark.parametrize("name", UPSERT_JOBS)
def test_results_are_invariant_to_batching_file_order_and_restarts(
    name, rough_runs, awkward
):
    assert_same_table(rough_runs[name].result(), run_sql(awkward, statement(name)))


def test_landing_resumes_without_duplicating_rows_and_ignores_uncommitted_files(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = LandingStream(str(tmp_path), ports(spark))
    for mmsi in (1, 2):
        rows = arrow_table([report(at(), mmsi=mmsi)] * 2, schemas.REPORTS)
        pq.write_table(rows, input_dir / f"{mmsi}.parquet")
        job.catch_up(read_report_stream(spark, str(input_dir)))
    pq.write_table(
        rows, tmp_path / "landed_reports/file_date=2024-01-14/half-a-batch.parquet"
    )
    assert values(job.result(), "mmsi") == [1, 1, 2, 2]


def test_late_report_replaces_ping_only_within_allowed_lateness(spark, tmp_path):
    job = PositionStream(str(tmp_path), ports(spark))
    future_dated_report = report(
        at(24 * 400), mmsi=2, sog=9.0, file_date=date(2024, 1, 14)
    )
    job.absorb(reports(spark, report(at(), sog=3.0), future_dated_report), 0)
    job.absorb(reports(spark, report(at(), sog=2.0, file_date=date(2024, 1, 16))), 1)
    job.absorb(reports(spark, report(at(), sog=1.0, file_date=date(2024, 1, 17))), 2)
    assert values(job.result(), "sog_knots") == [2.0, 9.0]
    assert values(job.late_reports.read(), "sog") == [1.0]


def test_late_ping_merges_two_sessions(spark, tmp_path):
    job = SessionStream(str(tmp_path), ports(spark))
    job.absorb(reports(spark, report(at(18)), report(at(30))), 0)
    assert values(job.result(), "at_rest_hours", "is_open") == [(0, False), (0, True)]
    job.absorb(reports(spark, report(at(24), file_date=date(2024, 1, 16))), 1)
    assert values(job.result(), "at_rest_hours", "is_open") == [(12, True)]


def test_session_continues_after_its_partitions_are_finalised(spark, tmp_path):
    rules = Rules(visit_gap=timedelta(hours=50), max_days_late=0)
    job = SessionStream(str(tmp_path), ports(spark), rules)
    job.absorb(reports(spark, report(at(23)), report(at(72), AWAY, mmsi=2)), 0)
    job.absorb(reports(spark, report(at(73))), 1)
    assert values(job.result(), "mmsi", "at_rest_hours") == [(1, 50), (2, 0)]


def test_outage_alert_opens_closes_and_is_retracted(spark, tmp_path):
    job = SilenceStream(str(tmp_path), ports(spark))
    job.absorb(reports(spark, report(at(0)), report(at(4), AWAY)), 0)
    assert job.result().collect() == [("XHOME", at(0), None, 4.0)]
    job.absorb(reports(spark, report(at(5))), 1)
    assert job.result().collect() == [("XHOME", at(0), at(5), 5.0)]
    job.absorb(reports(spark, report(at(3), file_date=date(2024, 1, 15))), 2)
    assert job.result().isEmpty()


def test_finalised_partitions_are_not_reread(spark, tmp_path):
    job = CrossingStream(str(tmp_path), ports(spark))
    job.absorb(reports(spark, report(at(0)), report(at(24 * 5), mmsi=2)), 0)
    for finalised_file in tmp_path.glob("journal/day=2024-01-14/*/*.parquet"):
        finalised_file.write_bytes(b"made-up damage that would fail any read")
    job.absorb(reports(spark), 1)
    job.absorb(reports(spark, report(at(24 * 6), AWAY)), 2)
    exits_df = job.result().filter("crossing = 'exit'")
    assert exits_df.collect() == [(1, at(24 * 6), "XHOME", "exit", at(0))]


def test_file_date_is_parsed_from_path_or_raises_clear_error(spark, tmp_path):
    input_dir = tmp_path / "since-2020-02-02"
    input_dir.mkdir()
    daily_file = arrow_table([report(at(-72)), report(at())], schemas.DAILY_FILE)
    pq.write_table(daily_file, input_dir / "ais-2024-01-14.parquet")
    job = PositionStream(str(tmp_path / "dated"), ports(spark))
    positions_df = job.catch_up(read_report_stream(spark, str(input_dir)))
    assert values(positions_df, "observed_at", "source_date") == [
        (at(), date(2024, 1, 14))
    ]
    assert values(job.late_reports.read(), "base_date_time") == [at(-72)]

    pq.write_table(daily_file, tmp_path / "monday.parquet")
    undated_stream = read_report_stream(spark, f"{tmp_path}/*.parquet")
    with pytest.raises(
        StreamingQueryException, match=r"no file_date .*monday\.parquet"
    ):
        PositionStream(str(tmp_path / "undated"), ports(spark)).catch_up(undated_stream)
