"""Streaming jobs, run by replaying an archive one day at a time."""

from pyspark.sql import DataFrame, SparkSession

from moorline.functions.scalars import exprs
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import Archive
from moorline.sources.scratch import scratch_path
from moorline.streaming.jobs import (
    CallStream,
    LandingStream,
    StreamJob,
    read_report_stream,
)
from moorline.streaming.ports import (
    CrossingStream,
    HourlyCountStream,
    SessionStream,
    SilenceStream,
)
from moorline.streaming.vessels import ConflictStream, PositionStream, RegisterStream


def stream_land_reports(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Land reports from a stream exactly once, and summarise the table by file date and vessel."""
    archive = Archive(spark, folder)
    job = LandingStream(scratch_path(spark, "stream"), archive.ports, rules)
    landed = job.catch_up(read_report_stream(spark, archive.stream_path("ais_reports")))
    return landed.groupBy("file_date", "mmsi").agg(
        *exprs(
            "count(*) AS landed_rows",
            "min(base_date_time) AS first_report_at",
            "max(base_date_time) AS last_report_at",
        )
    )


def stream_clean_positions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Maintain cleaned pings incrementally, handling late, duplicate and conflicting reports.

    The result matches the batch job's, except that reports more than two days late are routed to a
    side table.
    """
    return _replay(PositionStream, spark, folder, rules)


def stream_vessel_register(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Maintain a register of each vessel's attributes and latest position.

    Duplicate reports count once, and an out-of-order report doesn't overwrite a newer position.
    """
    return _replay(RegisterStream, spark, folder, rules)


def stream_identity_conflicts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Emit alerts for MMSIs with repeated impossible position jumps.

    One row per vessel and day, for all vessel types. ``alert_at`` marks the day's fifth jump.
    """
    return _replay(ConflictStream, spark, folder, rules)


def stream_port_hourly_counts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Maintain ping and vessel counts per port and hour.

    Windows use event time, so late reports update hours that are already stored.
    """
    return _replay(HourlyCountStream, spark, folder, rules)


def stream_port_sessions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sessionize the in-port pings of all vessels, and flag the sessions that are still open.

    A late ping can extend a session or merge two. A session stays open until the feed has advanced
    six hours past its end.
    """
    return _replay(SessionStream, spark, folder, rules)


def stream_port_crossings(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Emit an event whenever a vessel enters or leaves a port.

    Events follow event-time order, not arrival order. A reporting gap alone emits no event.
    """
    return _replay(CrossingStream, spark, folder, rules)


def stream_feed_outages(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Open an alert when a port's pings stop, and close it when they resume.

    One row per gap of over three hours. ``silent_to`` is null while the alert is open.
    """
    return _replay(SilenceStream, spark, folder, rules)


def stream_call_facts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Update the published port calls after every micro-batch.

    There is no lateness cutoff: the table always matches a full rebuild from the reports received.
    """
    return _replay(CallStream, spark, folder, rules)


def _replay(
    job_cls: type[StreamJob],
    spark: SparkSession,
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    archive = Archive(spark, folder)
    return job_cls(scratch_path(spark, "stream"), archive.ports, rules).replay(
        archive.reports
    )
