"""Streaming port views: hourly traffic, sessions, entry and exit events, and outage alerts."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from moorline import schemas
from moorline.functions.scalars import exprs
from moorline.functions.times import (
    day_of,
    hours_between,
    micros_to_hours,
    interval,
    to_micros,
)
from moorline.operators import outages, visits
from moorline.operators.port_traffic import hourly_port_counts
from moorline.operators.spatial import CircleIndex
from moorline.operators.timeline import Timeline
from moorline.streaming.vessels import TrackView
from moorline.streaming.views import DailyView, PingView, StatefulView


class _PortIndexMixin(PingView):
    @cached_property
    def _index(self) -> CircleIndex:
        return visits.index_ports(self.ports)


class HourlyCountStream(_PortIndexMixin, DailyView):
    """Counts pings, vessels and vessels at rest per port and hour."""

    schema = schemas.build_schema(
        port_code=StringType,
        hour_start=TimestampNTZType,
        ping_count=LongType,
        vessel_count=LongType,
        resting_vessels=LongType,
    )

    def derive(self, pings: DataFrame) -> DataFrame:
        counts = hourly_port_counts(self._index.match(pings), self.rules)
        return counts.selectExpr("*", f"{day_of('hour_start')} AS day")


class CrossingStream(TrackView):
    """Emits an event whenever a vessel enters or exits a port's geofence."""

    schema = schemas.build_schema(
        mmsi=LongType,
        observed_at=TimestampNTZType,
        port_code=StringType,
        crossing=StringType,
        previous_at=TimestampNTZType,
    )

    @cached_property
    def _rims(self) -> CircleIndex:
        return visits.index_port_boundaries(self.ports)

    def derive(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline
    ) -> DataFrame:
        events = visits.port_crossings(state.unionByName(pings), self._rims, timeline)
        return events.selectExpr("*", f"{day_of('observed_at')} AS day")


class SessionStream(_PortIndexMixin, StatefulView):
    """Sessionizes pings into port stays for all vessel types, flagging those that may be ongoing.

    Sessions are partitioned by exit date. The state holds sessions from the most recent finalized
    days, since pings from the open days may still extend them.
    """

    schema = schemas.build_schema(
        mmsi=LongType,
        port_code=StringType,
        entered_at=TimestampNTZType,
        exited_at=TimestampNTZType,
        position_count=LongType,
        at_rest_hours=DoubleType,
        is_open=BooleanType,
    )
    memory_schema = schemas.build_schema(schemas.STAY, mmsi=LongType)

    def derive(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline
    ) -> DataFrame:
        sessions = self._sessions(pings, state, timeline)
        return visits.flag_window_edges(
            sessions, visits.data_bounds(pings), self.rules
        ).selectExpr(
            "*",
            f"{micros_to_hours('rest_micros')} AS at_rest_hours",
            "ends_at_window_edge AS is_open",
            f"{day_of('exited_at')} AS day",
        )

    def remember(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline, first_open: date
    ) -> DataFrame:
        is_recent = f"date_diff(DATE '{first_open}', {day_of('exited_at')}) <= {self._reach_days}"
        return self._sessions(pings, state, timeline).filter(is_recent)

    def publish(self, df: DataFrame, open_days: list[date], first_open: date) -> None:
        recent = [
            day
            for day in self.journal.days()
            if (first_open - day).days <= self._reach_days
        ]
        self.table.replace_days(df, recent)

    @property
    def _reach_days(self) -> int:
        """The lookback window, in days, within which a ping can still extend a session."""
        return -(-self.rules.visit_gap // timedelta(days=1))

    def _sessions(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline
    ) -> DataFrame:
        gap = self.rules.visit_gap
        stays = visits.port_stays(self._index.match(pings), timeline, gap, self.rules)
        return visits.merge_stays(
            state.unionByName(stays), ["mmsi", "port_code"], to_micros(gap)
        )


class SilenceStream(_PortIndexMixin, StatefulView):
    """Alerts on gaps in a port's pings, based on event time rather than processing time.

    A closed alert is partitioned by its end date, and an open alert by the date of the latest
    ping. Both can be updated until that day is finalized.
    """

    schema = schemas.build_schema(
        port_code=StringType,
        silent_from=TimestampNTZType,
        silent_to=TimestampNTZType,
        silent_hours=DoubleType,
    )
    memory_schema = schemas.build_schema(
        port_code=StringType, first_at=TimestampNTZType, last_at=TimestampNTZType
    )

    def derive(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline
    ) -> DataFrame:
        next_ping_at = "lead(first_at) OVER (PARTITION BY port_code ORDER BY first_at)"
        gaps = self._spells(pings, state).selectExpr(
            "port_code", "last_at AS silent_from", f"{next_ping_at} AS silent_to"
        )
        end = "coalesce(silent_to, bounds.data_end)"
        return (
            visits.with_bounds(gaps, visits.data_bounds(pings))
            .filter(f"{end} > silent_from + {interval(self.rules.outage_gap)}")
            .selectExpr(
                "*",
                f"{hours_between('silent_from', end)} AS silent_hours",
                f"{day_of(end)} AS day",
            )
        )

    def remember(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline, first_open: date
    ) -> DataFrame:
        activity_by_port = self._spells(pings, state).groupBy("port_code")
        return activity_by_port.agg(
            *exprs("min(first_at) AS first_at", "max(last_at) AS last_at")
        )

    def _spells(self, pings: DataFrame, state: DataFrame) -> DataFrame:
        active_intervals = outages.port_spells(self._index.match(pings), self.rules)
        return state.unionByName(active_intervals.drop("spell"))
