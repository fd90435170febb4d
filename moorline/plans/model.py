"""Lazily derived tables from raw reports to port calls, so analyses compute only what they need."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moorline import schemas
from moorline.operators import calls, cleaning, tracks, vessels, visits, voyages
from moorline.operators.spatial import CircleIndex
from moorline.operators.timeline import Timeline
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import Archive, filter_by_mmsi
from moorline.sources.scratch import materialize
from moorline.sources.tables import TableStore

_BASE_COLUMNS = ("mmsi", "observed_at", "lat", "lon", "sog_knots", "vessel_type_code")

# A period spans 2**38 microseconds, or about three days.
_PERIOD_BITS = 38


class TrafficModel:
    """Derives each table on first access and materializes the two that all others depend on.

    Deduplication and implied speeds need the same ordering, so they share one shuffle and sort.
    The result is materialized once, with only the requested columns. Scope filtering, spike
    detection and port matching are then filters and lookups on that table.

    Args:
        reports: Raw reports.
        ports: The port list.
        rules: The thresholds to apply.
        carry: Ping columns to keep in addition to MMSI, timestamp, position, speed and type.
        by_period: Whether to partition pings by time period instead of by vessel. Does not affect
            the results.
    """

    def __init__(
        self,
        reports: DataFrame,
        ports: DataFrame,
        rules: Rules = DEFAULT_RULES,
        carry: Sequence[str] = (),
        by_period: bool = False,
    ) -> None:
        self.reports = reports
        self.ports = ports
        self.rules = rules
        self._columns = list(dict.fromkeys([*carry, *_BASE_COLUMNS]))
        self._by_period = by_period

    @classmethod
    def of_archive(
        cls,
        spark: SparkSession,
        folder: str,
        *carry: str,
        rules: Rules = DEFAULT_RULES,
        mmsi: int | None = None,
    ) -> "TrafficModel":
        """Create a model from an archive's original reports, optionally filtered to one MMSI."""
        archive = Archive(spark, folder)
        return cls(filter_by_mmsi(archive.reports, mmsi), archive.ports, rules, carry)

    @cached_property
    def timeline(self) -> Timeline:
        """The partitioning strategy that distributes tracks across tasks."""
        timeline = Timeline.measure(self.reports, "base_date_time")
        return (
            replace(timeline, period_bits=_PERIOD_BITS) if self._by_period else timeline
        )

    @cached_property
    def candidates(self) -> DataFrame:
        """Valid reports before deduplication."""
        return cleaning.valid_reports(self.reports)

    @cached_property
    def pings(self) -> DataFrame:
        """Cleaned pings for all vessels, with implied speeds. Materialized."""
        candidates = self.timeline.sliced(self.candidates)
        pings = cleaning.deduplicate_pings(candidates, self.timeline, self._columns)
        pings = cleaning.flag_implausible_speed(pings, self.rules)
        return tracks.store_with_speeds(pings, self.timeline, self._columns)

    @cached_property
    def vessels(self) -> DataFrame:
        """Full profiles if ``carry`` includes their columns, otherwise types only. Materialized."""
        has_profile_columns = set(vessels.PROFILE_COLUMNS).issubset(self._columns)
        build_vessels = (
            vessels.vessel_profiles if has_profile_columns else vessels.vessel_types
        )
        return materialize(build_vessels(self.pings), "vessels")

    @cached_property
    def bounds(self) -> DataFrame:
        """The time range covered by all pings."""
        return visits.data_bounds(self.pings)

    @cached_property
    def tracks(self) -> DataFrame:
        """Pings for in-scope vessels, with ``vessel_type`` and the spike flag."""
        flagged = tracks.flag_position_spikes(self.pings, self.rules)
        return tracks.in_scope_positions(
            flagged, self.vessels, self.timeline, self.rules
        )

    @cached_property
    def trusted(self) -> DataFrame:
        """Tracks with position spikes filtered out."""
        return tracks.trusted_positions(self.tracks)

    @cached_property
    def conflicts(self) -> DataFrame:
        """Vessel-days on which multiple vessels shared an MMSI."""
        return tracks.identity_conflicts(self.tracks, self.rules)

    @cached_property
    def port_index(self) -> CircleIndex:
        """The spatial index of port circles used for port matching."""
        return visits.index_ports(self.ports)

    @cached_property
    def port_positions(self) -> DataFrame:
        """Trusted pings inside a port, with one row per ping and matching port."""
        return visits.match_ports(self.trusted, self.port_index)

    def port_positions_on(self, day: date) -> DataFrame:
        """Return :attr:`port_positions` for a single day.

        For other days, only vessel type votes and neighbouring pings are retained.
        """
        pings = cleaning.deduplicate_pings(
            self.candidates, self.timeline, _BASE_COLUMNS
        )
        day_pings = materialize(tracks.day_with_neighbours(pings, day), "day-pings")
        speeds = tracks.implied_speeds(day_pings, self.timeline).filter("side = 0")
        trusted = tracks.trusted_positions(
            tracks.flag_position_spikes(speeds, self.rules)
        )
        types = vessels.vessel_types(day_pings, votes="ping_count")
        in_scope = tracks.in_scope_positions(trusted, types, self.timeline, self.rules)
        return visits.match_ports(in_scope, self.port_index)

    @cached_property
    def visits(self) -> DataFrame:
        """All port visits, with their quality flags."""
        return visits.port_visits(
            self.port_positions, self.bounds, self.conflicts, self.timeline, self.rules
        )

    @cached_property
    def call_facts(self) -> DataFrame:
        """The port call fact table as published. ``carry`` must include the profile columns."""
        return calls.build_port_calls(self.visits, self.vessels, self.ports, self.rules)

    @cached_property
    def calls(self) -> DataFrame:
        """Port calls without vessel and port attributes. Materialized."""
        return materialize(calls.build_base_calls(self.visits, self.rules), "calls")

    @cached_property
    def legs(self) -> DataFrame:
        """Voyage legs linking each call to the same vessel's next call."""
        return voyages.link_calls(self.calls)


class StoredModel(TrafficModel):
    """A traffic model backed by stored warehouse tables, which avoids rereading raw reports.

    Args:
        store: The warehouse's table store.
        rules: The thresholds for anything derived from the stored tables.
        mmsi: An optional MMSI to filter by.
    """

    def __init__(
        self, store: TableStore, rules: Rules = DEFAULT_RULES, mmsi: int | None = None
    ) -> None:
        self.ports = store.read("ports", schemas.PORTS)
        self.rules = rules
        self._store = store
        self._mmsi = mmsi

    @cached_property
    def timeline(self) -> Timeline:
        return Timeline.measure(self.pings)

    @cached_property
    def pings(self) -> DataFrame:
        """Cleaned pings for all vessels, without implied speeds."""
        return self._table("clean_positions")

    @cached_property
    def vessels(self) -> DataFrame:
        return self._table("vessel_profiles")

    @cached_property
    def tracks(self) -> DataFrame:
        """Pings for in-scope vessels, with implied speeds and the spike flag."""
        return self._table("flag_position_spikes")

    @cached_property
    def conflicts(self) -> DataFrame:
        return self._table("identity_conflicts")

    @cached_property
    def port_positions(self) -> DataFrame:
        return self._table("port_positions")

    def port_positions_on(self, day: date) -> DataFrame:
        return self._table("port_positions", day)

    @cached_property
    def visits(self) -> DataFrame:
        return self._table("port_visits")

    @cached_property
    def call_facts(self) -> DataFrame:
        return self._table("port_call_facts")

    def _table(self, name: str, day: date | None = None) -> DataFrame:
        if not self._store.has(name):
            raise FileNotFoundError(f"{name} has not been built in {self._store.root}")
        return filter_by_mmsi(self._store.read(name, day=day), self._mmsi)
