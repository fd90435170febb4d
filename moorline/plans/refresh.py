"""Incrementally refresh the published call table so that it matches a full rebuild.

When days are landed or replaced, digests are recomputed only for the vessel-days in those files.
All days before a cutoff date, the *horizon*, are also compacted into a summary of a few rows per
vessel. A changed vessel's calls are rebuilt from that summary and the later digests, then diffed
against the calls that were still open. A refresh therefore normally reads no historical reports,
digests or calls, regardless of how long the history is.

A vessel's older digests and calls are read only if it has a change before the horizon or its
profile has changed. They are read for all vessels if the start timestamp of the data has changed.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, LongType

from moorline import schemas
from moorline.functions.times import day_of, is_in_days
from moorline.operators import digests
from moorline.operators.calls import IS_COMPLETE, apply_call_changes, call_changes
from moorline.operators.cleaning import valid_reports
from moorline.operators.spatial import CircleIndex
from moorline.operators.timeline import Timeline
from moorline.operators.visits import flag_window_edges, index_ports
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.files import MarkerFile
from moorline.sources.scratch import ScratchTable, materialize, scratch_scope
from moorline.sources.tables import DayTable, TableStore, distinct_days

_STORED_CALLS_SCHEMA = schemas.build_schema(schemas.PORT_CALLS, entry_date=DateType)
_LEDGER_SCHEMA = schemas.build_schema(mmsi=LongType, day=DateType, source_date=DateType)
_VESSEL_DAY = ["mmsi", "day"]


@dataclass(frozen=True)
class _RefreshScope:
    """The data that a refresh needs to process.

    Attributes:
        known: Digests and summary rows that together cover every vessel's history.
        old: The published calls that may change.
        affected: The vessels whose calls must be rebuilt, or ``None`` for all vessels.
        reads_history: Whether ``known`` includes digests from before the horizon.
    """

    known: DataFrame
    old: DataFrame
    affected: DataFrame | None = None
    reads_history: bool = True


class CallTable:
    """Port calls under ``root``, partitioned by entry date, and their incremental refresh state.

    The state consists of the digests, their summary up to ``open_days`` before the latest file, the
    open calls, and a ledger that records which vessel-days a file contained before it was replaced.

    A refresh records the days it is about to reprocess and backs up the calls it is about to
    overwrite. If it is interrupted, the next refresh restores the backup, recomputes the digests
    for those days and rebuilds all calls. The retry returns the same changes, and no data is lost
    even if the failure occurs between deleting an old partition and moving the new one into place.
    """

    def __init__(
        self,
        root: str,
        ports: DataFrame,
        rules: Rules = DEFAULT_RULES,
        open_days: int = 7,
    ) -> None:
        spark = ports.sparkSession
        self._spark = spark
        self._ports = ports
        self._rules = rules
        self._open_span = timedelta(days=open_days)
        self._store = TableStore(spark, root)
        self._calls = DayTable(
            spark, f"{root}/calls", _STORED_CALLS_SCHEMA, "entry_date"
        )
        self._digests = DayTable(spark, f"{root}/digests", digests.DIGEST_SCHEMA, "day")
        self._ledger = DayTable(spark, f"{root}/ledger", _LEDGER_SCHEMA, "source_date")
        self._announced = MarkerFile(spark, f"{root}/announced_files")
        self._in_work = MarkerFile(spark, f"{root}/days_in_work")
        self._to_undo = MarkerFile(spark, f"{root}/days_to_undo")
        self._horizon = MarkerFile(spark, f"{root}/horizon")
        self._built_with = MarkerFile(spark, f"{root}/built_with")

    def read(self) -> DataFrame:
        """Return the published calls."""
        return self._calls.read().drop("entry_date")

    def last_changes(self) -> DataFrame:
        """Return the changes from the latest refresh, so that a failed consumer can replay them."""
        return self._store.read("last_changes")

    def announce(self, days: Collection[date]) -> None:
        """Mark days as pending before they are landed, so that the next refresh processes them."""
        self._announced.write_days(self._announced.read_days().union(days))

    def refresh(self, landed: DayTable, days: Collection[date] = ()) -> DataFrame:
        """Sync the calls with the landed table and return the inserts, updates and deletes.

        ``days`` lists the partitions that were overwritten or appended to. Announced and new days
        are picked up automatically. If the ports or rules have changed, every day is reprocessed.
        """
        horizon = self._begin(landed, days)
        file_dates = self._announced.read_days()
        changes_table = ScratchTable(self._spark, "call-changes")
        with scratch_scope(self._spark):
            ledger_entries = (
                _dated_reports(landed.read(file_dates))
                .selectExpr(*_LEDGER_SCHEMA.names)
                .distinct()
            )
            ledger_entries = materialize(ledger_entries, "entries")
            stale_keys = self._stale_vessel_days(file_dates, ledger_entries)
            baseline = self._basics(horizon, stale_keys) if horizon else None
            self._digest_again(landed, file_dates, stale_keys)
            incremental_scope = (
                self._narrow(horizon, stale_keys, *baseline) if baseline else None
            )
            scope = incremental_scope or _RefreshScope(
                self._digests.read(), self.read()
            )

            new_calls = materialize(
                self._revise(scope.known, scope.old, scope.affected), "calls"
            )
            changes = changes_table.append(call_changes(scope.old, new_calls))
            self._store.write("last_changes", changes)
            self._merge(changes, undoable=True)
            self._ledger.replace_days(
                ledger_entries.hint("rebalance", "source_date"), file_dates
            )
            latest_day = max(landed.days(), default=None)
            horizon = (
                self._advance(horizon, latest_day, scope, new_calls)
                if latest_day
                else None
            )

        self._in_work.write_days([])
        self._announced.write_days([])
        self._horizon.write_days([horizon] if horizon else [])
        self._to_undo.write_days([])
        return changes

    def merge(self, changes: DataFrame) -> None:
        """Merge changes into the affected date partitions. This operation is idempotent."""
        self._merge(changes, undoable=False)

    @cached_property
    def _basis(self) -> str:
        """A fingerprint of the rules, ports and digest schema that the stored state depends on."""
        ports_hash = self._ports.selectExpr("bit_xor(xxhash64(*))").first()[0]
        return f"{self._rules}\nports: {ports_hash}\ndigests: {digests.DIGEST_SCHEMA.names}\n"

    @cached_property
    def _index(self) -> CircleIndex:
        return index_ports(self._ports)

    def _begin(self, landed: DayTable, days: Collection[date]) -> date | None:
        """Mark the files to process as pending and roll back any interrupted merge.

        Returns the horizon if the summary is valid, otherwise ``None``. The stored horizon is
        cleared, which invalidates the summary for later runs until this refresh completes.
        """
        horizon = min(self._horizon.read_days(), default=None)
        self._horizon.write_days([])
        fingerprint_matches = self._built_with.read() == self._basis
        processed_days = self._ledger.days() if fingerprint_matches else []
        self.announce(set(landed.days()).difference(processed_days).union(days))
        self._built_with.write(self._basis)
        if rollback_days := self._to_undo.read_days():
            self._calls.replace_days(
                self._store.read("replaced_calls", _STORED_CALLS_SCHEMA), rollback_days
            )
            self._to_undo.write_days([])
        return horizon if fingerprint_matches and not rollback_days else None

    def _stale_vessel_days(
        self, file_dates: set[date], ledger_entries: DataFrame
    ) -> DataFrame:
        """Return the vessel-days whose digests must be recomputed.

        These are the vessel-days in the previous or current version of the files, plus all those
        on days that an interrupted run was processing.
        """
        stale_keys = (
            self._ledger.read(file_dates)
            .unionByName(ledger_entries)
            .select(_VESSEL_DAY)
        )
        if unfinished_days := self._in_work.read_days():
            ledger_keys = (
                self._ledger.read()
                .filter(is_in_days("day", unfinished_days))
                .select(_VESSEL_DAY)
            )
            stale_keys = stale_keys.union(ledger_keys).union(
                self._digests.read(unfinished_days).select(_VESSEL_DAY)
            )
        return materialize(stale_keys, "stale")

    def _digest_again(
        self, landed: DayTable, file_dates: set[date], stale_keys: DataFrame
    ) -> None:
        """Recompute the digests of the stale vessel-days from all files that contain them."""
        unfinished_days = self._in_work.read_days()
        days = {*unfinished_days, *distinct_days(stale_keys, "day")}
        stored_digests = self._digests.read(days)
        sources = (
            self._ledger.read()
            if unfinished_days
            else digests.digest_sources(stored_digests)
        )
        source_dates = set(
            distinct_days(
                sources.join(stale_keys, _VESSEL_DAY, "left_semi"), "source_date"
            )
        )
        self._in_work.write_days(days)

        changed_reports = landed.read(file_dates)
        other_reports = landed.read(source_dates - file_dates)
        timeline = Timeline.measure(
            changed_reports.union(other_reports), "base_date_time"
        )
        matched_reports = timeline.join(
            _dated_reports(other_reports), stale_keys, "day", how="left_semi"
        )
        candidates = _dated_reports(changed_reports).unionByName(matched_reports)
        new_digests = digests.digest_vessel_days(
            candidates, self._index, timeline, self._rules
        )
        unchanged_digests = stored_digests.join(stale_keys, _VESSEL_DAY, "left_anti")
        self._digests.replace_days(
            unchanged_digests.unionByName(new_digests).hint("rebalance", "day"), days
        )

    def _recent(self, horizon: date) -> DataFrame:
        """Return the union of the summary and the digests on or after the horizon."""
        recent_digests = self._digests.read(
            [day for day in self._digests.days() if day >= horizon]
        )
        return self._store.read("summary", digests.DIGEST_SCHEMA).unionByName(
            recent_digests
        )

    def _basics(
        self, horizon: date, stale_keys: DataFrame
    ) -> tuple[DataFrame, datetime | None]:
        """Snapshot the changed vessels' profiles and data start time, which closed calls rely on."""
        recent_digests = self._recent(horizon)
        return materialize(
            _profiles(recent_digests, stale_keys), "profiles"
        ), _data_start(recent_digests)

    def _narrow(
        self,
        horizon: date,
        stale_keys: DataFrame,
        old_profiles: DataFrame,
        old_start: datetime | None,
    ) -> _RefreshScope | None:
        """Return the digests and existing calls needed for this change, or ``None`` if all are."""
        digests_df, old_calls = self._recent(horizon), self._store.read(
            "open_calls", schemas.PORT_CALLS
        )
        before_horizon = f"day < DATE '{horizon}'"
        profile_changes = old_profiles.subtract(
            _profiles(digests_df, stale_keys)
        ).select("mmsi")
        profile_changes = profile_changes.join(
            digests_df.filter(before_horizon), "mmsi", "left_semi"
        )
        backfill_vessels = materialize(
            stale_keys.filter(before_horizon).select("mmsi").union(profile_changes),
            "reopened",
        )
        if reads_history := not backfill_vessels.isEmpty():
            digests_df, old_calls = (
                recent_df.join(backfill_vessels, "mmsi", "left_anti").unionByName(
                    full_df.join(backfill_vessels, "mmsi", "left_semi")
                )
                for recent_df, full_df in (
                    (digests_df, self._digests.read()),
                    (old_calls, self.read()),
                )
            )
        return (
            _RefreshScope(digests_df, old_calls, stale_keys, reads_history)
            if _data_start(digests_df) == old_start
            else None
        )

    def _revise(
        self,
        digests_df: DataFrame,
        old_calls: DataFrame,
        affected_vessels: DataFrame | None,
    ) -> DataFrame:
        """Return up-to-date calls, rebuilding those of ``affected_vessels``, or all if ``None``."""
        bounds = digests.digest_bounds(digests_df)
        if affected_vessels is None:
            return digests.assemble_calls(
                digests_df, bounds, self._ports, self._index, self._rules
            )
        affected_digests = digests_df.join(affected_vessels, "mmsi", "left_semi")
        rebuilt_calls = digests.assemble_calls(
            affected_digests, bounds, self._ports, self._index, self._rules
        )
        other_calls = flag_window_edges(
            old_calls.join(affected_vessels, "mmsi", "left_anti"), bounds, self._rules
        )
        reflagged_calls = other_calls.selectExpr(
            "* EXCEPT (is_complete)", f"{IS_COMPLETE} AS is_complete"
        )
        return rebuilt_calls.unionByName(
            reflagged_calls.selectExpr(*schemas.PORT_CALLS.names)
        )

    def _merge(self, changes: DataFrame, undoable: bool) -> None:
        entry_date = day_of("entered_at")
        days = distinct_days(changes, entry_date)
        existing_calls = self._calls.read(days)
        if undoable and days:
            self._store.write("replaced_calls", existing_calls)
            self._to_undo.write_days(days)
        merged = apply_call_changes(existing_calls.drop("entry_date"), changes)
        with_entry_date = merged.selectExpr("*", f"{entry_date} AS entry_date")
        self._calls.replace_days(with_entry_date.hint("rebalance", "entry_date"), days)

    def _advance(
        self,
        horizon: date | None,
        latest_day: date,
        scope: _RefreshScope,
        calls: DataFrame,
    ) -> date:
        """Advance the horizon, write its summary and open calls, and return the new horizon."""
        new_horizon = max(latest_day - self._open_span, horizon or date.min)
        if new_horizon != horizon or scope.reads_history:
            history = scope.known.filter(f"day < DATE '{new_horizon}'")
            self._store.write(
                "summary", digests.summarize_history(history, self._index, self._rules)
            )
        summary = self._store.read("summary", digests.DIGEST_SCHEMA)
        self._store.write("open_calls", digests.open_calls(calls, summary, self._rules))
        return new_horizon


def _dated_reports(reports: DataFrame) -> DataFrame:
    return valid_reports(reports).selectExpr("*", f"{day_of('observed_at')} AS day")


def _profiles(digests_df: DataFrame, vessels: DataFrame) -> DataFrame:
    return digests.digest_profiles(digests_df.join(vessels, "mmsi", "left_semi")).drop(
        "ping_count"
    )


def _data_start(digests_df: DataFrame) -> datetime | None:
    return digests.digest_bounds(digests_df).first().data_start
