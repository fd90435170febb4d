"""Incrementally maintained views over cleaned pings that handle late and conflicting reports.

A watermark is not suitable here. One report timestamped after its file date would advance it and
drop on-time rows, and a late report may have to *replace* a ping. Lateness is therefore evaluated
per row, against the row's own file date. On-time reports are appended to a journal partitioned by
event date, and each micro-batch recomputes the few days that can still change. The cost of a batch
doesn't grow with the history.
"""

from abc import abstractmethod
from collections.abc import Collection
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, StructType

from moorline import schemas
from moorline.functions.times import day_of
from moorline.operators.cleaning import clean_positions
from moorline.operators.timeline import Timeline
from moorline.sources.scratch import materialize
from moorline.sources.tables import DayTable
from moorline.streaming.jobs import UpsertJob

_REPORT_DAY = f"coalesce({day_of('base_date_time')}, file_date)"


class PingView(UpsertJob):
    """A materialized view with the given ``schema``, built from on-time pings' ``ping_columns``."""

    schema: StructType
    ping_columns: tuple[str, ...] = ("mmsi", "observed_at", "lat", "lon", "sog_knots")

    @property
    def too_late(self) -> str:
        """SQL predicate matching raw reports that exceed the allowed lateness."""
        return f"date_diff(file_date, {_REPORT_DAY}) > {self.rules.max_days_late}"

    @cached_property
    def journal(self) -> DayTable:
        """Append-only table of all on-time reports, partitioned by event date."""
        return self._day_table("journal", schemas.REPORTS)

    @cached_property
    def table(self) -> DayTable:
        """The output table, partitioned by the last ``day`` whose pings affect each row."""
        return self._day_table("table", self.schema)

    def result(self) -> DataFrame:
        return self.table.read().drop("day")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = batch_df.filter(f"NOT {self.too_late}").selectExpr(
            "*", f"{_REPORT_DAY} AS day"
        )
        self._update(self.journal.add_batch(on_time_df, batch_id), batch_id)

    @abstractmethod
    def _update(self, days: list[date], batch_id: int) -> None:
        """Recompute the output that depends on ``days``, the dates that received new reports."""

    def _pings(
        self, days: Collection[date], *extra_cols: str
    ) -> tuple[DataFrame, Timeline]:
        df = self.journal.read(days)
        timeline = Timeline.measure(df, "base_date_time")
        return (
            clean_positions(
                df, timeline, self.rules, [*self.ping_columns, *extra_cols]
            ),
            timeline,
        )

    def _day_table(self, name: str, schema: StructType) -> DayTable:
        table_schema = schemas.build_schema(schema, day=DateType)
        return DayTable(self.spark, f"{self.root}/{name}", table_schema, "day")


class DailyView(PingView):
    """A stateless view in which each day's rows depend only on that day's pings."""

    @abstractmethod
    def derive(self, pings: DataFrame) -> DataFrame:
        """Compute output rows, with a ``day`` column, from all pings of the affected days."""

    def _update(self, days: list[date], batch_id: int) -> None:
        pings, _ = self._pings(days)
        self.table.replace_days(self.derive(pings), days)


class StatefulView(PingView):
    """A view that also needs state from earlier days, such as each vessel's last position.

    A day is *finalized* once incoming file dates are past its allowed lateness, and *open* until
    then. Finalized days are aggregated into a small state table with schema ``memory_schema``,
    stored in the partition of the first open day. Batches alternate between two state directories,
    so a retried batch finds its input state intact. If an old file still adds reports to a
    finalized day, the state is rebuilt from the journal.
    """

    memory_schema: StructType

    @abstractmethod
    def derive(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline
    ) -> DataFrame:
        """Compute the open days' rows with a ``day`` column. Rows for finalized days are ignored."""

    @abstractmethod
    def remember(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline, first_open: date
    ) -> DataFrame:
        """Return the state updated with ``pings`` from the newly finalized days."""

    def publish(self, df: DataFrame, open_days: list[date], first_open: date) -> None:
        """Overwrite the output partitions that can still change."""
        self.table.replace_days(df, open_days)

    def _update(self, days: list[date], batch_id: int) -> None:
        prev_state_table, next_state_table = (
            self._day_table(f"memory/{version % 2}", self.memory_schema)
            for version in (batch_id - 1, batch_id)
        )
        valid_days = [
            day for day in prev_state_table.days() if day <= min(days, default=date.max)
        ]
        first_open = max(valid_days, default=date.min)
        state = prev_state_table.read(valid_days).drop("day")

        open_days = [day for day in self.journal.days() if day >= first_open]
        pings, timeline = self._pings(open_days, "source_date")
        materialized_df = materialize(pings, "open-pings")
        pings = materialized_df.drop("source_date")
        self.publish(self.derive(pings, state, timeline), open_days, first_open)

        # Keep the latest ping's day open, so the open days always include the maximum event time.
        max_dates = materialized_df.selectExpr(
            f"max({day_of('observed_at')})", "max(source_date)"
        )
        max_event_date, max_file_date = max_dates.first()
        if max_event_date:
            lateness_cutoff = max_file_date - timedelta(days=self.rules.max_days_late)
            first_open = max(first_open, min(lateness_cutoff, max_event_date))
        finalized_pings = pings.filter(f"{day_of('observed_at')} < DATE '{first_open}'")
        next_state = self.remember(finalized_pings, state, timeline, first_open)
        next_state_table.replace_all(
            next_state.selectExpr("*", f"DATE '{first_open}' AS day")
        )
