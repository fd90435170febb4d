"""Streaming vessel views: cleaned positions, a vessel register, and MMSI conflict alerts."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from moorline import schemas
from moorline.functions.scalars import exprs
from moorline.functions.times import day_of
from moorline.operators.timeline import Timeline
from moorline.operators.tracks import conflict_alerts, implied_speeds
from moorline.operators.vessels import (
    PROFILE_COLUMNS,
    MODE_COLUMNS,
    most_frequent_attributes,
)
from moorline.sources.files import HadoopPath
from moorline.sources.tables import DayTable, empty_table, overwrite_partitions
from moorline.streaming.views import DailyView, PingView, StatefulView


class PositionStream(DailyView):
    """Maintains the cleaned pings. A late report replaces a stored ping if it wins deduplication."""

    schema = schemas.POSITIONS
    ping_columns = tuple(schema.names)

    @cached_property
    def late_reports(self) -> DayTable:
        """Raw reports that exceeded the allowed lateness, partitioned by ``file_date``."""
        return DayTable(
            self.spark, f"{self.root}/late_reports", schemas.REPORTS, "file_date"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.late_reports.add_batch(batch_df.filter(self.too_late), batch_id)
        super().absorb(batch_df, batch_id)

    def derive(self, pings: DataFrame) -> DataFrame:
        return pings.selectExpr("*", f"{day_of('observed_at')} AS day")


class TrackView(StatefulView):
    """A view that compares consecutive pings, keeping each vessel's latest ping as state."""

    memory_schema = schemas.build_schema(
        mmsi=LongType, observed_at=TimestampNTZType, lat=DoubleType, lon=DoubleType
    )
    ping_columns = tuple(memory_schema.names)

    def remember(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline, first_open: date
    ) -> DataFrame:
        latest_exprs = (
            f"max_by({name}, observed_at) AS {name}" for name in self.ping_columns[1:]
        )
        return state.unionByName(pings).groupBy("mmsi").agg(*exprs(*latest_exprs))


class ConflictStream(TrackView):
    """Emits one alert per MMSI and day with repeated impossible position jumps."""

    schema = schemas.build_schema(
        mmsi=LongType,
        conflict_date=DateType,
        impossible_jumps=LongType,
        alert_at=TimestampNTZType,
        max_knots=DoubleType,
    )

    def derive(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline
    ) -> DataFrame:
        speeds = implied_speeds(state.unionByName(pings), timeline)
        return conflict_alerts(speeds, timeline, self.rules).selectExpr(
            "*", "conflict_date AS day"
        )


class RegisterStream(StatefulView):
    """Maintains one row per vessel, with its most frequent attributes and last known position.

    The state shares the register's schema and holds running aggregates, with one row for each
    combination of attributes that a vessel has reported.
    """

    schema = memory_schema = schemas.build_schema(
        mmsi=LongType,
        vessel_type_code=IntegerType,
        vessel_name=StringType,
        imo=StringType,
        length_m=DoubleType,
        ping_count=LongType,
        first_seen_at=TimestampNTZType,
        last_seen_at=TimestampNTZType,
        lat=DoubleType,
        lon=DoubleType,
        sog_knots=DoubleType,
    )
    ping_columns = (*PingView.ping_columns, *PROFILE_COLUMNS)

    # A vessel always hashes to the same shard, so overwriting shard partitions acts as an upsert.
    _SHARDS = 4
    _SIGHTINGS = (
        "min(first_seen_at) AS first_seen_at",
        "max(last_seen_at) AS last_seen_at",
        *(
            f"max_by({name}, last_seen_at) AS {name}"
            for name in ("lat", "lon", "sog_knots")
        ),
    )

    def result(self) -> DataFrame:
        if not HadoopPath(self.spark, self.table.path).exists():
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema).parquet(self.table.path).drop("shard")
        )

    def derive(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline
    ) -> DataFrame:
        attribute_counts = self._tally(pings, state)
        sightings = attribute_counts.groupBy("mmsi").agg(*exprs(*self._SIGHTINGS))
        return most_frequent_attributes(attribute_counts).join(sightings, "mmsi")

    def remember(
        self, pings: DataFrame, state: DataFrame, timeline: Timeline, first_open: date
    ) -> DataFrame:
        return self._tally(pings, state)

    def publish(self, df: DataFrame, open_days: list[date], first_open: date) -> None:
        sharded_df = df.selectExpr("*", f"pmod(hash(mmsi), {self._SHARDS}) AS shard")
        overwrite_partitions(sharded_df, self.table.path, "shard")

    def _tally(self, pings: DataFrame, state: DataFrame) -> DataFrame:
        updates = pings.selectExpr(
            "* EXCEPT (observed_at)",
            "1L AS ping_count",
            "observed_at AS first_seen_at",
            "observed_at AS last_seen_at",
        )
        agg_exprs = (
            "max(length_m) AS length_m",
            "sum(ping_count) AS ping_count",
            *self._SIGHTINGS,
        )
        return (
            state.unionByName(updates)
            .groupBy("mmsi", *MODE_COLUMNS)
            .agg(*exprs(*agg_exprs))
        )
