"""The warehouse: landed reports, the port list and seven derived tables under one root directory."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from moorline import schemas
from moorline.operators import calls, tracks
from moorline.operators.boxes import PortAreas
from moorline.plans.checks import (
    RESULTS_TABLE,
    VIOLATIONS_TABLE,
    CheckReport,
    logged_failure,
    run_checks,
)
from moorline.plans.dictionary import DICTIONARY_TABLE, describe_tables
from moorline.plans.landing import land_date_range, land_day, landed_table
from moorline.plans.model import StoredModel, TrafficModel
from moorline.plans.refresh import CallTable
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.archive import LANDED_REPORTS, filter_by_mmsi
from moorline.sources.feed import DailyFeed, date_range
from moorline.sources.files import MarkerFile
from moorline.sources.ports import read_ports
from moorline.sources.scratch import scratch_scope
from moorline.sources.tables import DayTable, TableStore

DERIVED_TABLES = (
    "clean_positions",
    "vessel_profiles",
    "flag_position_spikes",
    "identity_conflicts",
    "port_positions",
    "port_visits",
    "port_call_facts",
)

TRACK_COLUMNS = (*schemas.POSITIONS.names, *tracks.SPEED_COLUMNS, "is_position_spike")
PORT_POSITION_COLUMNS = (
    *TRACK_COLUMNS,
    "vessel_type",
    "port_code",
    "distance_to_port_km",
)

# Maximum number of days for which each task may write one file per day.
_DAYS_PER_TASK = 31


def build_tables(
    reports: DataFrame,
    ports: DataFrame,
    store: TableStore,
    rules: Rules = DEFAULT_RULES,
    long_history: bool = False,
) -> dict[str, DataFrame]:
    """Fully rebuild the seven derived tables. A table whose write fails keeps its existing rows.

    Full ping rows are shuffled and sorted once for both cleaning and implied speeds. All tables
    derive from that result, so they are written concurrently. Ping-level tables are partitioned by
    day.

    A task that holds entire tracks writes one file per day. With ``long_history``, the same shuffle
    assigns each task only a few days to limit the file count. The output rows are the same.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return store.write(
            name, df, "observed_at" if "observed_at" in df.columns else None
        )

    with scratch_scope(store.spark), ThreadPoolExecutor(len(DERIVED_TABLES)) as pool:
        model = TrafficModel(
            reports, ports, rules, schemas.POSITIONS.names, by_period=long_history
        )
        derived = {
            "port_visits": model.visits,
            "clean_positions": model.pings.selectExpr(*schemas.POSITIONS.names),
            "vessel_profiles": model.vessels,
            "flag_position_spikes": model.tracks.selectExpr(*TRACK_COLUMNS),
            "identity_conflicts": model.conflicts,
            "port_positions": model.port_positions.selectExpr(*PORT_POSITION_COLUMNS),
        }
        futures = {
            name: pool.submit(write_table, name, df) for name, df in derived.items()
        }
        facts = calls.build_port_calls(
            futures["port_visits"].result(), model.vessels, ports, rules
        )
        futures["port_call_facts"] = pool.submit(write_table, "port_call_facts", facts)
        return {name: futures[name].result() for name in DERIVED_TABLES}


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count and distinct vessel count for each table."""
    sizes = (
        table.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            "count(DISTINCT mmsi) AS vessel_count",
        )
        for name, table in tables.items()
    )
    return reduce(DataFrame.union, sizes)


@dataclass(frozen=True)
class Warehouse:
    """Manages all data under a root directory. Each step can be rerun and overwrites its output."""

    spark: SparkSession
    root: str
    rules: Rules = DEFAULT_RULES

    @property
    def store(self) -> TableStore:
        """The table store for the port list, derived tables and check results."""
        return TableStore(self.spark, self.root)

    @property
    def landed(self) -> DayTable:
        """The landed near-port reports, partitioned by day."""
        return landed_table(self.spark, f"{self.root}/{LANDED_REPORTS}")

    @property
    def live_calls_root(self) -> str:
        """The root directory of :meth:`live_calls`."""
        return f"{self.root}/live_calls"

    def live_calls(self) -> CallTable:
        """Return the call table that daily runs refresh incrementally between rebuilds."""
        return CallTable(self.live_calls_root, self.ports(), self.rules)

    def load_ports(self, csv_path: str) -> DataFrame:
        """Overwrite the stored port list from a CSV file. A malformed file leaves it unchanged."""
        return self.store.write("ports", read_ports(self.spark, csv_path))

    def ports(self) -> DataFrame:
        """Return the stored port list."""
        if not self.store.has("ports"):
            raise FileNotFoundError(f"no port list has been loaded into {self.root}")
        return self.store.read("ports", schemas.PORTS)

    def areas(self) -> PortAreas:
        """Return the areas around the stored ports used to filter reports during landing."""
        return PortAreas.around(self.ports(), self.rules)

    def land(
        self,
        source: DailyFeed | str,
        start: date,
        end: date | None = None,
        allow_missing: bool = False,
    ) -> None:
        """Land a date range from a feed, or the single day ``start`` from an explicit path.

        If any daily file is missing, nothing is landed, since the path template may be mistyped.
        With ``allow_missing``, missing days keep their existing data and the rest are landed.
        """
        days = date_range(start, end or start)
        if isinstance(source, DailyFeed):
            days = source.published(days) if allow_missing else source.require(days)
        elif end not in (None, start):
            raise ValueError(
                f"a range of days needs a path template with {{date}}: {source}"
            )
        self.live_calls().announce(days)
        if isinstance(source, DailyFeed):
            land_date_range(self.landed, source, self.areas(), start, end)
        else:
            land_day(self.landed, source, start, self.areas())
        self.note("days_landed").write_days(self.days_landed().union(days))

    def days_landed(self) -> set[date]:
        """Return the days whose file was landed, including those with no near-port reports."""
        return self.note("days_landed").read_days().union(self.landed.days())

    def note(self, name: str) -> MarkerFile:
        """Return the named marker file, used to persist state between runs."""
        return MarkerFile(self.spark, f"{self.root}/{name}")

    def build(self) -> dict[str, DataFrame]:
        """Rebuild the derived tables from all landed days."""
        ports = self.ports()
        long_history = len(self.landed.days()) > _DAYS_PER_TASK
        self.note("built_with").write("")
        tables = build_tables(
            self.landed.read(), ports, self.store, self.rules, long_history
        )
        self.note("built_with").write(repr(self.rules))
        return tables

    def model(self, *carry: str, mmsi: int | None = None) -> TrafficModel:
        """Return a traffic model over the stored tables, optionally filtered to one MMSI.

        The stored tables are valid only if the last build completed with the same rules. Otherwise
        they are recomputed from the landed reports, including the ping columns in ``carry``.
        """
        if self.note("built_with").read() == repr(self.rules):
            return StoredModel(self.store, self.rules, mmsi)
        return TrafficModel(
            filter_by_mmsi(self.landed.read(), mmsi), self.ports(), self.rules, carry
        )

    def tables(self, *extra_tables: str) -> dict[str, DataFrame]:
        """Return the port list, derived tables and ``extra_tables``, skipping unavailable ones."""
        tables = {}
        for name in filter(self.store.has, ("ports", *DERIVED_TABLES, *extra_tables)):
            with logged_failure(f"opening {name}"):
                tables[name] = self.store.read(name)
        return tables

    def describe(self) -> DataFrame:
        """Write and return the data dictionary for the derived tables."""
        tables = {name: self.store.read(name) for name in DERIVED_TABLES}
        return self.store.write(DICTIONARY_TABLE, describe_tables(tables))

    def register_views(self) -> None:
        """Register each stored table as a temporary view of the same name for ``spark.sql``."""
        day_tables = {
            LANDED_REPORTS: self.landed.read(),
            "live_calls": self.live_calls().read(),
        }
        store_tables = self.tables(RESULTS_TABLE, VIOLATIONS_TABLE, DICTIONARY_TABLE)
        for name, table in {**day_tables, **store_tables}.items():
            table.createOrReplaceTempView(name)

    def check(self) -> CheckReport:
        """Run all data quality checks on the stored tables."""
        return run_checks(self.tables(), self.store)

    def run(
        self,
        source: DailyFeed | str,
        ports_csv: str,
        start: date,
        end: date | None = None,
        allow_missing: bool = False,
    ) -> CheckReport:
        """Run the full pipeline: load the ports, land the days, rebuild the tables and check them.

        Failed checks are reported but do not filter out any rows.
        """
        ports = self.load_ports(ports_csv)
        self.land(source, start, end, allow_missing)
        return run_checks({"ports": ports, **self.build()}, self.store)

    def update(
        self,
        source: DailyFeed | str,
        start: date,
        end: date | None = None,
        allow_missing: bool = False,
    ) -> DataFrame:
        """Run the daily job: land new or reissued days, refresh live calls and return the changes."""
        self.land(source, start, end, allow_missing)
        return self.live_calls().refresh(self.landed)
