"""Apply port list changes to an existing warehouse.

Landing keeps only reports near the listed ports, so a new port has no landed history. All landed
days are therefore reloaded from the source files, and the derived tables are rebuilt.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from moorline import schemas
from moorline.functions.scalars import exprs
from moorline.operators.boxes import PortAreas, count_reports_by_port
from moorline.operators.calls import call_changes
from moorline.plans.landing import land_days
from moorline.plans.warehouse import Warehouse
from moorline.sources.feed import DailyFeed
from moorline.sources.ports import read_ports

_PORTS_BEFORE = "ports_before_change"
_CALLS_BEFORE = "calls_before_change"


def change_ports(warehouse: Warehouse, feed: DailyFeed, ports_csv: str) -> DataFrame:
    """Apply an updated port list to a built warehouse and return a per-port change summary.

    ``feed`` must contain the current revision of every landed day. The previous state is
    snapshotted first, so rerunning after an interruption completes the change and returns the same
    summary. An unchanged port list leaves the landed and derived tables as they are.
    """
    store = warehouse.store
    in_progress_marker = warehouse.note("port_change")
    ports = read_ports(warehouse.spark, ports_csv)
    areas = PortAreas.around(ports, warehouse.rules)
    days = feed.require(sorted(warehouse.days_landed()))

    def read_calls() -> DataFrame:
        return store.read("port_call_facts", schemas.PORT_CALLS)

    if not in_progress_marker.read():
        existing_ports = warehouse.ports().selectExpr("port_code", "false AS is_new")
        report_counts = count_reports_by_port(warehouse.landed.read(), areas).toDF(
            "port_code", "reports_before"
        )
        store.write(
            _PORTS_BEFORE, existing_ports.join(report_counts, "port_code", "full")
        )
        store.write(_CALLS_BEFORE, read_calls())
    if in_progress_marker.read() or _rows_differ(ports, warehouse.ports()):
        in_progress_marker.write(ports_csv)
        warehouse.load_ports(ports_csv)
        warehouse.live_calls().announce(days)
        land_days(warehouse.landed, feed, areas, days)
        warehouse.build()

    old_calls = store.read(_CALLS_BEFORE, schemas.PORT_CALLS)
    new_calls = read_calls()
    count_columns = {
        "insert": "calls_inserted",
        "update": "calls_updated",
        "delete": "calls_deleted",
    }
    count_exprs = exprs(
        *(
            f"count_if(change_type = '{op}') AS {name}"
            for op, name in count_columns.items()
        )
    )
    summary = ports.select("port_code")
    for counts in (
        store.read(_PORTS_BEFORE),
        count_reports_by_port(warehouse.landed.read(), areas).toDF(
            "port_code", "reports_after"
        ),
        old_calls.groupBy("port_code").agg(count("*").alias("calls_before")),
        new_calls.groupBy("port_code").agg(count("*").alias("calls_after")),
        call_changes(old_calls, new_calls).groupBy("port_code").agg(*count_exprs),
    ):
        summary = summary.join(counts, "port_code", "left")
    summary = store.write("last_port_change", summary.fillna(True).fillna(0))
    in_progress_marker.write("")
    return summary


def _rows_differ(left: DataFrame, right: DataFrame) -> bool:
    return not left.subtract(right).union(right.subtract(left)).isEmpty()
