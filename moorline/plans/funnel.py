"""Reconcile row counts between each daily file and the tables built from it."""

from functools import reduce

from pyspark.sql import DataFrame

from moorline.functions.scalars import exprs
from moorline.operators.boxes import PortAreas, filter_near_ports
from moorline.operators.calls import join_pings_to_calls
from moorline.plans.model import TrafficModel
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize


def report_funnel(
    reports: DataFrame, ports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each file's reports remaining at each pipeline stage, from source to port call."""
    landed = materialize(
        filter_near_ports(reports, PortAreas.around(ports, rules)), "landed"
    )
    model = TrafficModel(landed, ports, rules, carry=["source_date"])
    call_pings = join_pings_to_calls(model.calls, model.port_positions, model.timeline)
    ping_keys = ["mmsi", "observed_at", "source_date"]
    stages = {
        "source_rows": reports.selectExpr("file_date AS source_date"),
        "landed_rows": landed.selectExpr("file_date AS source_date"),
        "valid_rows": model.candidates,
        "clean_pings": model.pings,
        "in_scope_pings": model.tracks,
        "trusted_pings": model.trusted,
        "in_port_pings": model.port_positions.selectExpr(*ping_keys).distinct(),
        "in_call_pings": call_pings.selectExpr(*ping_keys).distinct(),
    }
    stage_dfs = (
        df.selectExpr("source_date AS file_date", f"{stage} AS stage")
        for stage, df in enumerate(stages.values())
    )
    count_exprs = (
        f"count_if(stage = {stage}) AS {name}" for stage, name in enumerate(stages)
    )
    return (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("file_date")
        .agg(*exprs(*count_exprs))
    )
