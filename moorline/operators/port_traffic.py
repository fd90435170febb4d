"""Port statistics: dwell times, traffic volumes and occupancy."""

from pyspark.sql import DataFrame

from moorline.functions.ais import is_at_rest
from moorline.functions.scalars import exprs
from moorline.functions.times import (
    DAY,
    HOUR,
    day_of,
    epoch_micros,
    micros_to_hours,
    period_number,
    period_start,
)
from moorline.operators.quantiles import exact_quantiles
from moorline.rules import DEFAULT_RULES, Rules

# 2**14 registers take at most 16 kB and give a standard error of 0.8%.
_SKETCH_BITS = 14


def port_dwell_stats(calls: DataFrame) -> DataFrame:
    """Summarize dwell times of complete calls by port and vessel group, plus an ``all`` rollup."""
    group_cols = ["port_code", "vessel_group"]
    complete_calls = calls.filter("is_complete").selectExpr(
        "* EXCEPT (vessel_group)",
        "explode(array(coalesce(vessel_group, 'other'), 'all')) AS vessel_group",
    )
    totals = complete_calls.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS call_count",
            "count(DISTINCT mmsi) AS vessel_count",
            "avg(time_in_port_hours) AS mean_hours",
            "try_divide(sum(at_rest_hours), sum(time_in_port_hours)) AS rest_share",
        )
    )
    durations = complete_calls.selectExpr(
        *group_cols,
        "stack(2, true, time_in_port_hours, false, approach_minutes) AS (is_stay, duration)",
    )
    quantiles = (
        exact_quantiles(
            durations, [*group_cols, "is_stay"], "duration", {"p50": 0.5, "p90": 0.9}
        )
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "max(p50) FILTER (WHERE is_stay) AS median_hours",
                "max(p90) FILTER (WHERE is_stay) AS p90_hours",
                "max(p50) FILTER (WHERE NOT is_stay) AS median_approach_minutes",
            )
        )
    )
    return totals.join(quantiles, group_cols).selectExpr(
        "* EXCEPT (rest_share)", "rest_share"
    )


def daily_port_traffic(calls: DataFrame) -> DataFrame:
    """Compute daily arrivals, departures, vessel-hours and rolling 7-day arrivals per port."""
    daily_totals = (
        _split_into_periods(calls, DAY)
        .selectExpr("*", f"{day_of(period_start('period', DAY))} AS traffic_date")
        .groupBy("port_code", "traffic_date")
        .agg(
            *exprs(
                f"count_if({day_of('entered_at')} = traffic_date) AS arrivals",
                f"count_if({day_of('exited_at')} = traffic_date) AS departures",
                "count(DISTINCT mmsi) AS vessels_present",
                f"sum({micros_to_hours('part_end - part_start')}) AS vessel_hours",
            )
        )
    )
    return daily_totals.selectExpr(
        "*",
        f"sum(arrivals) OVER ({_trailing_week_window('traffic_date')}) AS arrivals_7d",
    )


def hourly_port_occupancy(calls: DataFrame) -> DataFrame:
    """Compute the number of calls and their peak and mean concurrency per port and hour.

    Calls are split at hour boundaries, so each hour has its own arrival and departure events and
    its own running count. This avoids a window partition over a busy port's entire history.
    """
    events = (
        _split_into_periods(calls, HOUR)
        .filter("part_start < part_end")
        .selectExpr(
            "port_code",
            "period",
            "stack(2, part_start, 1, part_end - part_start, part_end, -1, 0L) "
            "AS (instant, step, stay)",
        )
        .groupBy("port_code", "period", "instant")
        .agg(
            *exprs(
                "sum(step) AS step",
                "count_if(step > 0) AS arrivals",
                "sum(stay) AS stay",
            )
        )
    )
    return (
        events.selectExpr(
            "*",
            "sum(step) OVER (PARTITION BY port_code, period ORDER BY instant) AS present",
        )
        .groupBy("port_code", "period")
        .agg(
            *exprs(
                f"{period_start('period', HOUR)} AS hour_start",
                "sum(arrivals) AS calls_present",
                "max(present) AS peak_calls",
                f"{micros_to_hours('sum(stay)')} AS mean_calls",
            )
        )
        .drop("period")
    )


def hourly_port_counts(
    port_pings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count pings, distinct vessels and vessels at rest per port and hour."""
    hour_expr = (
        f"{period_start(period_number('observed_at', HOUR), HOUR)} AS hour_start"
    )
    return (
        port_pings.groupBy(*exprs("port_code", hour_expr, "mmsi"))
        .agg(*exprs("count(*) AS pings", f"bool_or({is_at_rest(rules)}) AS rested"))
        .groupBy("port_code", "hour_start")
        .agg(
            *exprs(
                "sum(pings) AS ping_count",
                "count(*) AS vessel_count",
                "count_if(rested) AS resting_vessels",
            )
        )
    )


def daily_vessel_sketches(port_pings: DataFrame) -> DataFrame:
    """Count pings and build a HyperLogLog ``sketch`` of vessels per port and day."""
    return port_pings.groupBy(
        *exprs("port_code", f"{day_of('observed_at')} AS activity_date")
    ).agg(
        *exprs(
            "count(*) AS ping_count", f"hll_sketch_agg(mmsi, {_SKETCH_BITS}) AS sketch"
        )
    )


def estimate_distinct_vessels(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct vessels from the daily sketches."""

    def estimate_over(window: str) -> str:
        return f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window}))"

    return sketches.selectExpr(
        "* EXCEPT (sketch)",
        "hll_sketch_estimate(sketch) AS vessels_day",
        f"{estimate_over(_trailing_week_window('activity_date'))} AS vessels_7d",
        f"{estimate_over('PARTITION BY port_code ORDER BY unix_date(activity_date)')} AS vessels_to_date",
    )


def _split_into_periods(calls: DataFrame, period_micros: int) -> DataFrame:
    """Explode calls into one row per overlapping ``period``, with clipped bounds in microseconds."""
    first_period = period_number("entered_at", period_micros)
    last_period = period_number("exited_at", period_micros)
    return calls.selectExpr(
        "*", f"explode(sequence({first_period}, {last_period})) AS period"
    ).selectExpr(
        "*",
        f"greatest({epoch_micros('entered_at')}, period * {period_micros}L) AS part_start",
        f"least({epoch_micros('exited_at')}, (period + 1) * {period_micros}L) AS part_end",
    )


def _trailing_week_window(date_col: str) -> str:
    return f"PARTITION BY port_code ORDER BY unix_date({date_col}) RANGE 6 PRECEDING"
