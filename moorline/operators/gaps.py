"""Statistics on vessel reporting intervals, used to choose the gap threshold that splits visits."""

from pyspark.sql import DataFrame

from moorline.functions.ais import vessel_group
from moorline.functions.scalars import exprs
from moorline.functions.times import micros_to_seconds, micros_between
from moorline.operators.profiling import filter_identified_reports
from moorline.operators.quantiles import exact_quantiles, small_group_quantiles
from moorline.operators.timeline import Timeline
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize

_QUANTILES = {"median_gap": 0.5, "p95_gap": 0.95, "p99_gap": 0.99}


def with_gaps(df: DataFrame, timeline: Timeline, *within: str) -> DataFrame:
    """Add ``gap``, the seconds since the vessel's previous row, or null for its first row."""
    seconds = micros_to_seconds(micros_between("prev.observed_at", "observed_at"))
    with_previous = timeline.with_neighbours(
        df, previous=["observed_at"], within=within
    )
    return with_previous.selectExpr("* EXCEPT (prev)", f"{seconds} AS gap")


def ping_gap_stats(reports: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute each vessel's median, 95th percentile and maximum gap between raw reports.

    Duplicate timestamps count as zero gaps. Both quantiles are rounded half up to whole seconds,
    with a one-microsecond tolerance so that interpolation error can't change the result.
    """
    skewed, regular = timeline.split_off_heavy(
        filter_identified_reports(reports).selectExpr("mmsi", "observed_at")
    )
    skewed_gaps = with_gaps(timeline.fold_copies(skewed), timeline).selectExpr(
        "mmsi", "stack(2, gap, 1L, 0D, copies - 1) AS (gap, occurrences)"
    )
    quantiles = {"median_gap": 0.5, "p95_gap": 0.95, "max_gap": 1.0}
    regular_stats = small_group_quantiles(
        with_gaps(regular, Timeline()), ["mmsi"], "gap", quantiles
    )
    skewed_stats = exact_quantiles(
        skewed_gaps, ["mmsi"], "gap", quantiles, "occurrences"
    )
    return regular_stats.unionByName(skewed_stats).selectExpr(
        "mmsi",
        "value_count AS gap_count",
        *(
            f"double(floor({name} + 0.500001D)) AS {name}"
            for name in ("median_gap", "p95_gap")
        ),
        "max_gap",
    )


def fleet_gap_stats(
    positions: DataFrame,
    vessels: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the exact distribution of gaps between pings, per vessel group and for ``all``."""
    gaps = with_gaps(positions.selectExpr("mmsi", "observed_at"), timeline).filter(
        "gap IS NOT NULL"
    )
    group_expr = f"coalesce({vessel_group('vessel_type_code')}, 'other') AS own_group"
    histogram = materialize(
        timeline.join(gaps, vessels, how="left")
        .groupBy(*exprs(group_expr, "gap"))
        .count(),
        "gaps",
    ).selectExpr("explode(array(own_group, 'all')) AS vessel_group", "gap", "count")
    stats = exact_quantiles(histogram, ["vessel_group"], "gap", _QUANTILES, "count")
    tail_stats = histogram.groupBy("vessel_group").agg(
        *exprs(
            "max(gap) AS max_gap",
            f"sum(IF(gap > {rules.visit_gap.total_seconds()}, count, 0)) AS gaps_over_limit",
        )
    )
    return stats.withColumnRenamed("value_count", "gap_count").join(
        tail_stats, "vessel_group"
    )


def estimate_port_gaps(
    port_positions: DataFrame, timeline: Timeline, rank_error: float = 0.001
) -> DataFrame:
    """Estimate per-port quantiles of gaps between a vessel's pings, using a mergeable sketch."""
    pings = port_positions.selectExpr("mmsi", "port_code", "observed_at")
    probabilities = ", ".join(f"{q}D" for q in _QUANTILES.values())
    percentiles = (
        f"percentile_approx(gap, array({probabilities}), {round(1 / rank_error)})"
    )
    return (
        with_gaps(pings, timeline, "port_code")
        .filter("gap IS NOT NULL")
        .groupBy("port_code")
        .agg(
            *exprs(
                "count(*) AS gap_count",
                *(
                    f"{percentiles}[{index}] AS {name}"
                    for index, name in enumerate(_QUANTILES)
                ),
                "max(gap) AS max_gap",
            )
        )
    )
