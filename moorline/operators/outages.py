"""Detect feed outages and distinguish them from vessels that left or stopped transmitting.

A port's pings are first aggregated into *spells*: the first and last ping in each fixed time bucket
no longer than the outage gap. No outage fits inside a spell, so the aggregation hides none, and
even the busiest port has only a few spells per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moorline.functions.geo import distance_from_km
from moorline.functions.scalars import exprs
from moorline.functions.times import (
    day_of,
    hours_between,
    micros_to_hours,
    interval,
    to_micros,
    micros_between,
    period_number,
)
from moorline.operators import visits
from moorline.operators.calls import IS_COMPLETE
from moorline.operators.spatial import CircleIndex
from moorline.operators.timeline import Timeline
from moorline.operators.tracks import FIX_COLUMNS
from moorline.rules import DEFAULT_RULES, Rules

_SPELL_WINDOW = "PARTITION BY port_code ORDER BY first_at"


def hourly_port_activity(
    port_positions: DataFrame, ports: DataFrame, day: date
) -> DataFrame:
    """Count pings per port and hour of ``day``, zero-filled, omitting hours with no pings at all."""
    counts = (
        port_positions.filter(f"{day_of('observed_at')} = DATE '{day}'")
        .groupBy(*exprs("hour(observed_at) AS hour_utc", "port_code"))
        .count()
    )
    return (
        ports.selectExpr("explode(sequence(0, 23)) AS hour_utc", "port_code")
        .join(counts, ["hour_utc", "port_code"], "left")
        .selectExpr(
            "*", "max(count) OVER (PARTITION BY hour_utc) > 0 AS any_port_heard"
        )
        .filter("any_port_heard")
        .selectExpr("hour_utc", "port_code", "coalesce(count, 0) AS pings")
    )


def pivot_ports(
    activity: DataFrame, port_codes: Sequence[str] | None = None
) -> DataFrame:
    """Pivot :func:`hourly_port_activity` to one row per hour, sorted, and one column per port."""
    by_port = activity.groupBy("hour_utc").pivot("port_code", port_codes)
    return by_port.sum("pings").orderBy("hour_utc")


def port_spells(port_pings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate port-matched pings into spells: the first and last ping time in each bucket."""
    return port_pings.groupBy(
        *exprs("port_code", f"{_spell_number('observed_at', rules)} AS spell")
    ).agg(*exprs("min(observed_at) AS first_at", "max(observed_at) AS last_at"))


def find_port_silences(spells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find gaps between a port's consecutive pings that exceed the outage gap."""
    return spells.selectExpr(
        "port_code",
        f"lag(last_at) OVER ({_SPELL_WINDOW}) AS silent_from",
        "first_at AS silent_to",
    ).filter(f"silent_to > silent_from + {interval(rules.outage_gap)}")


def detect_feed_outages(spells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find gaps in a port's feed during which other ports still received pings.

    Such a gap is longer than any spell, so checking a spell's first and last ping is enough to
    determine whether any of its pings fall inside the gap.
    """
    spell_numbers = f"sequence({_spell_number('silent_from', rules)}, {_spell_number('silent_to', rules)})"
    has_ping_in_gap = " OR ".join(
        f"({time_col} > silent_from AND {time_col} < silent_to)"
        for time_col in ("first_at", "last_at")
    )
    return (
        find_port_silences(spells, rules)
        .selectExpr("*", f"explode({spell_numbers}) AS spell")
        .join(
            spells.withColumnRenamed("port_code", "other_port").hint("merge"), "spell"
        )
        .filter(has_ping_in_gap)
        .groupBy("port_code", "silent_from", "silent_to")
        .agg(
            *exprs(
                f"{hours_between('silent_from', 'silent_to')} AS silent_hours",
                "count(DISTINCT other_port) AS other_ports_heard",
            )
        )
    )


def build_outage_context(spells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return, for each spell, the port's cumulative outage time and its previous and next outage."""
    outage_ends = detect_feed_outages(spells, rules).selectExpr(
        "*", "silent_to AS first_at"
    )
    outage_micros = micros_between("silent_from", "silent_to")
    following_window = (
        f"{_SPELL_WINDOW} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return spells.join(outage_ends, ["port_code", "first_at"], "left").selectExpr(
        "port_code",
        "spell",
        f"sum(coalesce({outage_micros}, 0)) OVER ({_SPELL_WINDOW}) AS outage_micros",
        f"max(silent_to) OVER ({_SPELL_WINDOW}) AS last_outage_end",
        f"min(silent_from) OVER ({following_window}) AS next_outage_start",
    )


def build_outage_aware_visits(
    port_positions: DataFrame,
    outage_context: DataFrame,
    bounds: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sessionize pings into visits, subtracting the port's outage time from gaps between pings.

    An outage therefore neither splits a visit nor counts as time at rest. A visit that starts or
    ends close to an outage may have started or ended during it, so it is marked incomplete.
    """
    max_stay_gap = min(rules.visit_gap, rules.outage_gap)
    stays = visits.port_stays(port_positions, timeline, max_stay_gap, rules)
    gap_micros = micros_between("prev.exited_at", "entered_at")
    merged_stays = visits.merge_stays(
        _with_outage_context(stays, "entered_at", outage_context, rules),
        ["mmsi", "port_code"],
        to_micros(rules.visit_gap),
        f"{micros_to_hours('max(outage_micros) - min(outage_micros)')} AS outage_hours",
        "min_by(last_outage_end, entered_at) AS outage_before",
        "max_by(next_outage_start, entered_at) AS outage_after",
        gap=f"({gap_micros} - (outage_micros - prev.outage_micros))",
    )
    margin = interval(rules.visit_gap)
    return visits.flag_window_edges(merged_stays, bounds, rules).selectExpr(
        "mmsi",
        "port_code",
        "entered_at",
        "exited_at",
        "position_count",
        f"{micros_to_hours('rest_micros')} AS at_rest_hours",
        "outage_hours",
        f"(entered_at <= outage_before + {margin} OR exited_at >= outage_after - {margin}) IS TRUE "
        "AS next_to_outage",
        f"NOT next_to_outage AND {IS_COMPLETE} AS is_complete",
    )


def vessel_silences(
    trusted_pings: DataFrame, timeline: Timeline, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return pings that follow a gap longer than the visit gap, with the prior ping as ``prev``."""
    sequenced = timeline.with_neighbours(
        trusted_pings.selectExpr("mmsi", *FIX_COLUMNS), previous=FIX_COLUMNS
    )
    return sequenced.filter(
        f"observed_at > prev.observed_at + {interval(rules.visit_gap)}"
    )


def explain_silences(
    silences: DataFrame,
    ports: CircleIndex,
    outage_context: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich :func:`vessel_silences` with duration, distance, endpoint ports and an outage flag.

    ``during_outage`` indicates a feed outage at either port. Each port received its endpoint's
    ping, so only the first outage after the start and the last one before the end need checking.
    """
    gap_keys = ["mmsi", "silent_from", "silent_to"]
    gaps = silences.selectExpr(
        "*", "prev.observed_at AS silent_from", "observed_at AS silent_to"
    )
    endpoints = gaps.selectExpr(
        *gap_keys,
        "stack(2, true, prev.lat, prev.lon, false, lat, lon) AS (is_start, lat, lon)",
    )
    endpoint_ports = (
        ports.match(endpoints)
        .groupBy(*gap_keys, "is_start")
        .agg(expr("min(port_code) AS port_code"))
    )
    gap_details = (
        _with_outage_context(
            endpoint_ports,
            "IF(is_start, silent_from, silent_to)",
            outage_context,
            rules,
        )
        .groupBy(*gap_keys)
        .agg(
            *exprs(
                "min(port_code) FILTER (WHERE is_start) AS from_port",
                "min(port_code) FILTER (WHERE NOT is_start) AS to_port",
                "bool_or(IF(is_start, next_outage_start < silent_to, "
                "last_outage_end > silent_from)) AS during_outage",
            )
        )
    )
    return gaps.join(gap_details, gap_keys, "left").selectExpr(
        *gap_keys,
        f"{hours_between('silent_from', 'silent_to')} AS silent_hours",
        f"{distance_from_km('prev')} AS moved_km",
        "from_port",
        "to_port",
        "during_outage IS TRUE AS during_outage",
    )


def _spell_number(time_expr: str, rules: Rules) -> str:
    return period_number(time_expr, to_micros(rules.outage_gap))


def _with_outage_context(
    df: DataFrame, time_expr: str, outage_context: DataFrame, rules: Rules
) -> DataFrame:
    """Join to :func:`build_outage_context`; ``time_expr`` must be a ping time at the row's port."""
    bucketed = df.selectExpr("*", f"{_spell_number(time_expr, rules)} AS spell")
    return bucketed.join(outage_context, ["port_code", "spell"])
