"""Compute port calls incrementally in two stages, without rereading old reports.

First each vessel-day is independently pre-aggregated into a *digest*. Only its first and last ping
depend on neighbouring pings from other days, so those two are kept unaggregated. The pings between
them are aggregated into stays and a jump count, and all pings into vessel attribute frequencies.
Calls are then assembled from the digests alone, and match those computed from the pings.

Vessels of every type are digested, because later reports can change a vessel's most frequent
attributes and bring it into scope.
"""

from functools import partial, reduce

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
from moorline.functions.ais import is_jump
from moorline.functions.scalars import exprs
from moorline.functions.times import day_of, interval, to_micros
from moorline.operators import tracks, visits
from moorline.operators.calls import build_port_calls
from moorline.operators.cleaning import deduplicate_pings
from moorline.operators.spatial import CircleIndex
from moorline.operators.timeline import Timeline
from moorline.operators.vessels import (
    PROFILE_COLUMNS,
    MODE_COLUMNS,
    most_frequent_attributes,
)
from moorline.rules import Rules
from moorline.sources.scratch import materialize
from moorline.sources.tables import empty_table

_PART_SCHEMAS = {
    "end": schemas.build_schema(
        observed_at=TimestampNTZType,
        lat=DoubleType,
        lon=DoubleType,
        sog_knots=DoubleType,
        knots_from_prev=DoubleType,
        knots_to_next=DoubleType,
    ),
    "stay": schemas.STAY,
    "tally": schemas.build_schema(
        vessel_type_code=IntegerType,
        vessel_name=StringType,
        imo=StringType,
        length_m=DoubleType,
        ping_count=LongType,
        jumps=LongType,
    ),
    "source": schemas.build_schema(source_date=DateType),
}

# Each row populates only the columns of its part.
DIGEST_SCHEMA = schemas.build_schema(
    *_PART_SCHEMAS.values(), part=StringType, mmsi=LongType, day=DateType
)


def digest_vessel_days(
    reports: DataFrame, index: CircleIndex, timeline: Timeline, rules: Rules
) -> DataFrame:
    """Build vessel-day digests from all their valid reports, which must have a ``day`` column.

    A skewed MMSI's day is digested per time slice, which just produces more endpoint rows.
    """
    segment_keys = timeline.keys("day")
    deduplicated = deduplicate_pings(
        timeline.sliced(reports), timeline, PROFILE_COLUMNS
    )
    speeds = tracks.speeds_within_segments(deduplicated, segment_keys)
    pings = materialize(
        speeds.selectExpr(*segment_keys, *_PART_SCHEMAS["end"].names, *PROFILE_COLUMNS),
        "pings",
    )
    is_interior = f"NOT {tracks.IS_SEGMENT_ENDPOINT}"
    parts = {
        "end": pings.filter(tracks.IS_SEGMENT_ENDPOINT).drop(*PROFILE_COLUMNS),
        "stay": _build_trusted_stays(
            pings.filter(is_interior), segment_keys, index, rules
        ),
        "tally": pings.groupBy("mmsi", "day", *MODE_COLUMNS).agg(
            *exprs(
                "max(length_m) AS length_m",
                "count(*) AS ping_count",
                f"count_if({is_interior} AND {is_jump(rules)}) AS jumps",
            )
        ),
        "source": reports.selectExpr("mmsi", "day", "source_date").distinct(),
    }
    return _union_parts(*parts.items())


def digest_bounds(digests: DataFrame) -> DataFrame:
    """Return the time range of the digested pings."""
    return visits.data_bounds(digests)


def digest_profiles(digests: DataFrame) -> DataFrame:
    """Build vessel profiles. ``digests`` must cover each vessel's full history."""
    return most_frequent_attributes(_select_part(digests, "tally"))


def digest_sources(digests: DataFrame) -> DataFrame:
    """Return the dates of the source files that contain reports for each digested vessel-day."""
    return _select_part(digests, "source")


def assemble_calls(
    digests: DataFrame,
    bounds: DataFrame,
    ports: DataFrame,
    index: CircleIndex,
    rules: Rules,
) -> DataFrame:
    """Build port calls. ``digests`` must cover each vessel's full history."""
    vessels = materialize(digest_profiles(digests), "vessels")
    merged, jumps = _merge_digests(
        digests, tracks.fill_boundary_speeds(_select_part(digests, "end")), index, rules
    )
    in_scope = tracks.in_scope_positions(merged, vessels, Timeline(), rules)
    flagged = visits.flag_visits(
        in_scope, bounds, tracks.conflict_days(jumps, rules), rules
    )
    return build_port_calls(flagged, vessels, ports, rules)


def summarize_history(
    digests: DataFrame, index: CircleIndex, rules: Rules
) -> DataFrame:
    """Compact each vessel's digests up to a cutoff day into the state needed for later days.

    The state holds its attribute frequencies, first timestamp and last ping, the stays that this
    ping or a later one can extend, and the jumps during those stays. A summary is itself a digest,
    and can be compacted again. Assembling it with later digests gives exactly :func:`open_calls`.
    """
    endpoints = materialize(
        tracks.fill_boundary_speeds(_select_part(digests, "end")), "ends"
    )
    last_pings = endpoints.filter("knots_to_next IS NULL")
    merged, jumps = _merge_digests(
        digests, endpoints.filter("knots_to_next IS NOT NULL"), index, rules
    )
    stays = _filter_open_stays(merged, last_pings, rules).selectExpr(
        "*", f"{day_of('entered_at')} AS day"
    )
    stays = materialize(stays, "open-stays")
    open_days = stays.select("mmsi", "day").union(last_pings.select("mmsi", "day"))
    first_open_day = open_days.groupBy("mmsi").agg(*exprs("min(day) AS since"))
    tally_aggs = exprs(
        "min(day) AS day", "max(length_m) AS length_m", "sum(ping_count) AS ping_count"
    )
    first_seen_aggs = exprs("min(day) AS day", "min(observed_at) AS observed_at")
    return _union_parts(
        ("end", last_pings),
        ("stay", stays),
        (
            "tally",
            _select_part(digests, "tally")
            .groupBy("mmsi", *MODE_COLUMNS)
            .agg(*tally_aggs),
        ),
        (
            "tally",
            jumps.filter("jumps > 0")
            .join(first_open_day, "mmsi")
            .filter("day >= since"),
        ),
        ("start", digests.groupBy("mmsi").agg(*first_seen_aggs)),
    )


def open_calls(calls: DataFrame, summary: DataFrame, rules: Rules) -> DataFrame:
    """Return calls that pings after the summary can still change, assuming unchanged profiles."""
    return _filter_open_stays(calls, _select_part(summary, "end"), rules)


def _filter_open_stays(
    stays: DataFrame, last_pings: DataFrame, rules: Rules
) -> DataFrame:
    cutoffs = last_pings.selectExpr(
        "mmsi", f"observed_at - {interval(rules.visit_gap)} AS _limit"
    )
    with_cutoff = stays.join(cutoffs, "mmsi", "left")
    return with_cutoff.filter("(exited_at < _limit) IS NOT TRUE").select(*stays.columns)


def _merge_digests(
    digests: DataFrame, endpoints: DataFrame, index: CircleIndex, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Merge digests and their ``endpoints`` (with boundary speeds) into visits and jump counts."""
    jumps = endpoints.selectExpr(
        "mmsi", "day", f"bigint({is_jump(rules)}) AS jumps"
    ).unionByName(_select_part(digests, "tally").selectExpr("mmsi", "day", "jumps"))
    endpoint_stays = _build_trusted_stays(
        endpoints, ["mmsi", "day", "observed_at"], index, rules
    )
    stays = _select_part(digests, "stay").unionByName(
        endpoint_stays.drop("observed_at")
    )
    return (
        visits.merge_stays(stays, ["mmsi", "port_code"], to_micros(rules.visit_gap)),
        jumps,
    )


def _union_parts(*parts: tuple[str, DataFrame]) -> DataFrame:
    labelled = (df.selectExpr("*", f"'{name}' AS part") for name, df in parts)
    empty_df = empty_table(parts[0][1].sparkSession, DIGEST_SCHEMA)
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, labelled, empty_df).selectExpr(*DIGEST_SCHEMA.names)


def _select_part(digests: DataFrame, name: str) -> DataFrame:
    return digests.filter(f"part = '{name}'").selectExpr(
        "mmsi", "day", *_PART_SCHEMAS[name].names
    )


def _build_trusted_stays(
    speeds: DataFrame, keys: list[str], index: CircleIndex, rules: Rules
) -> DataFrame:
    trusted = tracks.trusted_positions(tracks.flag_position_spikes(speeds, rules))
    return visits.aggregate_stays(
        index.match(trusted), [*keys, "port_code"], rules.visit_gap, rules
    )
