"""Vessel identity by MMSI: attribute history, entity resolution, and splitting of shared MMSIs."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moorline.functions.ais import PLACEHOLDER_IMO
from moorline.functions.geo import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE
from moorline.functions.scalars import exprs
from moorline.functions.times import DAY, day_of, epoch_micros
from moorline.operators.batches import (
    group_starts,
    map_groups_in_order,
    align_batches_to_groups,
)
from moorline.operators.cleaning import TEXT_COLUMNS
from moorline.operators.components import label_components
from moorline.operators.lookup import Lookup
from moorline.operators.strands import TrackSplitter
from moorline.operators.timeline import Timeline
from moorline.operators.tracks import FIX_COLUMNS
from moorline.rules import DEFAULT_RULES, Rules
from moorline.sources.scratch import materialize

# Resolution of the Earth-centred 3D grid. About 5,000 cubic cells intersect the surface.
_CELLS_PER_RADIUS = 16
_CELL_AXES = {
    "cell_x": "cos(radians(lat)) * cos(radians(lon))",
    "cell_y": "cos(radians(lat)) * sin(radians(lon))",
    "cell_z": "sin(radians(lat))",
}


def vessel_name_history(positions: DataFrame, timeline: Timeline) -> DataFrame:
    """Build the SCD Type 2 history of each vessel's reported name, IMO number and call sign.

    Runs of equal values are first aggregated within each slice, which needs no shuffle after
    cleaning. Only those runs, far fewer than the pings, are merged and versioned across slices.
    """
    slice_window = timeline.window("attribute")
    runs = (
        timeline.sliced(positions)
        .unpivot(timeline.keys("observed_at"), list(TEXT_COLUMNS), "attribute", "value")
        .filter("value IS NOT NULL")
        .selectExpr("*", f"value != lag(value) OVER ({slice_window}) AS changed")
        .selectExpr(
            "*",
            f"count_if(changed) OVER ({slice_window} ROWS UNBOUNDED PRECEDING) AS run",
        )
        .groupBy(*timeline.keys("attribute", "run", "value"))
        .agg(*exprs("min(observed_at) AS observed_at", "count(*) AS pings"))
    )
    partition_cols = ["attribute"]
    sequenced = timeline.with_neighbours(
        timeline.settle(runs, "runs"),
        previous=["value"],
        following=["observed_at"],
        within=partition_cols,
    )
    count_conditions = {"version": "value IS DISTINCT FROM prev.value"}
    return (
        timeline.with_running_counts(sequenced, count_conditions, within=partition_cols)
        .groupBy(*exprs("mmsi", "attribute", "version", "value AS attribute_value"))
        .agg(
            *exprs(
                "min(observed_at) AS valid_from",
                "max_by(next.observed_at, observed_at) AS valid_to",
                "sum(pings) AS ping_count",
            )
        )
    )


def group_vessel_identities(positions: DataFrame) -> DataFrame:
    """Group MMSIs into connected components linked by a shared IMO number or call sign.

    Each MMSI that reports a value is linked only to the smallest MMSI reporting it, so a common
    value adds one edge per MMSI rather than one per pair.
    """
    identifiers = materialize(
        positions.selectExpr("mmsi", "imo", "call_sign").distinct(), "identifiers"
    )
    identifier_values = identifiers.selectExpr(
        "mmsi",
        f"stack(2, 'imo', nullif(imo, '{PLACEHOLDER_IMO}'), 'call_sign', call_sign) "
        "AS (kind, value)",
    ).filter("value IS NOT NULL")
    shared_values = (
        identifier_values.groupBy("kind", "value")
        .agg(*exprs("min(mmsi) AS first_claimant", "max(mmsi) AS last_claimant"))
        .filter("first_claimant != last_claimant")
    )
    matches = Lookup.store(shared_values, "contested").join(
        identifier_values, ["kind", "value"]
    )
    edges = matches.selectExpr("mmsi", "first_claimant")
    return label_components(
        identifiers.select("mmsi").distinct(), "mmsi", edges
    ).selectExpr("mmsi", "component AS group_id", "component_size AS group_size")


def split_shared_identities(
    tracks: DataFrame,
    conflicts: DataFrame,
    timeline: Timeline,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Split each conflict day's pings into strands: sub-tracks plausible for a single vessel.

    A ping is assigned to the nearest strand that can reach it, or starts a new one. Each assignment
    depends on all earlier ones in range, so a vessel-day is partitioned into regions more than a
    day's travel apart. Each region is streamed through its task in time order, keeping only each
    strand's latest ping in an in-memory spatial index. The day's strands are then numbered by
    start time.
    """
    gridded_pings = tracks.selectExpr(
        "mmsi",
        *FIX_COLUMNS,
        f"{day_of('observed_at')} AS conflict_date",
        f"{epoch_micros('observed_at')} AS instant",
        *(
            f"floor({axis} * {_CELLS_PER_RADIUS}) AS {name}"
            for name, axis in _CELL_AXES.items()
        ),
    )
    conflict_pings = timeline.join(
        gridded_pings, conflicts, "conflict_date", how="left_semi"
    )
    conflict_pings = materialize(
        conflict_pings.selectExpr("*", "unix_date(conflict_date) AS day"), "shared"
    )
    region_pings = _with_regions(conflict_pings, rules.max_implied_knots)

    keys = ["mmsi", "day", "region"]
    assign_strands = partial(_assign_strands, max_knots=rules.max_implied_knots)
    schema = (
        "mmsi bigint, day int, region bigint, observed_at timestamp_ntz, lat double, lon double, "
        "local_strand int"
    )
    assigned_pings = materialize(
        map_groups_in_order(region_pings, keys, "instant", assign_strands, schema),
        "dealt",
    )

    strand_keys = [*keys, "local_strand"]
    day_window = "PARTITION BY mmsi, day ORDER BY opened_at, region, local_strand"
    strand_starts = assigned_pings.groupBy(*strand_keys).agg(
        *exprs("min(observed_at) AS opened_at")
    )
    strand_numbers = strand_starts.selectExpr(
        *strand_keys, f"row_number() OVER ({day_window}) AS strand"
    )
    numbered = Lookup.store(strand_numbers, "strand-numbers").join(
        assigned_pings, strand_keys
    )
    return numbered.selectExpr(
        "mmsi",
        "observed_at",
        f"{day_of('observed_at')} AS conflict_date",
        "strand",
        "lat",
        "lon",
    )


def _with_regions(pings: DataFrame, max_knots: float) -> DataFrame:
    """Add ``region``: connected components of a vessel-day's cells, linked within a day's travel."""
    max_distance_cells = (
        24 * max_knots * KM_PER_NAUTICAL_MILE / EARTH_RADIUS_KM * _CELLS_PER_RADIUS
    )
    keys = ["mmsi", "day"]

    def label_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in align_batches_to_groups(batches, keys):
            start_indices = np.flatnonzero(
                group_starts(*(rows[key].to_numpy() for key in keys))
            )
            corners = np.column_stack([rows[name].to_numpy() for name in _CELL_AXES])
            regions = [
                _label_connected_cells(day_corners, max_distance_cells)
                for day_corners in np.split(corners, start_indices[1:])
            ]
            yield from rows.append_column(
                "region", pa.array(np.concatenate(regions))
            ).to_batches()

    cells = pings.select(*keys, *_CELL_AXES).distinct()
    schema = "mmsi bigint, day int, cell_x bigint, cell_y bigint, cell_z bigint, region bigint"
    labelled = map_groups_in_order(cells, keys, "cell_x", label_regions, schema)
    return Lookup.store(labelled, "regions").join(pings, cells.columns)


def _label_connected_cells(corners: np.ndarray, max_distance: float) -> np.ndarray:
    """Label connected components of unit cubes, linking those with a gap up to ``max_distance``."""
    labels = np.full(len(corners), -1, np.int64)
    for root in range(len(corners)):
        if labels[root] >= 0:
            continue
        labels[root], stack = root, [root]
        while stack:
            unlabelled = np.flatnonzero(labels < 0)
            gaps = np.maximum(np.abs(corners[unlabelled] - corners[stack.pop()]) - 1, 0)
            neighbours = unlabelled[np.linalg.norm(gaps, axis=1) <= max_distance]
            labels[neighbours] = root
            stack.extend(neighbours)
    return labels


def _assign_strands(
    batches: Iterator[pa.RecordBatch], max_knots: float
) -> Iterator[pa.RecordBatch]:
    current_key, splitter = None, None
    for batch in batches:
        lat, lon = (np.radians(batch[name].to_numpy()) for name in ("lat", "lon"))
        unit_vectors = np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
        )
        columns = (
            batch[name].to_numpy().tolist() for name in ("mmsi", "region", "instant")
        )
        strand_numbers = []
        for mmsi, region, timestamp_micros, unit_vector in zip(
            *columns, unit_vectors.tolist()
        ):
            day, time_of_day = divmod(timestamp_micros, DAY)
            if (mmsi, day, region) != current_key:
                current_key = (mmsi, day, region)
                splitter = TrackSplitter(max_knots)
            strand_numbers.append(splitter.take(time_of_day, unit_vector))
        output_batch = batch.select(["mmsi", "day", "region", *FIX_COLUMNS])
        yield output_batch.append_column(
            "local_strand", pa.array(strand_numbers, pa.int32())
        )
