"""Skew-aware window functions and joins over per-vessel time series.

A window partitioned by ``mmsi`` sends a whole track to one task. That works for real ships, but a
factory-default MMSI is shared by thousands of transponders and can account for a third of all rows.
A :class:`Timeline` detects these hot keys and splits only their tracks into time slices. Windows
then run per slice, and one summary row per slice propagates lag/lead values and running totals
across slice boundaries.

Slicing affects only partitioning, not results, so any timeline can be used with any input.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moorline.functions.scalars import exprs
from moorline.functions.times import day_of, date_range, epoch_micros
from moorline.operators.lookup import ROW_BYTES_EXPR, Lookup
from moorline.sources.scratch import materialize

HEAVY_ROWS_SETTING = "spark.moorline.heavyVesselRows"
DEFAULT_HEAVY_ROWS = 50_000

SLICE = "_slice"

# Candidate slice widths, as powers of two in microseconds: from a minute to two years.
_NARROWEST_BITS, _WIDEST_BITS = 26, 46


@dataclass(frozen=True)
class Timeline:
    """Partitioning strategy for rows keyed by ``mmsi`` and ordered by ``observed_at``.

    A timeline measured on raw reports can be reused for every table derived from them.

    Attributes:
        slice_bits: Slice width for each hot key, as a power of two in microseconds.
        shares: Number of salt buckets used in joins for each hot key.
        repeaters: MMSIs with so many rows per timestamp that time slicing can't reduce the skew.
        period_bits: If set, the slice width for all other tracks. A task can then hold a few days
            of many vessels, which suits writing date-partitioned output.
    """

    slice_bits: Mapping[int, int] = field(default_factory=dict)
    shares: Mapping[int, int] = field(default_factory=dict)
    repeaters: Collection[int] = ()
    period_bits: int | None = None

    @classmethod
    def measure(cls, df: DataFrame, time_col: str = "observed_at") -> "Timeline":
        """Detect hot keys in ``df`` and choose for each the widest slices within the size limit.

        An MMSI is a hot key if its row count exceeds both ``spark.moorline.heavyVesselRows`` and a
        quarter of an average shuffle partition, so there are at most four per partition regardless
        of data size. A very large track gets about as many slices as its largest slice has rows,
        which also keeps the window over the slice summaries small.
        """
        conf = df.sparkSession.conf
        threshold = int(conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS)))
        max_hot_keys = 4 * int(conf.get("spark.sql.shuffle.partitions"))
        counts_df = df.filter("mmsi IS NOT NULL").rollup("mmsi").count()
        candidates_df = counts_df.filter(f"count > {threshold}").orderBy(expr("-count"))
        row_counts = dict(candidates_df.take(max_hot_keys + 1))
        bucket_size = row_counts.pop(None, 0) / max_hot_keys
        skew_factors = {
            mmsi: n / bucket_size for mmsi, n in row_counts.items() if n > bucket_size
        }
        if not skew_factors:
            return cls()

        slice_bits = {}
        salt_buckets = {}
        duplicate_mmsis = []
        for stats in _choose_slice_widths(
            df.filter(_mmsi_in(skew_factors)), time_col, threshold / 4
        ).collect():
            if stats.most_rows > max(threshold, 4 * stats.most_instants):
                duplicate_mmsis.append(stats.mmsi)
            if stats.instants > threshold:
                # A burst can overflow even the narrowest slice; assume it is uniform in time.
                target_size = max(
                    threshold / 4, stats.slices, math.sqrt(stats.instants)
                )
                halvings = max(
                    math.ceil(math.log2(stats.most_instants / target_size)), 0
                )
                slice_bits[stats.mmsi] = stats.bits - halvings
                salt_buckets[stats.mmsi] = 2 ** math.ceil(
                    math.log2(skew_factors[stats.mmsi])
                )
        return cls(slice_bits, salt_buckets, duplicate_mmsis)

    @property
    def has_slices(self) -> bool:
        """Whether any track is sliced."""
        return bool(self.slice_bits or self.period_bits)

    @property
    def is_sliced(self) -> str:
        """SQL predicate matching the rows of sliced tracks."""
        return "true" if self.period_bits else _mmsi_in(self.slice_bits)

    def keys(self, *within: str) -> list[str]:
        """Return the partition keys that split :meth:`sliced` rows into task-sized groups."""
        return ["mmsi", *within, *([SLICE] if self.has_slices else [])]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice column if any track is sliced. Slice ids increase with time per vessel.

        The other methods do this automatically. Calling it before several of them lets them share
        one shuffle and one sort.
        """
        if not self.has_slices or SLICE in df.columns:
            return df
        slice_exprs = {
            mmsi: _slice_number(bits) for mmsi, bits in self.slice_bits.items()
        }
        default_expr = _slice_number(self.period_bits) if self.period_bits else "0L"
        return df.selectExpr(
            "*", f"{_mmsi_lookup_expr(slice_exprs, default_expr)} AS {SLICE}"
        )

    def window(self, *within: str, then_by: Sequence[str] = ()) -> str:
        """Build a time-ordered window spec per slice; ``then_by`` breaks ties, nulls last."""
        order_by = ["observed_at", *(f"{name} NULLS LAST" for name in then_by)]
        return f"PARTITION BY {', '.join(self.keys(*within))} ORDER BY {', '.join(order_by)}"

    def thin_repeaters(
        self, df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
    ) -> DataFrame:
        """Deduplicate ``repeaters`` on timestamp and ``within``, keeping the first by ``order_by``.

        Spark applies the rank filter to each input partition first, before the shuffle.
        """
        if not self.repeaters:
            return df
        skewed_df, other_df = _split_by_vessels(df, self.repeaters)
        deduped_df = _filter_by_timestamp_rank(skewed_df, order_by, "= 1", within)
        return other_df.unionByName(self.settle(deduped_df, "thinned"))

    def first_per_instant(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Deduplicate on vessel and timestamp, keeping the first row by ``order_by``.

        The order is ascending, nulls last. With ``period_bits``, the shuffle co-locates slices
        that cover the same period.
        """
        sliced_df = self.sliced(self.thin_repeaters(df, order_by))
        if self.period_bits:
            sliced_df = sliced_df.repartitionByRange(SLICE, "mmsi")
        prev_timestamp = f"lag(observed_at) OVER ({self.window(then_by=order_by)})"
        lagged_df = sliced_df.selectExpr("*", f"{prev_timestamp} AS _earlier")
        deduped_df = lagged_df.filter("_earlier IS DISTINCT FROM observed_at")
        return deduped_df.drop("_earlier", *self._added_keys(df))

    def all_but_first_per_instant(
        self, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Return the duplicates that :meth:`first_per_instant` drops, preserving multiplicity."""
        if not self.repeaters:
            return _filter_by_timestamp_rank(df, order_by, "> 1")
        skewed_df, other_df = _split_by_vessels(df, self.repeaters)
        deduped_df = _filter_by_timestamp_rank(skewed_df, order_by, "= 1")
        duplicates_df = (
            skewed_df.selectExpr("*", "1 AS copies")
            .unionByName(deduped_df.selectExpr("*", "-1 AS copies"))
            .groupBy(*df.columns)
            .agg(expr("sum(copies) AS copies"))
        )
        return _filter_by_timestamp_rank(other_df, order_by, "> 1").unionByName(
            _explode_copies(duplicates_df)
        )

    def fold_copies(self, df: DataFrame) -> DataFrame:
        """Add ``copies``, the number of input rows that each output row represents.

        Identical rows of ``repeaters`` are pre-aggregated before any shuffle; other rows are not.
        """
        if not self.repeaters:
            return df.selectExpr("*", "1L AS copies")
        skewed_df, other_df = _split_by_vessels(df, self.repeaters)
        counts_df = skewed_df.groupBy(*df.columns).agg(expr("count(*) AS copies"))
        return other_df.selectExpr("*", "1L AS copies").unionByName(
            self.settle(counts_df, "folded")
        )

    def split_off_heavy(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows and the rest, where each vessel fits in one task."""
        return _split_by_vessels(df, {*self.slice_bits, *self.repeaters})

    def settle(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize an expensive ``df`` if the other methods will read it more than once."""
        return materialize(df, label) if self.has_slices else df

    def with_neighbours(
        self,
        df: DataFrame,
        *,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        within: Sequence[str] = (),
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add the structs ``prev`` and ``next``, whose fields are null at the ends of a track.

        Args:
            df: Input rows. Those of sliced tracks are read twice.
            previous: Columns to fetch from the previous row, into ``prev``.
            following: Columns to fetch from the next row, into ``next``.
            within: Non-null columns that further partition each vessel's rows.
            then_by: Tie-breaker columns for rows with the same timestamp.
        """
        specs = [_NeighbourColumn("prev", name, "lag", "max_by") for name in previous]
        specs += [
            _NeighbourColumn("next", name, "lead", "min_by") for name in following
        ]
        sliced_df = self.sliced(df)
        window = self.window(*within, then_by=then_by)
        offset_exprs = [
            f"{spec.shift}({spec.column}) OVER ({window}) AS {spec.near}"
            for spec in specs
        ]
        value_exprs = {spec: spec.near for spec in specs}

        if self.has_slices:
            offset_funcs = sorted({spec.shift for spec in specs})
            in_slice_flags = [
                f"{fn}(true) OVER ({window}) AS _has_{fn}" for fn in offset_funcs
            ]
            tie_breakers = "".join(f", {name} IS NULL, {name}" for name in then_by)
            boundary_exprs = [
                f"{spec.shift}({spec.edge}({spec.column}, (observed_at{tie_breakers}))) "
                f"OVER ({_cross_slice_window(within)}) AS {spec.far}"
                for spec in specs
            ]
            neighbours_df = sliced_df.selectExpr(
                "*", *offset_exprs, *in_slice_flags
            ).join(
                self._per_slice(sliced_df, within, boundary_exprs),
                self.keys(*within),
                "left",
            )
            value_exprs = {
                spec: f"IF(_has_{spec.shift}, {spec.near}, {spec.far})"
                for spec in specs
            }
        else:
            neighbours_df = sliced_df.selectExpr("*", *offset_exprs)

        structs = []
        for side, side_specs in groupby(specs, key=lambda spec: spec.side):
            fields = ", ".join(
                f"{value_exprs[spec]} AS {spec.column}" for spec in side_specs
            )
            structs.append(f"struct({fields}) AS {side}")
        return neighbours_df.selectExpr(*df.columns, *structs)

    def with_running_counts(
        self,
        df: DataFrame,
        conditions: Mapping[str, str],
        *,
        within: Sequence[str] = (),
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Add a running count of matching rows per named condition, including the current row."""
        sliced_df = self.sliced(df)
        running_window = (
            f"{self.window(*within, then_by=then_by)} ROWS UNBOUNDED PRECEDING"
        )
        counts = {
            name: f"count_if({condition})" for name, condition in conditions.items()
        }
        slice_counts_df = sliced_df.selectExpr(
            "*",
            *(
                f"{count} OVER ({running_window}) AS {name}"
                for name, count in counts.items()
            ),
        )
        if not self.has_slices:
            return slice_counts_df

        prior_slices = f"{_cross_slice_window(within)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        offsets_df = self._per_slice(
            sliced_df,
            within,
            [
                f"sum({count}) OVER ({prior_slices}) AS _{name}"
                for name, count in counts.items()
            ],
        )
        totals_df = slice_counts_df.join(
            offsets_df, self.keys(*within), "left"
        ).withColumns({name: expr(f"{name} + coalesce(_{name}, 0)") for name in counts})
        return totals_df.drop(*(f"_{name}" for name in counts), *self._added_keys(df))

    def join(
        self, df: DataFrame, other_df: DataFrame, *extra_keys: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` on ``mmsi`` to a table that has few rows per vessel.

        Hot keys are salted to avoid skew when ``other_df`` is too large for Spark to broadcast.
        ``how`` must be an inner, left, semi or anti join.
        """
        if not self.shares:
            return df.join(other_df, ["mmsi", *extra_keys], how)
        salt_buckets = _mmsi_lookup_expr(self.shares, 1)
        salted_df = df.selectExpr(
            "*", f"pmod(hash(observed_at), {salt_buckets}) AS _share"
        )
        replicated_df = other_df.selectExpr(
            "*", f"explode(sequence(0, {salt_buckets} - 1)) AS _share"
        )
        return salted_df.join(replicated_df, ["mmsi", *extra_keys, "_share"], how).drop(
            "_share"
        )

    def join_periods(
        self,
        df: DataFrame,
        periods_df: DataFrame,
        start: str,
        end: str,
        *extra_keys: str,
    ) -> DataFrame:
        """Range-join each row to its vessel's periods that contain its timestamp, bounds inclusive.

        Periods are exploded to one row per day, so a row is compared only with that day's periods.
        Spark's size estimate ignores that growth, so the exploded size is computed explicitly.
        """
        daily_df = df.selectExpr("*", f"{day_of('observed_at')} AS _day")
        daily_periods_df = periods_df.selectExpr(
            "*", f"explode({date_range(start, end)}) AS _day"
        )
        size_bytes = periods_df.selectExpr(
            f"sum({ROW_BYTES_EXPR} * (date_diff({end}, {start}) + 1))"
        ).first()[0]
        joined_df = self.join(
            daily_df,
            Lookup(daily_periods_df, size_bytes or 0).hinted(),
            *extra_keys,
            "_day",
        )
        return joined_df.filter(f"observed_at BETWEEN {start} AND {end}").drop("_day")

    def _per_slice(
        self, df: DataFrame, within: Sequence[str], agg_exprs: list[str]
    ) -> DataFrame:
        """Aggregate sliced tracks to one row per slice.

        The merge hint lets the join back reuse the preceding window's partitioning and sort order.
        """
        sliced_df = df.filter(self.is_sliced)
        return (
            sliced_df.groupBy(*self.keys(*within)).agg(*exprs(*agg_exprs)).hint("merge")
        )

    def _added_keys(self, df: DataFrame) -> list[str]:
        return [SLICE] if self.has_slices and SLICE not in df.columns else []


@dataclass(frozen=True)
class _NeighbourColumn:
    """A column of the previous or next row, and the SQL functions that fetch it.

    ``shift`` (lag or lead) reads it within the slice, into the column ``near``. ``edge`` (max_by or
    min_by) reads it from the closest row of the adjacent slice, into the column ``far``.
    """

    side: str
    column: str
    shift: str
    edge: str

    @property
    def near(self) -> str:
        return f"_{self.side}_{self.column}"

    @property
    def far(self) -> str:
        return f"{self.near}_across"


def _choose_slice_widths(df: DataFrame, time_col: str, target_size: float) -> DataFrame:
    """Choose each vessel's widest slice width within the size limit, or else the narrowest.

    All widths are evaluated from a single histogram at the narrowest width.
    """
    exceeds_limit = f"most_instants > greatest({target_size}, slices)"
    return (
        df.filter(f"{time_col} IS NOT NULL")
        .groupBy(
            *exprs(
                "mmsi",
                f"shiftright({epoch_micros(time_col)}, {_NARROWEST_BITS}) AS bin",
            )
        )
        .agg(
            *exprs(
                "count(*) AS row_count",
                f"approx_count_distinct({time_col}, 0.2) AS instants",
            )
        )
        .selectExpr(
            "*", f"explode(sequence({_NARROWEST_BITS}, {_WIDEST_BITS})) AS bits"
        )
        .groupBy(*exprs("mmsi", "bits", f"shiftright(bin, bits - {_NARROWEST_BITS})"))
        .agg(*exprs("sum(row_count) AS row_count", "sum(instants) AS instants"))
        .groupBy("mmsi", "bits")
        .agg(
            *exprs(
                "count(*) AS slices",
                "sum(instants) AS instants",
                "max(instants) AS most_instants",
                "max(row_count) AS most_rows",
            )
        )
        .selectExpr(
            "*",
            f"rank() OVER (PARTITION BY mmsi ORDER BY IF({exceeds_limit}, bits, -bits)) AS choice",
        )
        .filter("choice = 1")
    )


def _filter_by_timestamp_rank(
    df: DataFrame,
    order_by: Sequence[str],
    rank_condition: str,
    within: Sequence[str] = (),
) -> DataFrame:
    partition_keys = ", ".join(["mmsi", "observed_at", *within])
    sort_keys = ", ".join(f"{name} NULLS LAST" for name in order_by)
    rank = f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY {sort_keys})"
    return (
        df.selectExpr("*", f"{rank} AS _rank")
        .filter(f"_rank {rank_condition}")
        .drop("_rank")
    )


def _explode_copies(df: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Replicate each row ``copies`` times, in chunks to distribute the work across tasks."""
    chunks_df = df.filter("copies > 0").selectExpr(
        "*", f"explode(sequence(1, copies, {chunk_size})) AS _from"
    )
    repartitioned_df = chunks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    explode_expr = (
        f"explode(sequence(_from, least(_from + {chunk_size - 1}, copies))) AS _copy"
    )
    return repartitioned_df.selectExpr("*", explode_expr).drop(
        "copies", "_from", "_copy"
    )


def _split_by_vessels(
    df: DataFrame, mmsis: Collection[int]
) -> tuple[DataFrame, DataFrame]:
    return df.filter(_mmsi_in(mmsis)), df.filter(f"NOT {_mmsi_in(mmsis)}")


def _slice_number(bits: int) -> str:
    return f"shiftright({epoch_micros('observed_at')}, {bits})"


def _cross_slice_window(within: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(['mmsi', *within])} ORDER BY {SLICE}"


def _mmsi_in(mmsis: Collection[int]) -> str:
    literals = ", ".join(f"{mmsi}L" for mmsi in sorted(mmsis))
    return f"(mmsi IN ({literals}))" if literals else "false"


def _mmsi_lookup_expr(values: Mapping[int, object], default: object) -> str:
    """Build an expression mapping ``mmsi`` to a value, with one set lookup per distinct value."""
    mmsis_by_value = defaultdict(list)
    for mmsi, value in values.items():
        mmsis_by_value[value].append(mmsi)
    branches = (
        f"WHEN {_mmsi_in(mmsis)} THEN {value}"
        for value, mmsis in mmsis_by_value.items()
    )
    return f"(CASE {' '.join(branches)} ELSE {default} END)" if values else str(default)
