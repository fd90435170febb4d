"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moorline.functions.scalars import exprs

# Values within about 0.1% of each other share a histogram band.
_BANDS_PER_UNIT = 1024


def exact_quantiles(
    rows: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Return one row per group, with ``value_count`` and a column for each named quantile.

    Quantile q is interpolated at zero-based position q * (n - 1) of the sorted non-null values;
    each row is counted ``weight`` times. A group with only null values has null quantiles.

    Spark's ``percentile`` collects a group's values in one buffer. This instead uses a histogram
    of logarithmic bands to locate the target positions, and sorts only the bands containing them.
    """
    group_expr = f"struct({', '.join(groups)}) AS _group"
    value_counts = (
        rows.groupBy(*exprs(*groups, f"{value} AS _value"))
        .agg(expr(f"sum(IF({value} IS NULL, 0, {weight})) AS _count"))
        .selectExpr(
            group_expr,
            "_value",
            "_count",
            f"floor(asinh(_value) * {_BANDS_PER_UNIT}) AS _band",
        )
    )
    contains_quantile = " OR ".join(
        f"({position} > _band_end - _size - 1 AND {position} < _band_end)"
        for position in map(_quantile_position, quantiles.values())
    )
    target_bands = (
        value_counts.groupBy("_group", "_band")
        .agg(expr("sum(_count) AS _size"))
        .selectExpr(
            "_group AS _wanted_group",
            "_band AS _wanted_band",
            "_size",
            "sum(_size) OVER (PARTITION BY _group ORDER BY _band) AS _band_end",
            "sum(_size) OVER (PARTITION BY _group) AS value_count",
        )
        .filter(f"value_count = 0 OR {contains_quantile}")
    )
    ranked = value_counts.join(
        target_bands, expr("_group = _wanted_group AND _band <=> _wanted_band")
    ).selectExpr(
        "*",
        "_band_end - _size + sum(_count) OVER (PARTITION BY _group, _band ORDER BY _value) AS _end",
    )
    return _interpolate_quantiles(ranked, ["_group"], quantiles).selectExpr(
        "_group.*", "* EXCEPT (_group)"
    )


def small_group_quantiles(
    rows: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Compute :func:`exact_quantiles` with a single sort, for groups known to fit in one task."""
    partition_clause = f"PARTITION BY {', '.join(groups)}"
    ranked = rows.selectExpr(
        *groups, f"{value} AS _value", f"IF({value} IS NULL, 0, {weight}) AS _count"
    ).selectExpr(
        "*",
        f"sum(_count) OVER ({partition_clause} ORDER BY _value) AS _end",
        f"sum(_count) OVER ({partition_clause}) AS value_count",
    )
    return _interpolate_quantiles(ranked, groups, quantiles)


def _quantile_position(q: float) -> str:
    return f"({q}D * (value_count - 1))"


def _interpolate_quantiles(
    ranked: DataFrame, groups: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Interpolate quantiles using ``_end``, each value's exclusive end position in sort order."""

    def value_at(position: str) -> str:
        return f"min(_value) FILTER (WHERE _count > 0 AND _end > {position})"

    def interpolate(position: str) -> str:
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    return ranked.groupBy(*groups, "value_count").agg(
        *exprs(
            *(
                f"{interpolate(_quantile_position(q))} AS {name}"
                for name, q in quantiles.items()
            )
        )
    )
