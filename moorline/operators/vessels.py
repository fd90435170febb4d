"""Build vessel profiles from reports whose attributes may be missing or corrupt."""

from pyspark.sql import DataFrame

from moorline.functions.scalars import exprs

MODE_COLUMNS = ("vessel_type_code", "vessel_name", "imo")
PROFILE_COLUMNS = (*MODE_COLUMNS, "length_m")


def most_frequent_attributes(counts_df: DataFrame) -> DataFrame:
    """Return the most frequent value of each attribute per vessel; ties go to the smallest.

    Rows of ``counts_df`` are weighted by ``ping_count``. Frequencies are computed with grouping
    sets because Spark's ``mode`` would hold all of a vessel's values in one aggregation buffer,
    and a shared MMSI can report any number of names.
    """
    frequencies_df = counts_df.groupingSets(
        [["mmsi", name] for name in MODE_COLUMNS], "mmsi", *MODE_COLUMNS
    ).agg(*exprs("max(length_m) AS length_m", "sum(ping_count) AS votes"))
    mode_exprs = (
        f"(min(struct(-votes, {name})) FILTER (WHERE {name} IS NOT NULL)).{name} AS {name}"
        for name in MODE_COLUMNS
    )
    return frequencies_df.groupBy("mmsi").agg(
        *exprs(
            *mode_exprs,
            "max(length_m) AS length_m",
            f"sum(votes) div {len(MODE_COLUMNS)} AS ping_count",
        )
    )


def vessel_profiles(positions: DataFrame) -> DataFrame:
    """Return each vessel's most frequent type, name and IMO number, max length and ping count."""
    return most_frequent_attributes(
        positions.selectExpr("mmsi", *PROFILE_COLUMNS, "1L AS ping_count")
    )


def vessel_types(positions: DataFrame, votes: str = "1") -> DataFrame:
    """Compute only the ``vessel_type_code`` of :func:`vessel_profiles`, for vessels reporting one.

    ``votes`` is a SQL expression for each row's weight.
    """
    typed_df = positions.filter("vessel_type_code IS NOT NULL")
    counts_df = typed_df.groupBy("mmsi", "vessel_type_code").agg(
        *exprs(f"sum({votes}) AS votes")
    )
    mode_expr = (
        "min(struct(-votes, vessel_type_code)).vessel_type_code AS vessel_type_code"
    )
    return counts_df.groupBy("mmsi").agg(*exprs(mode_expr))
