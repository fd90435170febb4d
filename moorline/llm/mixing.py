"""Mix sources to target weights using full copies, then Pareto order sampling for the remainder.

Sampling follows Rosén, "On Sampling with Probability Proportional to Size" (1997). Each
document has a uniform random draw ``U`` and an inclusion probability ``p``. Documents are ranked by
the odds of ``U`` divided by the odds of ``p``, and those with the smallest ratios form a fixed-size
sample. Sizes are measured in words to match the targets.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from moorline.llm.frames import annotate, create_local_dataframe, unpack
from moorline.llm.words import CASE_SENSITIVE_TABLE, Words
from moorline.sources.scratch import materialize, scratch_scope

# A mapping of source to weight, or a function from the sorted sources (null last) to their weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

_BITS_PER_ROUND = 10
_RANK_BITS = 50

# A document's inclusion probability, and its odds ratio encoded as an order-preserving integer.
_INCLUSION_PROBABILITY = "least(1, scale * preference)"
_SAMPLING_RANK = (
    f"bigint({2**_RANK_BITS - 1} * draw * (1 - {_INCLUSION_PROBABILITY}) "
    f"/ (draw * (1 - {_INCLUSION_PROBABILITY}) + {_INCLUSION_PROBABILITY} * (1 - draw)))"
)


@dataclass
class _Quota:
    """A source's quota: ``whole`` copies per document, plus one for ranks up to ``last_rank``."""

    source: str | None
    source_size: int
    target: float
    whole: int
    scale: float = 0.0
    last_rank: int = -1

    SCHEMA = (
        "source string, source_size bigint, target double, whole int, "
        "scale double, last_rank bigint"
    )

    @property
    def remainder(self) -> float:
        """The number of words left to sample after the full copies."""
        return self.target - self.whole * self.source_size


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_copies: int
) -> list[Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over ``max_copies`` times a size."""
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: sizes[i] / positive_weights[i]):
        limit = Fraction(max_copies * sizes[i])
        targets[i] = min(budget * positive_weights[i] / remaining_weight, limit)
        budget = budget - targets[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return targets


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    preference: str = "sqrt(size)",
    seed: int = 0,
    max_sources: int = 100_000,
) -> DataFrame:
    """Add per-document ``size`` (words) and ``copies``, and per-source ``source_size`` and ``target``.

    The budget is ``share`` of the total word count, split across sources by weight. Sources missing
    from ``weights`` get nothing. Each source is copied in full as many times as fits its target.
    The remainder is sampled with probability proportional to ``preference``, a SQL expression over
    ``size`` and the document's ``row``. The sample is cut off where its word count is closest to
    the remainder, so the error is at most half a document.

    Cutoffs are found from rank histograms, so sources are never sorted. Only one row per source is
    collected, and more than ``max_sources`` sources raises ``ValueError``.

    Null is treated as a separate source. Null or blank texts have size 0 and get no copies. Random
    draws are hashed from the id and text, so results are reproducible, null ids are safe, and rows
    with the same id and text are selected or skipped together. Input columns are preserved unless
    an output column has the same name.
    """
    with_draws = documents.selectExpr(
        "struct(*) AS row",
        "string(source) AS source",
        "text",
        f"(shiftrightunsigned(xxhash64({seed}, doc_id, text), 12) + 0.5D) / {2**52}D AS draw",
    )
    with_sizes = annotate(with_draws, _count_words, "size bigint").selectExpr(
        "* EXCEPT (text)",
        f"greatest(nanvl(double({preference}), 0D), 1e-9) AS preference",
    )

    with scratch_scope(documents.sparkSession):
        doc_stats = materialize(with_sizes.drop("row"), "mix-sizes")
        quotas = _allocate_copies(doc_stats, weights, share, max_copies, max_sources)
        quotas_to_sample = {
            quota.source: quota for quota in quotas if quota.remainder > 0
        }
        _fit_inclusion_probabilities(doc_stats.filter("size > 0"), quotas_to_sample)
        _find_rank_cutoffs(doc_stats.filter("size > 0"), quotas_to_sample)

    copies_expr = (
        f"IF(size = 0, 0, whole + int({_SAMPLING_RANK} <= last_rank)) AS copies"
    )
    plan = _with_quotas(with_sizes, quotas).selectExpr("*", copies_expr)
    return unpack(plan, "row", "size", "source_size", "target", "copies")


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each row as many times as :func:`plan_mix` assigns, leaving the columns unchanged."""
    wrapped = documents.selectExpr("struct(*) AS original", "doc_id", "text", "source")
    plan = plan_mix(wrapped, weights, **options)
    return plan.selectExpr("original", "explode(array_repeat(0, copies))").select(
        "original.*"
    )


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    return {"size": np.diff(Words.find(texts, CASE_SENSITIVE_TABLE).bounds)}


def _allocate_copies(
    doc_stats: DataFrame,
    weights: Weights,
    share: float,
    max_copies: int,
    max_sources: int,
) -> list[_Quota]:
    sizes = dict(doc_stats.groupBy("source").sum("size").take(max_sources + 1))
    if len(sizes) > max_sources:
        raise ValueError(
            f"there are over {max_sources} sources; group them, or allow more"
        )
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(name, 0) for name in sources]
    )
    budget = Fraction(share) * sum(sizes.values())
    targets = allocate_budget(
        [sizes[source] for source in sources], source_weights, budget, max_copies
    )
    return [
        _Quota(source, sizes[source], float(target), target // max(sizes[source], 1))
        for source, target in zip(sources, targets, strict=True)
    ]


def _fit_inclusion_probabilities(
    doc_stats: DataFrame, quotas: dict[str | None, _Quota]
) -> None:
    """Set each quota's ``scale`` so that the expected sampled word count equals its remainder.

    Inclusion probabilities are capped at 1. Uncapped documents are scaled up to cover the
    shortfall, and this repeats until no more documents reach the cap.
    """
    unconverged = list(quotas.values())
    while unconverged:
        by_source = _with_quotas(doc_stats, unconverged).groupBy("source")
        sums = by_source.agg(
            expr(f"sum(IF({_INCLUSION_PROBABILITY} = 1, size, 0))"),
            expr(
                f"sum(IF({_INCLUSION_PROBABILITY} = 1, 0, CAST(size * preference AS DECIMAL(38, 12))))"
            ),
        )
        unconverged = []
        for source, capped_words, uncapped_weight in sums.collect():
            quota = quotas[source]
            scale = (
                (quota.remainder - capped_words) / float(uncapped_weight)
                if uncapped_weight
                else 0.0
            )
            if scale > quota.scale:
                quota.scale = scale
                unconverged.append(quota)


def _find_rank_cutoffs(doc_stats: DataFrame, quotas: dict[str | None, _Quota]) -> None:
    """Find each source's cutoff rank by radix selection, resolving ten bits per iteration.

    During the search, a quota's ``last_rank`` holds the leading bits resolved so far.
    """
    targets = {source: quota.remainder for source, quota in quotas.items()}
    for quota in quotas.values():
        quota.last_rank = 0
    bin_window = Window.partitionBy("source").orderBy("bin")
    shift = _RANK_BITS
    while targets:
        ranked = _with_quotas(doc_stats, [quotas[source] for source in targets])
        ranked = ranked.withColumn("rank", expr(_SAMPLING_RANK)).filter(
            f"rank >> {shift} = last_rank"
        )
        shift -= _BITS_PER_ROUND
        bins = ranked.groupBy("source", expr(f"rank >> {shift} AS bin")).agg(
            F.sum("size").alias("words"),
            F.min("rank").alias("first"),
            F.max("rank").alias("last"),
        )
        bins = _join_sources(
            bins, list(targets.items()), "source string, wanted double"
        )
        bins = bins.withColumn("before", F.sum("words").over(bin_window) - col("words"))
        cutoff_bins = bins.filter(
            "before < wanted AND wanted <= before + words"
        ).collect()
        targets = {}
        for row in cutoff_bins:
            quota, remaining_words = quotas[row.source], row.wanted - row.before
            if row.first < row.last:
                quota.last_rank, targets[row.source] = row.bin, remaining_words
            else:
                quota.last_rank = (
                    row.last if 2 * remaining_words >= row.words else row.last - 1
                )


def _with_quotas(df: DataFrame, quotas: list[_Quota]) -> DataFrame:
    return _join_sources(df, list(map(astuple, quotas)), _Quota.SCHEMA)


def _join_sources(df: DataFrame, source_rows: list[tuple], schema: str) -> DataFrame:
    lookup = create_local_dataframe(
        df.sparkSession, source_rows, schema
    ).withColumnRenamed("source", "listed")
    return df.join(broadcast(lookup), expr("source <=> listed")).drop("listed")
