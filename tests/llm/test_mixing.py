"""Tests for source mixing: budget allocation and sampling to per-source targets."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from moorline.llm import queries
from moorline.llm.mixing import mix_sources, plan_mix, allocate_budget
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    with_colliding_columns,
    split_words,
)


def test_budget_above_cap_is_redistributed():
    assert allocate_budget([1, 10, 89, 0], [5, 2, 1, 5], Fraction(100), 3) == [
        3,
        30,
        67,
        0,
    ]
    assert allocate_budget([10, 10, 10], [1, 3, 0], Fraction(20), 3) == [5, 15, 0]
    assert allocate_budget([10, 20], [1, 1], Fraction(500), 3) == [30, 60]


def test_sample_is_prefix_of_pareto_order(spark):
    rng = random.Random(0)
    sizes = np.array(
        [rng.randint(1, 30) if doc_id % 100 else 900 for doc_id in range(3000)]
    )
    docs_df = documents(
        spark, [(doc_id, "a " * size, None, "web") for doc_id, size in enumerate(sizes)]
    )
    plan_df = plan_mix(docs_df, {"web": 1}, share=1.625, preference="size")
    draw_expr = (
        "(shiftrightunsigned(xxhash64(0, doc_id, text), 12) + 0.5D) / pow(2, 52)"
    )
    _, copies, draws = np.array(
        sorted(plan_df.selectExpr("doc_id", "copies", draw_expr).collect())
    ).T

    target = 0.625 * sizes.sum()
    is_small = sizes < 900
    inclusion_probs = np.minimum(
        sizes * (target - sizes[~is_small].sum()) / (sizes[is_small] ** 2).sum(), 1
    )
    assert ((inclusion_probs < 1) == is_small).all()
    order = np.argsort(draws / (1 - draws) * (1 - inclusion_probs) / inclusion_probs)
    n_sampled = np.abs(np.cumsum(sizes[order]) - target).argmin() + 1
    assert copies[order].tolist() == [2] * n_sampled + [1] * (len(sizes) - n_sampled)


def test_job_meets_source_targets_within_half_of_max_document_size(spark, sample):
    mixed_pdf = queries.source_mix(spark, sample).toPandas()
    assert (mixed_pdf["taken"] <= 3 * mixed_pdf["size"]).all()
    source_stats = mixed_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats["target"].sum() == pytest.approx(mixed_pdf["size"].sum())
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()


def test_mixing_edge_cases_is_independent_of_partitioning(spark):
    docs = [
        (*row, None, [None, "web", "books"][len(row[1] or "") % 3])
        for row in EDGE_CASE_ROWS
    ]
    docs = with_colliding_columns(
        documents(spark, [*docs, (1, "left out", None, "spam")])
    )
    weights = {None: 1, "web": 2, "books": 1}
    plan_rows = plan_mix(docs, weights).collect()
    assert len(plan_rows) == len(EDGE_CASE_ROWS) + 1
    for row in plan_rows:
        assert (row.size, row.draw) == (len(split_words(row.text)), "mine")
        assert row.copies <= (3 if row.size and row.source != "spam" else 0)
    mixed_df = mix_sources(docs.repartition(3), weights)
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, row.text) for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(mixed_df.select("doc_id", "text").collect()) == expected


def test_empty_input_returns_no_rows_and_too_many_sources_raises(spark):
    assert mix_sources(documents(spark, []), queries.tiered_weights).isEmpty()
    with pytest.raises(ValueError, match="over 1 sources"):
        plan_mix(
            documents(spark, [(1, "a", None, "x"), (2, "a", None, "y")]),
            {},
            max_sources=1,
        )
