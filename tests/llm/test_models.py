"""Tests for the language, toxicity and quality models on held-out texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from moorline.llm import queries
from moorline.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from moorline.llm.quality_model import (
    fit_quality_model,
    fit_word_vectors,
    score_quality,
    token_buckets,
)
from moorline.llm.toxicity import (
    fit_severity_model,
    binary_labels_to_grades,
    grade_toxicity,
)
from moorline.llm.training import (
    Sample,
    SampleLimits,
    fit_temperature,
    sample_labelled,
    sigmoid,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    prose,
    with_colliding_columns,
)
from tests.rows import table, values

EMPTY_SAMPLE = Sample(pa.array([], pa.string()), np.array([]), np.array([]))

# Invented insults, indexed by toxicity grade (0 to 3).
INSULTS = ["", "Grumblewit", "snarkfop", "vexbrute"]


def make_sample(texts: list[str], labels: list[int]) -> Sample:
    return Sample(pa.array(texts), np.array(labels), np.ones(len(labels)))


def make_toxic_text(seed: int, grade: int) -> str:
    return f"{prose(seed, 30)} {INSULTS[grade]}, {prose(-seed, 20)}"


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = [
        (doc_id, prose(doc_id), "rare" if doc_id < 5 else "common")
        for doc_id in range(400)
    ]
    docs = documents(spark, [*docs, *docs[:50], *EDGE_CASE_ROWS])
    sample = sample_labelled(docs, "lang", SampleLimits(rows=60))
    assert Counter(sample.labels) == {"rare": 5, "common": 55}
    assert sample.weights.sum() == pytest.approx(400)

    labels_df = docs.selectExpr("doc_id", "lang AS label")
    capped_texts = sample_labelled(
        docs.repartition(3), labels_df, SampleLimits(text_bytes=4000)
    ).texts
    assert 3500 < sum(map(len, capped_texts.to_pylist())) <= 4000
    assert capped_texts == sample.texts[: len(capped_texts)]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < sigmoid(true_logits)).astype(int)
    logits = np.column_stack([np.zeros(5000), 3 * true_logits])
    assert fit_temperature(logits, labels, np.ones(5000))[0] == pytest.approx(
        3, rel=0.1
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (doc_id, prose(doc_id, 40, lang), lang)
        for doc_id in range(40)
        for lang in SYLLABLES
    ]
    return fit_language_model(
        with_colliding_columns(
            documents(spark, [*rows, (0, "123", "dd"), *EDGE_CASE_ROWS])
        )
    )


def test_identifies_short_texts_and_rejects_unknown_scripts(spark, languages):
    rows = [
        (doc_id, prose(-doc_id, 3, lang).upper(), lang)
        for doc_id in range(1, 30)
        for lang in SYLLABLES
    ]
    result = identify_language(documents(spark, rows), languages).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in result)
    mixed_script_df = documents(spark, [(1, "这是一段没有学过的文字"), (2, prose(0))])
    assert values(drop_unidentified(mixed_script_df, languages), "doc_id") == [2]


def test_language_is_undetermined_for_texts_without_letters(spark, languages):
    result = identify_language(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS)), languages
    ).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_language_is_undetermined_without_training_labels(spark):
    model = fit_language_model(documents(spark, []))
    assert values(
        identify_language(documents(spark, [(1, "ta")]), model), "lang_pred"
    ) == ["und"]
    assert identify_language(documents(spark, []), model).isEmpty()


def test_predicts_ordinal_toxicity_grades_even_for_long_text(spark):
    grades = [0] * 300 + [1, 2, 3] * 30
    model = fit_severity_model(
        make_sample([make_toxic_text(*args) for args in enumerate(grades)], grades)
    )
    assert (np.diff(model.thresholds) > 0).all()
    held_out_rows = [
        (grade, make_toxic_text(1000 + grade, grade)) for grade in range(4)
    ]
    long_toxic_row = (4, f"{prose('long', 120_000)} VEXBRUTE!")
    result_df = grade_toxicity(
        with_colliding_columns(
            documents(spark, [*held_out_rows, long_toxic_row, *EDGE_CASE_ROWS])
        ),
        model,
    )
    for row in result_df.collect():
        grade = {1: 1, 2: 2, 3: 3, 4: 3}.get(row.doc_id, 0)
        assert (row.grade, row.toxic) == (grade, grade > 0)
        assert row.expected_severity == pytest.approx(grade, abs=0.2)


def test_binary_labels_map_to_grades_by_toxic_term_count():
    counts = [0] * 200 + [1, 3, 9] * 15
    texts = [prose(seed) + " snarkfop" * count for seed, count in enumerate(counts)]
    graded_sample = binary_labels_to_grades(
        make_sample(texts, [count > 0 for count in counts])
    )
    assert graded_sample.labels.tolist() == [0] * 200 + [1, 2, 3] * 15


@pytest.mark.parametrize("sample", [EMPTY_SAMPLE, make_sample(["ta"], [0])])
def test_predicts_non_toxic_without_toxic_training_examples(spark, sample):
    model = fit_severity_model(binary_labels_to_grades(sample))
    result_df = grade_toxicity(documents(spark, [(1, "vexbrute")]), model)
    assert values(result_df, "expected_severity", "toxic") == [(0, False)]
    assert grade_toxicity(documents(spark, []), model).isEmpty()


def test_words_in_similar_contexts_get_similar_vectors(spark):
    texts = [f"the {pet} sleeps" for pet in ("cat", "dog")] + [
        "prices rose sharply",
        prose(0, 200),
    ]
    docs_df = documents(spark, enumerate(texts * 3))
    vectors = fit_word_vectors(docs_df)
    cat, dog, rose = vectors[token_buckets(pa.array(["cat dog rose"]), len(vectors))[0]]
    assert cat @ dog > 0.4 > cat @ rose
    assert (vectors == fit_word_vectors(docs_df.coalesce(1))).all()


def test_quality_model_detects_low_quality_text_and_scores_edge_cases(spark):
    def make_text(doc_id: int) -> str:
        words = prose(doc_id, random.Random(doc_id).randint(20, 90)).split()
        repeated_words = [word for word in words[:9] for _ in range(8)]
        return [
            " ".join(words),
            " ".join(words),
            "$$$ ".join(words),
            " ".join(repeated_words),
        ][doc_id % 4]

    docs_df = with_colliding_columns(
        documents(
            spark,
            [*((doc_id, make_text(doc_id)) for doc_id in range(300)), *EDGE_CASE_ROWS],
        )
    )
    sample = make_sample(
        list(map(make_text, range(200))), [int(doc_id % 4 < 2) for doc_id in range(200)]
    )
    result = score_quality(
        docs_df, fit_quality_model(sample, fit_word_vectors(docs_df))
    ).collect()
    assert len(result) == 300 + len(EDGE_CASE_ROWS)
    for row in result:
        assert 0 <= row.score <= bool((row.text or "").strip())
        if row.doc_id in range(200, 300):
            assert (row.score >= 0.7) == (row.doc_id % 4 < 2)


def test_quality_score_is_neutral_without_training_labels(spark):
    empty_df = documents(spark, [])
    labels_df = table(spark, [{"doc_id": 1}], "doc_id long, label int")
    sample = sample_labelled(documents(spark, [(1, "ta")]), labels_df, SampleLimits())
    model = fit_quality_model(sample, fit_word_vectors(empty_df))
    assert values(score_quality(documents(spark, [(1, "ta")]), model), "score") == [0.5]
    assert score_quality(empty_df, model).isEmpty()


@pytest.mark.parametrize(
    ("job", "truth", "is_right"),
    [
        (queries.language_id, "documents", "lang_pred = lang AND NOT rejected"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_job_accuracy_on_held_out_documents(spark, sample, job, truth, is_right):
    held_out_df = job(spark, sample).where("held_out")
    labelled_df = held_out_df.join(queries.read_table(spark, sample, truth), "doc_id")
    assert labelled_df.selectExpr(f"avg(int({is_right}))").first()[0] > 0.95


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    docs_df = queries.read_table(spark, data_dir)
    labels_df = queries.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS label"
    )
    sample = sample_labelled(docs_df, labels_df.where("doc_id % 4 > 0"), SampleLimits())
    held_out_df = docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    graded_pdf = grade_toxicity(
        held_out_df, fit_severity_model(binary_labels_to_grades(sample))
    ).toPandas()
    false_positive_rate, recall = graded_pdf.groupby("label")["toxic"].mean()
    assert false_positive_rate < 0.01 and recall > 0.8
