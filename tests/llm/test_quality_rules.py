"""Tests for text statistics against brute force, and for rule ordering and short-circuiting."""

import random
from collections import Counter

from moorline.llm import queries
from moorline.llm.quality_rules import (
    BASE_RULES,
    STYLE_RULES,
    Rule,
    CascadeStep,
    apply_cascade,
    plan_cascade,
    text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_colliding_columns,
    split_words,
)
from tests.rows import values

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force(text: str | None) -> tuple[int, ...]:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(5)}),
    )


def test_statistics_match_brute_force(spark):
    rng, fragments = random.Random(0), ["a ", "b ", "a\n", "\n", "#😀| ", " \r"]
    repetitive_rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(120)]
    rows = [
        *repetitive_rows,
        (200, "a " * 5),
        (201, "a " * 6),
        (202, "a b " * 50_000),
        *EDGE_CASE_ROWS,
    ]
    result_df = text_statistics(with_colliding_columns(documents(spark, rows))).select(
        "doc_id", *COUNTS
    )
    assert Counter(result_df.collect()) == Counter(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_matching_text_regardless_of_order(spark):
    text_by_rule = {
        None: prose("clean"),
        "few_words": None,
        "repeated_phrases": f"{prose(1)} " * 2,
        "many_symbols": prose(2).replace(" ", " | "),
        "mostly_capitals": prose(3).upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1050))),
        "unbroken_strings": f"{prose(4)} {'x' * 900}",
        "repeated_lines": "\nta\n".join(prose(line, 9) for line in range(9)),
    }
    docs_df = with_colliding_columns(documents(spark, enumerate(text_by_rule.values())))
    steps = plan_cascade(docs_df, [*BASE_RULES, *STYLE_RULES])
    for order in (steps, steps[::-1]):
        result = values(
            apply_cascade(docs_df, order), "rejected_by", "text", "kept", by="doc_id"
        )
        assert result == [
            (name, text, name is None) for name, text in text_by_rule.items()
        ]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    slow_predicate = "length(sha2(repeat(text, 5000), 512)) > 0"
    rules = [
        Rule("costly", f"{slow_predicate} AND doc_id % 10 < 9"),
        Rule("covered", "doc_id % 100 = 0"),
        Rule("cheap", "doc_id % 10 < 7"),
    ]
    steps = plan_cascade(documents(spark, [(i, prose(i)) for i in range(300)]), rules)
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("cheap", 0.7),
        ("costly", 2 / 3),
        ("covered", 0),
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    conditions = {
        "unknown": "NULL",
        "all": "length(text) >= 0",
        "never": "raise_error(text)",
    }
    rules = [Rule(name, condition) for name, condition in conditions.items()]
    result_df = apply_cascade(
        documents(spark, EDGE_CASE_ROWS), [CascadeStep(rule, 1, 1) for rule in rules]
    )
    assert values(result_df, "rejected_by") == ["all"] * len(EDGE_CASE_ROWS)


def test_empty_input_preserves_rule_order(spark):
    steps = plan_cascade(documents(spark, []), STYLE_RULES)
    assert tuple(step.rule for step in steps) == STYLE_RULES
    assert apply_cascade(documents(spark, []), steps).isEmpty()


def test_job_avoids_python_udfs_and_shuffles_and_keeps_high_quality_documents(
    spark, sample, capsys
):
    result_df = queries.quality_rules(spark, sample)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    labelled_rows = result_df.join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    ).collect()
    assert not any(row.kept for row in labelled_rows if row.base_failed)
    assert sum(row.kept == row.quality for row in labelled_rows) > 0.95 * len(
        labelled_rows
    )
