"""Span deduplication removes repeated lines and passages, keeping the first occurrence."""

import random
from collections import Counter

import pytest

from moorline.llm.repeats import SpanConfig, remove_duplicate_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_colliding_columns,
    split_words,
)


def run_deduplication(
    spark, texts: list[str], config: SpanConfig = SpanConfig()
) -> list:
    df = documents(spark, enumerate(texts)).select("doc_id", "text")
    results = sorted(remove_duplicate_spans(df, config).collect())
    for row, text in zip(results, texts, strict=True):
        for start, end, word_count in reversed(row.removed):
            assert word_count == len(split_words(text[start:end]))
            text = text[:start] + text[end:]
        assert row.text == text
    return results


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_line_deduplication_matches_brute_force(request, session):
    rng = random.Random(1)
    pool = [
        prose(seed, rng.randint(3, 9), rng.choice(["aa", "cc"])) for seed in range(300)
    ]
    transforms = [
        str,
        lambda line: line.replace("a", "A"),
        lambda line: line.replace(" ", " \t"),
    ]
    texts = [
        "\n".join(
            rng.choice(transforms)(line)
            for line in rng.choices(pool, k=rng.randint(1, 5))
        )
        for _ in range(250)
    ]
    counts = Counter(
        tuple(line.lower().split()) for text in texts for line in text.splitlines()
    )
    seen, expected = set(), []
    for text in texts:
        lines, duplicates, rare = text.splitlines(keepends=True), set(), set()
        for i, line in enumerate(lines):
            key = tuple(line.lower().split())
            if key in seen:
                duplicates.add(i)
            if len(key) < 5 and counts[key] <= 2 and len(lines) > 1:
                rare.add(i)
            seen.add(key)
        removed = duplicates - {
            i for i in rare if duplicates.isdisjoint([i - 1, i + 1])
        }
        expected.append(
            "".join(line for i, line in enumerate(lines) if i not in removed)
        )
    assert [
        row.text for row in run_deduplication(request.getfixturevalue(session), texts)
    ] == expected


@pytest.mark.parametrize("partitions", [1, 2, 16])
def test_short_lines_are_counted_across_partitions(spark, partitions):
    footers = ["All rights reserved."] * 5 + ["Share"] * 3 + ["Yes."] * 2
    texts = [f"{prose(doc_id, 8)}\n{footer}" for doc_id, footer in enumerate(footers)]
    df = documents(spark, enumerate(texts)).repartition(partitions)
    actual = remove_duplicate_spans(df.union(df)).select("doc_id", "text").collect()
    expected = [
        (doc_id, text if doc_id in (0, 5, 8, 9) else f"{prose(doc_id, 8)}\n")
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(actual) == sorted(expected * 2)


def test_duplicate_document_is_emptied_regardless_of_line_length(spark):
    texts = ["ta ka", "mi\nna la", f"pa\n{prose(0, 8)}\nsa ra"]
    assert [row.text for row in run_deduplication(spark, texts * 2)] == [
        *texts,
        "",
        "",
        "",
    ]


def test_rare_short_duplicates_are_removed_when_chance_count_is_one(spark):
    texts = [f"{prose(doc_id, 8)}\nYes." for doc_id in range(2)]
    results = run_deduplication(spark, texts, SpanConfig(chance_count=1))
    assert [row.text for row in results] == [texts[0], f"{prose(1, 8)}\n"]


def test_removes_interior_of_duplicate_passage_within_line(strained):
    passages = [prose(("passage", i), 50) for i in range(40)]
    texts = [
        f"{prose(i, i % 13, 'cc')} {passages[i % 40]} {prose(-i, i % 7, 'bb')}"
        for i in range(120)
    ]
    results = run_deduplication(strained, texts)
    assert [row.text for row in results[:40]] == texts[:40]
    for row, text in zip(results[40:], texts[40:], strict=True):
        [(start, end, word_count)] = row.removed
        assert word_count >= 40 and text[start:end] in passages[row.doc_id % 40]


def test_paragraph_mode_compares_whole_paragraphs(spark):
    first, second, third = (prose(seed, 6) for seed in range(3))
    texts = [
        f"{first}\n{second}\n\n{third}",
        f"{first}\n{third}\n \n  {first} {second}\n\nend",
    ]
    results = run_deduplication(
        spark, texts, SpanConfig(line_breaks=2, passage_words=None)
    )
    assert [row.text for row in results] == [texts[0], f"{first}\n{third}\n \nend"]


def test_edge_case_rows_are_preserved_and_null_ids_rank_last(spark):
    df = with_colliding_columns(
        documents(spark, [*EDGE_CASE_ROWS, (999, prose("no id"))])
    )
    result_df = remove_duplicate_spans(df)
    assert sorted(result_df.columns) == sorted(df.columns)
    expected = [*EDGE_CASE_ROWS[:-2], (None, ""), (None, None), (999, prose("no id"))]
    assert Counter(result_df.select("doc_id", "text", "spans").collect()) == Counter(
        (*row, "mine") for row in expected
    )
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
