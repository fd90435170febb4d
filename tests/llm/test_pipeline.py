"""End-to-end tests that each corpus pipeline stage passes its output to the next."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from moorline.llm.tokenization import TokenizerFile
from moorline.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    prose,
    with_colliding_columns,
)


def test_stages_apply_in_sequence(spark):
    footer = prose("footer", 12)
    languages = ["aa", "bb"] * 20
    bodies = [prose(i, 200, lang) for i, lang in enumerate(languages)]
    rows = [(i, f"{bodies[i]}\n{footer}", languages[i], f"s{i % 3}") for i in range(40)]
    rows += [
        (50, replace_words(rows[3][1], 1, 0), "bb", "s0"),
        (51, footer, "aa", None),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    input_dtypes, stage_outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""), name)
        stage_outputs[name] = docs_df.collect()
    ids = {
        name: Counter(row.doc_id for row in output)
        for name, output in stage_outputs.items()
    }

    assert ids["language_id"].keys() >= {*range(40), 50, 51, 905, 907, 908, None}
    assert ids["language_id"].keys().isdisjoint(range(900, 904))
    assert ids["language_id"] - ids["near_dedup"] == {50: 1, 907: 1}
    assert ids["near_dedup"] - ids["substring_dedup"] == {51: 1}
    assert [
        row.doc_id for row in stage_outputs["substring_dedup"] if footer in row.text
    ] == [0]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["substring_dedup"])
    assert ids["mixing"][0] == 3

    tokenizer = Tokenizer.from_buffer(TokenizerFile.load("byte_bpe_50k.json").content)
    chunks = [
        np.frombuffer(row.ids, "<u4")
        for row in stage_outputs["packing"]
        if row.doc_id == 1
    ]
    assert [tokenizer.decode(chunk[:-1]) for chunk in chunks] == [f"{bodies[1]}\n"] * 3


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
