"""Token counts and packed sequences match the tokenizer libraries' output for unsplit texts."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moorline.llm import queries, token_counts
from moorline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from moorline.llm.token_counts import count_tokens
from moorline.llm.tokenization import TokenizerFile
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, with_colliding_columns

WORD_BPE, BYTE_BPE, PIECES = map(
    TokenizerFile.load,
    ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"),
)
FRAGMENTS = [*" \n\t.,'aZs1é́  Σ中", "  ", "'ll", "word", "$!", "<|endoftext|>"]


def library_encoder(tokenizer_file: TokenizerFile):
    if not tokenizer_file.is_json:
        model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file.content)
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_buffer(tokenizer_file.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(
    scope="module", params=[WORD_BPE, BYTE_BPE, PIECES], ids=["word", "byte", "piece"]
)
def encoders(request):
    return request.param.encoder(), library_encoder(request.param)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_batch_encoding_matches_reference_tokenizer(encoders, texts):
    encode, reference_encode = encoders
    assert encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_counts_tokens_for_edge_case_rows(spark, tmp_path):
    encode = library_encoder(WORD_BPE)
    counts_df = count_tokens(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS)),
        WORD_BPE,
        str(tmp_path),
    )
    assert Counter(counts_df.collect()) == Counter(
        (doc_id, len((text or "").encode()), len(encode(text)), False)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert count_tokens(documents(spark, []), WORD_BPE, str(tmp_path)).isEmpty()


def test_only_distinct_cache_misses_are_encoded_and_stored(
    spark, tmp_path, monkeypatch
):
    def get_cache_hits(tokenizer: TokenizerFile, *texts: str) -> list[bool]:
        rows = sorted(
            count_tokens(
                documents(spark, enumerate(texts)), tokenizer, cache_dir
            ).collect()
        )
        encode = library_encoder(tokenizer)
        assert [row.n_tokens for row in rows] == [len(encode(text)) for text in texts]
        return [row.was_cached for row in rows]

    cache_dir = str(tmp_path)
    assert get_cache_hits(WORD_BPE, "a b", "a b", " a \n b") == [False] * 3
    assert spark.read.parquet(cache_dir).count() == 1
    assert get_cache_hits(WORD_BPE, "a\tb", "a b c") == [True, False]
    assert get_cache_hits(BYTE_BPE, "a b", " a \n b") == [False, False]
    assert spark.read.parquet(cache_dir).count() == 4

    monkeypatch.delattr(token_counts, "_encode")
    assert get_cache_hits(WORD_BPE, "a b c", "a b") == [True, True]


def test_heavily_duplicated_texts_are_encoded_once(spark):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, 'a', 'a b') AS text"
    )
    encoded_df = token_counts._encode(
        df.selectExpr("binary(text) AS digest", "text"), WORD_BPE
    )
    assert sorted(encoded_df.collect()) == [(b"a", 1), (b"a b", 2)]


def test_each_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(0), 20
    lengths = [rng.randint(1, capacity) for _ in range(300)]
    gaps: dict[int, int] = {}

    def score_placement(sequence: int, length: int) -> int:
        gap_counts = Counter(({**gaps, sequence: gaps[sequence] - length}).values())
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for length, sequence, offset in zip(
        lengths, *pack_sum_of_squares(lengths, capacity), strict=True
    ):
        scores = [
            score_placement(candidate, length)
            for candidate, gap in gaps.items()
            if gap >= length
        ]
        if scores:
            assert score_placement(sequence, length) == min(scores)
        assert offset == capacity - gaps.setdefault(sequence, capacity)
        gaps[sequence] -= length
    assert min(gaps.values()) == 0


def test_packs_every_token_once_with_high_utilization(spark):
    capacity, encode = 256, library_encoder(BYTE_BPE)
    boundary_rows = [(800 + extra, " a" * (capacity - 1 + extra)) for extra in (0, 1)]
    rows = [*((i, prose(i, i)) for i in range(150)), *boundary_rows, *EDGE_CASE_ROWS]
    expected = Counter()
    for doc_id, text in rows:
        token_ids = (*encode(text), 7)
        split_offsets = sorted({0, *range(len(token_ids), 0, -capacity)})
        spans = enumerate(itertools.pairwise(split_offsets))
        expected.update(
            (doc_id, piece, token_ids[start:end]) for piece, (start, end) in spans
        )

    pieces_df = split_into_pieces(
        with_colliding_columns(documents(spark, rows)), BYTE_BPE, capacity, end_id=7
    )
    sequences = assemble_sequences(
        pack_pieces(pieces_df, capacity, shard_pieces=1000)
    ).collect()
    actual = Counter()
    for sequence in sequences:
        token_ids = tuple(np.frombuffer(sequence.ids, "<u4").tolist())
        assert len(token_ids) == sequence.length <= capacity
        actual.update(
            (doc_id, piece, token_ids[offset : offset + length])
            for doc_id, piece, offset, length in sequence.pieces
        )
    assert actual == expected
    assert sum(sequence.length for sequence in sequences) > 0.99 * capacity * len(
        sequences
    )


def test_empty_input_produces_no_pieces(spark):
    assert pack_pieces(
        split_into_pieces(documents(spark, []), BYTE_BPE, 8, end_id=0), 8
    ).isEmpty()


def test_packing_job_returns_piece_checksums(spark, samples):
    data_dir = str(samples / "sf0.001")
    encode = library_encoder(BYTE_BPE)
    rows = queries.read_table(spark, data_dir).collect()
    tokens_by_doc = {row.doc_id: [*encode(row.text), 0] for row in rows}
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
