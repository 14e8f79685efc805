import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tillstar.llm.jobs import packed_sequences, tokenize_default_pieces
from tillstar.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tillstar.llm.patterns import (
    best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_packing,
)
from tillstar.llm.vocabularies import BatchEncoder, load_vocabulary
from tillstar.params import ParameterError


def encode_with_reference_tokenizer(texts, tokenizer_name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def compute_expected_pieces(rows, capacity, tokenizer_name="word_bpe_49k.json"):
    return Counter(
        (
            row[0],
            start // capacity,
            start,
            np.array([*ids, 0][start : start + capacity], "<u4").tobytes(),
        )
        for row, ids in zip(
            rows,
            encode_with_reference_tokenizer([row[1] for row in rows], tokenizer_name),
        )
        for start in range(0, len(ids) + 1, capacity)
    )


def validate_and_group_sequences(pieces, capacity):
    """Group pieces by sequence ID, asserting that no sequence has gaps or overlaps or exceeds ``capacity``."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, end = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def test_job_packs_reference_token_ids_with_minimal_padding(spark, sample_dir):
    pieces = packed_sequences(spark, sample_dir).collect()
    encoded = compute_expected_pieces(read_table_rows(sample_dir), 2048)
    expected = {
        (*piece_key, len(ids) // 4, zlib.crc32(ids)) for *piece_key, ids in encoded
    }
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert (
        len(validate_and_group_sequences(pieces, 2048))
        <= sum(piece.length for piece in pieces) / 2048 + 2
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packed_sequences(spark, name):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_edge_case_documents(spark),
            load_vocabulary(name),
            capacity=512,
            end_id=0,
        ),
        512,
    )
    pieces = packed_df.collect()
    assert Counter(
        (*piece[:3], piece.ids) for piece in pieces
    ) == compute_expected_pieces(EDGE_CASE_ROWS, 512, name)
    expected = {
        key: b"".join(piece.ids for piece in sequence)
        for key, sequence in validate_and_group_sequences(pieces, 512).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_packs_every_duplicate_row_when_lengths_are_skewed(spark, as_if_large):
    pieces_df = with_conflicting_columns(spark.range(900)).drop("length", "piece")
    pieces_df = pieces_df.selectExpr(
        "1 AS doc_id", "0 AS piece", "IF(id < 600, 3, 4) AS length", "*"
    ).drop("id")
    packed_rows = pack_pieces(pieces_df, 10).collect()
    assert (
        len(packed_rows) == 900
        and len(validate_and_group_sequences(packed_rows, 10)) == 300
    )


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack_pieces(tokenize_default_pieces(documents(spark, [])), 2048).isEmpty()
    pieces_df = spark.createDataFrame(
        [(1, 0, 11), (2, 0, None), (3, 0, 3)], "doc_id bigint, piece int, length int"
    )
    with pytest.raises(ParameterError, match="2 pieces"):
        pack_pieces(pieces_df, 10)


@pytest.fixture(scope="module")
def word_encoders():
    vocabulary = load_vocabulary("word_bpe_49k.json")
    return BatchEncoder(vocabulary), vocabulary.tokenizer()


TEXT_FRAGMENTS = [
    *"aAJsÉßΣİ1.,!'<| \n\x1c\x85 ́̌中",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
]
TEXT_STRATEGY = (
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text()
)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(word_encoders, texts):
    encoder, tokenizer = word_encoders
    chunks = [pa.array(texts[start : start + 2]) for start in range(0, len(texts), 2)]
    actual = [ids.tolist() for rows in encoder.encode(chunks) for ids in rows]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_packing_plan_matches_length_histogram(counts):
    planned_counts = Counter()
    for pattern, n_sequences in plan_packing(np.array([0, *counts])).items():
        assert (
            0 < sum(length * n_pieces for length, n_pieces in pattern) <= len(counts)
            and n_sequences > 0
        )
        for length, n_pieces in pattern:
            planned_counts[length] += n_pieces * n_sequences
    assert planned_counts == Counter(dict(enumerate(counts, 1)))


def test_least_squares_finds_a_perfect_packing_that_best_fit_misses():
    histogram = np.bincount(
        [51, 26, 23] * 600 + [40, 31, 29] * 300 + [35, 35, 30] * 200, minlength=101
    )
    patterns = enumerate_full_patterns(histogram)
    repeat_counts = fit_repeat_counts(patterns, histogram)
    assert repeat_counts.min() >= 0
    assert np.bincount(patterns.ravel(), repeat_counts.repeat(3), 101)[
        1:
    ] == pytest.approx(histogram[1:], abs=0.2)
    assert (
        plan_packing(histogram).total()
        == 1100
        < best_fit_decreasing(histogram.tolist()).total()
    )


def test_packs_short_pieces_with_long_pieces_instead_of_separate_exact_fits():
    assert (
        plan_packing(np.bincount([55] * 100 + [30, 33, 37] * 30, minlength=101)).total()
        == 100
    )
