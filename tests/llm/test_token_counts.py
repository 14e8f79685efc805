import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    generate_text,
    collect_sorted_rows,
    read_table_rows,
)
from tillstar.llm.jobs import document_token_counts
from tillstar.llm.token_counts import count_tokens
from tillstar.llm.vocabularies import load_vocabulary

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def compute_expected_token_counts(rows, tokenizer_name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    texts = [row[1] or "" for row in rows]
    if tokenizer_name == SENTENCEPIECE_MODEL:
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    ]


def test_job_matches_unchunked_encoding(spark, sample_dir):
    expected = sorted(
        (*row, row[2] > 4096)
        for row in compute_expected_token_counts(
            read_table_rows(sample_dir), SENTENCEPIECE_MODEL
        )
    )
    assert (
        collect_sorted_rows(document_token_counts(spark, sample_dir).drop("n_chunks"))
        == expected
    )


def test_counts_tokens_for_every_edge_case_row(spark):
    actual = count_tokens(
        make_edge_case_documents(spark), load_vocabulary(SENTENCEPIECE_MODEL)
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        compute_expected_token_counts(EDGE_CASE_ROWS, SENTENCEPIECE_MODEL)
    )
    assert max(row.n_chunks for row in actual) > 10


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_counts_are_exact_and_overlap_grows_for_misaligned_chunks(spark, name):
    rng = random.Random(3)
    fragments = [
        *"ab1 \n=é▁𝔘中́",
        "  ",
        "the",
        "'ll",
        "<|endoftext|>",
        "</s>",
        "a" * 30,
        " " * 30,
        "ab" * 20,
    ]
    texts = [generate_text(0, 200), "x" + "a" * 1500, " " * 1500, "=" * 1501, "𝔘" * 700]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(300)
    ]
    rows = list(enumerate(texts))
    actual = collect_sorted_rows(
        count_tokens(
            documents(spark, rows),
            load_vocabulary(name),
            chunk_chars=101,
            overlap_chars=60,
        )
    )
    assert [row[:3] for row in actual] == compute_expected_token_counts(rows, name)
    assert actual[0][3] > 10 > actual[1][3]


def test_empty_input_produces_no_rows(spark):
    assert count_tokens(
        documents(spark, []), load_vocabulary(SENTENCEPIECE_MODEL)
    ).isEmpty()
