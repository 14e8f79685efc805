from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import test_exact_dedup, test_minhash
from tests.llm.test_mixing import compute_expected_targets, count_words_by_source
from tests.llm.test_packing import validate_and_group_sequences, compute_expected_pieces
from tests.llm.texts import make_edge_case_documents, documents, read_table_rows
from tillstar.llm.corpus import read_corpus_table
from tillstar.sources.scratch import materialize

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda session, docs_df, data_dir: stage_inputs.append(docs_df) or stage(
            session, docs_df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in STAGES.items()],
    )
    pieces = corpus_pipeline.run(spark, sample_dir).collect()
    assert all(
        df.dtypes == read_corpus_table(spark, sample_dir, "documents").dtypes
        for df in stage_inputs
    )
    filtered, exact_deduped, near_deduped, mixed = (
        sorted(map(tuple, df.collect())) for df in stage_inputs[1:]
    )

    filtered_ids = {row[0] for row in filtered}
    assert set(filtered) < set(read_table_rows(sample_dir))
    assert (
        sum(
            (doc_id in filtered_ids) != quality
            for doc_id, quality, _ in read_table_rows(sample_dir, "labels")
        )
        <= 4
    )
    assert exact_deduped == [
        row
        for row, result in zip(
            filtered, test_exact_dedup.brute_force_exact_dedup(filtered)
        )
        if result[3]
    ]
    assert near_deduped == [
        row
        for row, result in zip(
            exact_deduped, test_minhash.brute_force_near_dedup(exact_deduped, 5, 80)
        )
        if result[3]
    ]
    assert len(filtered) > len(exact_deduped) > len(near_deduped)
    assert count_words_by_source(mixed) == pytest.approx(
        compute_expected_targets(count_words_by_source(near_deduped)), abs=0.5
    )
    assert Counter(
        (*piece[:3], piece.ids) for piece in pieces
    ) == compute_expected_pieces(mixed, 2048)
    validate_and_group_sequences(pieces, 2048)


@pytest.mark.parametrize(
    "stage, present, absent",
    [
        ("quality", {1, 2, None}, set()),
        ("near_dedup", {1, 3, 4, 5, 6, 10, None}, {2, 7}),
        ("mix", {1, 2}, {3, 4, None}),
    ],
)
def test_stages_handle_edge_case_rows(spark, sample_dir, stage, present, absent):
    docs_df = make_edge_case_documents(spark)
    result_df = STAGES[stage](spark, docs_df, sample_dir)
    doc_ids = {row.doc_id for row in result_df.collect()}
    assert (
        result_df.dtypes == docs_df.dtypes
        and present <= doc_ids
        and not absent & doc_ids
    )


def test_empty_input_produces_no_sequences(spark, sample_dir):
    df = documents(spark, [])
    for stage in STAGES.values():
        df = materialize(stage(spark, df, sample_dir))
    assert df.isEmpty() and "sequence_id" in df.columns
