from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    generate_text,
    collect_sorted_rows,
    run_sql_query,
    get_max_text_by_id,
)
from tillstar.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_hash_directory,
)
from tillstar.llm.jobs import exact_duplicate_groups
from tillstar.llm.sql import EXACT_DUPLICATE_GROUPS


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in get_max_text_by_id(rows).items():
        groups[b"".join(text.encode().split())].append((-len(text), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(normalized_text).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for _, doc_id in group
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(
        exact_duplicate_groups(spark, sample_dir)
    ) == run_sql_query(sample_dir, EXACT_DUPLICATE_GROUPS)


def test_edge_cases_match_brute_force(spark):
    assert collect_sorted_rows(
        find_exact_duplicates(make_edge_case_documents(spark)).drop("bucket", "link")
    ) == brute_force_exact_dedup(EDGE_CASE_ROWS)


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tillstar.llm.corpus.BROADCAST_IDS", -1)
    rows = [
        (n, " " * (n % 4) + generate_text(n % 60 if n % 3 else 0, 5))
        for n in range(300)
    ]
    actual = collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows), bucket_capacity=2, key_bits=4)
    )
    assert [row[:5] for row in actual] == brute_force_exact_dedup(rows)
    assert len({bucket for *_, bucket, _ in actual}) > 4
    assert max(link for *_, link in actual) > 1


@pytest.mark.parametrize(
    "keys, depth, buckets",
    [
        ([3, 200], 0, {(0, 0): 1}),
        (
            [0b0000_0001, 0b0000_0010, 0b0010_0000, 0b1100_0000],
            3,
            {(0, 3): 1, (1, 3): 1, (2, 2): 2, (4, 1): 4},
        ),
    ],
)
def test_hash_directory_doubles_but_splits_only_overflowing_buckets(
    spark, keys, depth, buckets
):
    directory = build_hash_directory(
        spark.createDataFrame(zip(keys), "key bigint"), key_bits=8, bucket_capacity=2
    )
    slots = collect_sorted_rows(directory.slots)
    assert directory.depth == depth
    assert [slot for slot, *_ in slots] == list(range(2**depth))
    assert Counter(row[1:] for row in slots) == buckets


def test_drop_duplicates_preserves_schema_and_null_id_rows(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [-9, 1, 5, 6, 7, 8, 10, None, None]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
