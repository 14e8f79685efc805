import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    generate_text,
    collect_sorted_rows,
    run_sql_query,
    get_max_text_by_id,
)
from tillstar.llm.jobs import near_duplicate_groups
from tillstar.llm.minhash import MinHashConfig, MinMaxHasher, find_near_duplicates
from tillstar.llm.shingles import build_shingle_sets, find_component_roots
from tillstar.llm.sql import NEAR_DUPLICATE_GROUPS


def get_shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_dedup(rows, width, threshold_percent):
    shingle_sets = {
        doc_id: get_shingles(text, width)
        for doc_id, text in get_max_text_by_id(rows).items()
    }
    root_by_id = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold_percent * len(shingle_sets[left] | shingle_sets[right]):
            min_root, max_root = sorted([root_by_id[left], root_by_id[right]])
            root_by_id = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in root_by_id.items()
            }
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            root_by_id[doc_id],
            doc_id == root_by_id[doc_id],
        )
        for doc_id in shingle_sets
    ]


def mutate_text(text, num_changes, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def test_job_matches_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(
        near_duplicate_groups(spark, sample_dir)
    ) == run_sql_query(sample_dir, NEAR_DUPLICATE_GROUPS)


def test_edge_cases_match_brute_force(spark):
    assert collect_sorted_rows(
        find_near_duplicates(make_edge_case_documents(spark))
    ) == brute_force_near_dedup(EDGE_CASE_ROWS, 5, 80)


def test_splitting_large_bucket_into_tiles_loses_no_matches(spark, as_if_large):
    rng = random.Random(1)
    template = generate_text(0, 200)
    texts = [mutate_text(template, rng.randint(0, 14), rng) for _ in range(120)]
    texts += [mutate_text(text, rng.randint(0, 6), rng) for text in texts[:50]]
    chain = [generate_text(1, 100)]
    while len(chain) < 20:
        chain.append(mutate_text(chain[-1], 2, rng))
    rows = list(enumerate(rng.sample(texts + chain, len(texts + chain))))
    config = MinHashConfig(3, 85, chunk_documents=8)
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), config)
    ) == brute_force_near_dedup(rows, 3, 85)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé  \t\n\x1c", max_size=20), min_size=1, max_size=8),
    st.integers(1, 5),
    st.integers(1, 100),
)
def test_connected_components_within_tile_match_brute_force(
    texts, width, threshold_percent
):
    shingle_sets = build_shingle_sets(pa.array(texts), width)
    expected = brute_force_near_dedup(enumerate(texts), width, threshold_percent)
    assert [len(shingles) for shingles in shingle_sets] == [
        size for _, size, _, _ in expected
    ]
    if non_empty_indices := [
        i for i, shingles in enumerate(shingle_sets) if len(shingles)
    ]:
        roots = find_component_roots(
            [shingle_sets[i] for i in non_empty_indices], threshold_percent
        )
        assert [non_empty_indices[root] for root in roots] == [
            expected[i][2] for i in non_empty_indices
        ]


@pytest.mark.parametrize("common, linked", [(85, True), (84, False)])
def test_similarity_threshold_is_inclusive(common, linked):
    roots = find_component_roots(
        [np.arange(100, dtype=np.uint64), np.arange(common, dtype=np.uint64)], 85
    )
    assert (roots[1] == 0) == linked


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    estimates = []
    for seed in range(3000):
        shingles = np.random.default_rng(10_000 + seed).integers(
            0, 1 << 64, 4, np.uint64
        )
        hasher = MinMaxHasher(permutations=16, seed=seed)
        estimates.append(
            np.mean(hasher.signature(shingles[:3]) == hasher.signature(shingles[1:]))
        )
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.8 * (0.5 * 0.5 / 32)
