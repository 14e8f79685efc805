from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    generate_text,
    collect_sorted_rows,
    read_table_rows,
    get_max_text_by_id,
)
from tillstar.llm.jobs import source_mix, build_default_mix
from tillstar.llm.mixing import (
    DataMixture,
    mix_sources,
    build_mixed_documents,
    permute_index,
    allocate_shard_slots,
)


def count_words(text):
    return len((text or "").encode().split())


def compute_expected_targets(sizes):
    """Allocate words by cyclic weights 1, 2, 3, cap each source at three times its size and redistribute the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: float(words_per_weight * weight)
                for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def count_words_by_source(rows):
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += count_words(text)
    return sizes


def test_job_meets_source_targets_to_nearest_word(spark, sample_dir):
    rows = read_table_rows(sample_dir)
    actual = source_mix(spark, sample_dir).collect()
    sizes = count_words_by_source(rows)
    sampled_word_counts = Counter()
    targets = compute_expected_targets(sizes)
    assert sorted(row[:3] for row in actual) == sorted(
        (row[0], count_words(row[1]), sizes[row[3]]) for row in rows
    )
    for row in actual:
        sampled_word_counts[row.source] += row.taken
        assert (
            row.target == pytest.approx(targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
    assert sampled_word_counts == pytest.approx(targets, abs=0.5)


def test_edge_case_word_counts_meet_capped_targets(spark):
    docs = make_edge_case_documents(spark)
    texts = get_max_text_by_id(EDGE_CASE_ROWS)
    mixed = build_mixed_documents(docs, build_default_mix(docs))
    actual = mixed.collect()
    sizes = count_words_by_source(
        {row for row in EDGE_CASE_ROWS if texts.get(row[0]) == (row[1] or "")}
    )
    assert mixed.dtypes == docs.dtypes
    assert count_words_by_source(actual) == pytest.approx(
        compute_expected_targets(sizes), abs=0.5
    )
    assert [row.text for row in actual if row.doc_id == 2] == [texts[2]] * 3
    assert all(
        Counter(row.text.split()) <= Counter(texts[row.doc_id].split())
        for row in actual
    )


def test_adjacent_spans_are_merged_and_gaps_start_new_rows(spark):
    text = " a b\nc d e f g h"
    spans = [(1, 0, 0, 4), (1, 0, 4, 4), (1, 1, 6, 2), (1, 1, 0, 2), (1, 1, 2, 2)]
    mix = DataMixture(
        spark.createDataFrame([(1, 8)], "doc_id bigint, size bigint"),
        spark.createDataFrame(
            spans, "doc_id bigint, epoch bigint, start bigint, length bigint"
        ),
    )
    mixed = build_mixed_documents(documents(spark, [(1, text)]), mix)
    assert collect_sorted_rows(mixed.select("doc_id", "text")) == [
        (1, text),
        (1, "a b\nc d "),
        (1, "g h"),
    ]


def test_shards_are_full_ordered_by_epoch_and_independent_of_partitioning(
    spark, configure
):
    rows = [
        (n, generate_text(n, n % 23), None, "hot" if n % 3 else f"s{n % 4}")
        for n in range(300)
    ]

    def sample_spans(docs):
        weight = F.when(F.col("source") != "s0", 1)
        return collect_sorted_rows(
            mix_sources(docs, weight, share=1.5, block_tokens=8, shard_blocks=16).spans
        )

    spans = sample_spans(documents(spark, rows))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sample_spans(documents(spark, reversed(rows))) == spans

    slot_sizes = Counter()
    shard_epochs_by_source = defaultdict(set)
    token_counts = Counter()
    for shard, slot, offset, doc_id, start, length, epoch in spans:
        assert (
            offset == slot_sizes[shard, slot]
            and offset + length <= 8
            and start + length <= doc_id % 23
        )
        slot_sizes[shard, slot] += length
        shard_epochs_by_source[rows[doc_id][3]].add((shard, epoch))
        token_counts.update(
            (doc_id, epoch, token) for token in range(start, start + length)
        )
    assert list(slot_sizes) == [divmod(i, 16) for i in range(len(slot_sizes))]
    assert set(token_counts.values()) == {1} and "s0" not in shard_epochs_by_source
    assert all(
        sorted(shard_epochs) == sorted(shard_epochs, key=lambda pair: pair[::-1])
        for shard_epochs in shard_epochs_by_source.values()
    )


def test_shard_counts_have_multinomial_variance_and_sum_to_quota(spark):
    quotas = spark.createDataFrame(
        [(1, 10_000), (2, 30_000)], "source_number bigint, draws bigint"
    )
    counts = [
        slots
        for source, _, slots in collect_sorted_rows(
            allocate_shard_slots(quotas, shard_blocks=100, seed=0)
        )
        if source == 1
    ]
    assert sum(counts) == 10_000
    assert np.var(counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.25)


def test_permutations_are_key_dependent_bijections(spark):
    sizes = spark.createDataFrame(
        product((1, 2, 7, 64, 101), (1, 2)), "size bigint, key int"
    )
    permutation_col = F.transform(
        F.expr("sequence(0, size - 1)"),
        lambda index: permute_index(index, F.col("size"), F.col("key")),
    )
    permutations = {
        (size, key): indices
        for size, key, indices in sizes.withColumn("places", permutation_col).collect()
    }
    assert all(
        sorted(indices) == list(range(size))
        for (size, _), indices in permutations.items()
    )
    assert list(range(101)) != permutations[101, 1] != permutations[101, 2]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    mix = build_default_mix(documents(spark, rows))
    assert mix.spans.isEmpty()
    assert collect_sorted_rows(mix.documents) == [(1, None, 0, 0, 0.0)] * len(rows)
