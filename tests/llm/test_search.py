import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    collect_sorted_rows,
    read_table_rows,
    get_max_text_by_id,
)
from tillstar.llm.jobs import similar_documents
from tillstar.llm.search import build_index, search
from tillstar.llm.wand import QueryBlock, ScoringConfig, TopKSearch, Shard


def tokenize_terms(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


class BruteForceBM25:
    def __init__(self, texts):
        self.counts = {
            doc_id: Counter(tokenize_terms(text)) for doc_id, text in texts.items()
        }
        self.holders = Counter(
            term for term_freqs in self.counts.values() for term in term_freqs
        )
        self.lengths = {
            doc_id: term_freqs.total() for doc_id, term_freqs in self.counts.items()
        }
        self.average = sum(self.lengths.values()) / len(texts)

    def idf(self, term):
        return math.log(
            1
            + (len(self.counts) - self.holders[term] + 0.5) / (self.holders[term] + 0.5)
        )

    def score(self, terms, doc_id):
        term_freqs = self.counts[doc_id]
        length_norm = 1.2 * (0.25 + 0.75 * self.lengths[doc_id] / self.average)
        matched_terms = terms & term_freqs.keys()
        return math.fsum(
            self.idf(term) * term_freqs[term] * 2.2 / (term_freqs[term] + length_norm)
            for term in matched_terms
        )

    def check(self, actual, queries, k):
        expected = []
        for query_id, text in sorted(queries.items()):
            terms = set(tokenize_terms(text))
            top_k = sorted(
                (-self.score(terms, doc_id), doc_id) for doc_id in self.counts
            )[:k]
            expected += [
                (query_id, rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(top_k, 1)
                if score
            ]
        assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
        assert [hit[3] for hit in actual] == pytest.approx(
            [hit[3] for hit in expected], rel=1e-5, abs=1e-4
        )


def test_job_matches_brute_force(spark, sample_dir):
    texts = get_max_text_by_id(read_table_rows(sample_dir))
    queries = {doc_id: text for doc_id, text in texts.items() if doc_id % 20 == 0}
    BruteForceBM25(texts).check(
        collect_sorted_rows(similar_documents(spark, sample_dir)), queries, 10
    )


def test_merges_results_exactly_across_shards_and_blocks_with_ties(spark, as_if_large):
    rng = random.Random(2)
    texts = {
        n: " ".join(rng.choices("abcdefgh", k=rng.randint(0, 6))) if n % 3 else "a b"
        for n in range(300)
    }
    docs_df = documents(spark, rng.sample(list(texts.items()), len(texts)))
    index = build_index(docs_df, shard_bytes=100)
    hits_df = search(
        index,
        docs_df.withColumnRenamed("doc_id", "query_id"),
        5,
        block_queries=120,
        shelf_shards=4,
    )
    assert index.n_shards > 8
    BruteForceBM25(texts).check(collect_sorted_rows(hits_df), texts, 5)


def test_edge_case_rows_match_brute_force(spark):
    docs_df = make_edge_case_documents(spark)
    texts = get_max_text_by_id(EDGE_CASE_ROWS)
    hits_df = search(
        build_index(docs_df), docs_df.withColumnRenamed("doc_id", "query_id"), 3
    )
    BruteForceBM25(texts).check(collect_sorted_rows(hits_df), texts, 3)


def test_returns_no_hits_without_documents_or_terms(spark):
    queries_df = documents(spark, [(1, "word"), (2, None)]).withColumnRenamed(
        "doc_id", "query_id"
    )
    for rows in ([], [(1, "...")]):
        assert (
            search(build_index(documents(spark, rows)), queries_df, 3).collect() == []
        )


@pytest.mark.parametrize(
    "scoring",
    [
        ScoringConfig(),
        ScoringConfig(block_documents=3, long_share=0),
        ScoringConfig(long_share=1),
    ],
)
def test_pruning_skips_documents_without_losing_hits(sample_dir, scoring):
    texts = get_max_text_by_id(read_table_rows(sample_dir))
    ids = np.array(list(texts))
    text_array = pa.array(texts.values())
    reference = BruteForceBM25(texts)
    queries = QueryBlock.of(ids[:10], text_array[:10])
    searcher = TopKSearch(
        queries,
        np.array([reference.idf(term) for term in queries.terms.to_pylist()]),
        reference.average,
        3,
        scoring,
    )
    for start in range(0, len(ids), 333):
        searcher.visit(
            Shard.of(ids[start : start + 333], text_array[start : start + 333])
        )
    indexed_hits = enumerate(searcher.hits().to_pylist())
    hits = [
        (hit["query_id"], i % 3 + 1, hit["doc_id"], hit["score"])
        for i, hit in indexed_hits
    ]
    reference.check(hits, {doc_id: texts[doc_id] for doc_id in ids[:10]}, 3)
    assert searcher.pivots_scored < 0.4 * 10 * len(ids)


def test_skips_posting_lists_of_terms_frequent_in_one_language():
    # Eight synthetic languages. Each word occurs in half of its language's documents, or 1/16 of the corpus.
    rng = random.Random(3)
    texts = {
        n: " ".join(f"l{n // 200}w{word}" for word in rng.sample(range(40), 20))
        for n in range(1600)
    }
    ids = np.array(list(texts))
    text_array = pa.array(texts.values())
    reference = BruteForceBM25(texts)
    queries = QueryBlock.of(ids[::7], text_array[::7])
    idf = np.array([reference.idf(term) for term in queries.terms.to_pylist()])
    searcher = TopKSearch(queries, idf, reference.average, 3, ScoringConfig())
    searcher.visit(Shard.of(ids, text_array))
    indexed_hits = enumerate(searcher.hits().to_pylist())
    hits = [
        (hit["query_id"], i % 3 + 1, hit["doc_id"], hit["score"])
        for i, hit in indexed_hits
    ]
    reference.check(hits, {doc_id: texts[doc_id] for doc_id in ids[::7]}, 3)
    assert searcher.postings_walked < 0.1 * len(ids[::7]) * 20 * 100
