"""Inverted index shards and a vectorized block-max WAND search over them (Ding and Suel, 2011).

A posting's *impact* is its full BM25 contribution in fixed point, so scores are integer sums and identical documents
tie exactly, regardless of which shard they are in.

A query's short posting lists are scanned in full. Its long lists only contribute their maximum impact for each block
of documents. This gives every document an upper bound, and the *pivots* are the documents whose bound reaches the
threshold, the query's k-th best score so far. Only pivots are looked up in the long lists. Those with the highest
bounds are scored first, each round raises the threshold, and the threshold carries over to the next shard.

Documents with similar vocabulary and length form a *segment*, and lists are classified as long or short per segment.
Bounds are computed in batches of queries with similar vocabulary, so a segment in another language adds little cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    iter_chunk_bounds,
    concat_ranges,
    split_and_encode_words,
)

IMPACT_SCALE = 1 << 20
WORDS_PER_CHUNK = 100_000
POSTINGS_PER_CHUNK = 50_000
QUERIES_PER_BATCH = 256

# Texts are clustered by which of the most frequent terms they contain.
CLUSTERING_TERMS = 512
CLUSTERING_ITERATIONS = 8
MAX_CLUSTERS = 8
TEXTS_PER_CLUSTER = 200

# Block bounds are summed in float32, so they are inflated by this fraction per term to remain valid upper bounds.
ROUNDING_ERROR_PER_TERM = 2.0**-22


@dataclass(frozen=True)
class ScoringConfig:
    """BM25 parameters ``k1`` and ``b``, plus pruning settings that do not affect the results.

    A block holds ``block_documents`` documents of a segment, or fewer if they would exceed ``block_length`` times the
    mean length. Long documents, which score highest, therefore get the tightest bounds. A posting list is long in a
    segment if the geometric mean of its postings per segment block and per shard document exceeds ``long_share``.
    """

    k1: float = 1.2
    b: float = 0.75
    block_documents: int = 4
    long_share: float = 0.04
    block_length: float = 1.0


def count_terms(texts: pa.Array) -> tuple[RaggedArray, np.ndarray, pa.Array]:
    """Return each text's distinct term ids, the corresponding term frequencies, and the term dictionary.

    A term is a lowercased run of letters, marks and digits.
    """
    words, parts, terms = split_and_encode_words(texts, _normalize_terms)
    term_ids, frequencies, sizes = [], [], []
    for start, end in iter_chunk_bounds(words.sizes, WORDS_PER_CHUNK):
        chunk_terms = words.rows(start, end).expanded(parts)
        pairs, counts = np.unique(
            chunk_terms.row_numbers << 32 | chunk_terms.values, return_counts=True
        )
        term_ids.append(pairs.astype(np.int32))
        frequencies.append(counts.astype(np.int32))
        sizes.append(np.bincount(pairs >> 32, minlength=end - start))
    return (
        RaggedArray(np.concatenate(term_ids), sizes_to_offsets(np.concatenate(sizes))),
        np.concatenate(frequencies),
        terms,
    )


def _normalize_terms(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}\p{N}]+", " ")


def cluster_by_vocabulary(term_ids: RaggedArray) -> np.ndarray:
    """Assign each text a cluster from its distinct term ids, using spherical k-means on the most frequent terms."""
    doc_freqs = np.bincount(term_ids.values)
    n_texts = len(term_ids.sizes)
    top_terms = np.argsort(-doc_freqs, kind="stable")[:CLUSTERING_TERMS]
    feature_index = np.full(len(doc_freqs), -1, np.int16)
    feature_index[top_terms] = np.arange(len(top_terms))
    features = np.zeros((n_texts, len(top_terms) + 1), np.float32)
    for start, end in iter_chunk_bounds(term_ids.sizes, POSTINGS_PER_CHUNK):
        chunk = term_ids.rows(start, end)
        features[start + chunk.row_numbers, feature_index[chunk.values]] = 1
    features = features[:, :-1]
    n_clusters = min(n_texts // TEXTS_PER_CLUSTER + 1, MAX_CLUSTERS)
    clusters = np.arange(n_texts) % n_clusters
    for _ in range(CLUSTERING_ITERATIONS):
        centroids = np.eye(n_clusters, dtype=np.float32)[clusters].T @ features
        clusters = (
            features @ centroids.T / np.maximum(np.linalg.norm(centroids, axis=1), 1)
        ).argmax(axis=1)
    return clusters


class Shard(NamedTuple):
    """Documents sorted by cluster and length, with per-term postings: document indices (``places``) and frequencies."""

    doc_ids: np.ndarray
    groups: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    offsets: np.ndarray
    places: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, doc_ids: np.ndarray, texts: pa.Array) -> Shard:
        doc_terms, frequencies, terms = count_terms(texts)
        lengths = np.diff(sizes_to_offsets(frequencies)[doc_terms.offsets])
        clusters = cluster_by_vocabulary(doc_terms)
        order = np.lexsort((lengths, clusters))
        doc_indices = np.repeat(
            np.argsort(order).astype(np.min_scalar_type(len(doc_ids))), doc_terms.sizes
        )
        frequencies = frequencies.astype(np.min_scalar_type(frequencies.max(initial=0)))
        term_order = np.argsort(doc_terms.values.astype(np.int64) << 32 | doc_indices)
        offsets = sizes_to_offsets(np.bincount(doc_terms.values, minlength=len(terms)))
        return cls(
            doc_ids[order],
            clusters[order],
            lengths[order],
            terms,
            offsets,
            doc_indices[term_order],
            frequencies[term_order],
        )


class QueryBlock(NamedTuple):
    """A block of queries, with each query's distinct terms stored as indices into ``terms``."""

    query_ids: np.ndarray
    terms: pa.Array
    offsets: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, query_ids: np.ndarray, texts: pa.Array) -> QueryBlock:
        query_terms, _, terms = count_terms(texts)
        return cls(query_ids, terms, query_terms.offsets, query_terms.values)


class Segment(NamedTuple):
    """The documents in the index range ``[first, end)``, with the block ``maxima`` of each of their ``long_lists``."""

    first: int
    end: int
    long_lists: np.ndarray
    maxima: np.ndarray


class ShardReader:
    """A shard's posting lists for the terms of a query block, with impacts computed from corpus-wide statistics.

    A segment's documents are laid out in a row-major grid with one block per column, which allows vectorization.
    """

    def __init__(
        self,
        shard: Shard,
        terms: pa.Array,
        idf: np.ndarray,
        average_length: float,
        scoring: ScoringConfig,
    ):
        self.doc_ids = shard.doc_ids
        n_documents = len(shard.doc_ids)
        log2_block_sizes = np.floor(
            np.log2(
                scoring.block_length * average_length / np.maximum(shard.lengths, 1)
            )
        )
        block_sizes = np.clip(2**log2_block_sizes, 1 / 8, scoring.block_documents)
        is_segment_start = (np.diff(shard.groups, prepend=-1) != 0) | (
            np.diff(block_sizes, prepend=0) != 0
        )
        self._segment_of = np.cumsum(is_segment_start) - 1
        segment_offsets = np.append(np.flatnonzero(is_segment_start), n_documents)
        n_segments = len(segment_offsets) - 1
        n_blocks = -(
            -np.diff(segment_offsets)
            // np.maximum(block_sizes[is_segment_start], 1).astype(int)
        )

        shard_term_ids = pc.index_in(terms, shard.terms).fill_null(-1).to_numpy()
        sizes = np.append(np.diff(shard.offsets), 0)[shard_term_ids]
        length_norms = scoring.k1 * (
            1 - scoring.b + scoring.b * shard.lengths / average_length
        )

        def iter_postings(
            term_ids: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            """Yield term ids, posting indices and document indices, in chunks with a bounded number of postings."""
            for start, end in iter_chunk_bounds(sizes[term_ids], POSTINGS_PER_CHUNK):
                chunk_terms = term_ids[start:end]
                postings = concat_ranges(
                    shard.offsets[shard_term_ids[chunk_terms]], sizes[chunk_terms]
                )
                yield chunk_terms, postings, shard.places[postings].astype(np.intp)

        # A rarer term's list is short even in a segment where every document contains it. All such terms share list id 0.
        long_threshold = scoring.long_share**2 * n_documents
        frequent_terms = np.flatnonzero(
            sizes * scoring.block_documents > long_threshold
        )
        self._list_number = np.zeros(len(sizes), np.int32)
        self._list_number[frequent_terms] = np.arange(len(frequent_terms)) + 1
        doc_freqs = np.zeros((len(frequent_terms) + 1, n_segments), np.int64)
        for chunk_terms, _, doc_indices in iter_postings(frequent_terms):
            list_ids = np.repeat(self._list_number[chunk_terms], sizes[chunk_terms])
            np.add.at(
                doc_freqs.ravel(),
                list_ids * n_segments + self._segment_of[doc_indices],
                1,
            )
        is_long = (
            doc_freqs * doc_freqs.sum(axis=1, keepdims=True) > long_threshold * n_blocks
        )
        is_long_anywhere = is_long.any(axis=1)
        self._list_number = (
            np.cumsum(is_long_anywhere, dtype=np.int32) * is_long_anywhere
        )[self._list_number]
        is_long = is_long[np.append(0, np.flatnonzero(is_long_anywhere))]

        # Each document has a row of impacts: a leading zero, then one entry for each list that is long in its segment.
        self._column = np.cumsum(is_long, axis=0, dtype=np.int32) * is_long
        self._row_start = sizes_to_offsets((is_long.sum(axis=0) + 1)[self._segment_of])
        self._long_impacts = np.zeros(self._row_start[-1], np.int32)
        # Postings are packed as (impact << 32 | document index). Lists are stored as bytes for fast concatenation.
        self._postings = np.full(len(sizes), b"", object)
        for chunk_terms, postings, doc_indices in iter_postings(np.flatnonzero(sizes)):
            frequencies = shard.frequencies[postings]
            impacts = np.repeat(
                idf[chunk_terms] * ((scoring.k1 + 1) * IMPACT_SCALE), sizes[chunk_terms]
            )
            impacts = np.ceil(
                impacts * (frequencies / (frequencies + length_norms[doc_indices]))
            ).astype(np.int64)
            list_ids = np.repeat(self._list_number[chunk_terms], sizes[chunk_terms])
            columns = self._column.take(
                list_ids * n_segments + self._segment_of[doc_indices]
            )
            is_short = columns == 0
            long_indices = columns.nonzero()
            self._long_impacts[
                self._row_start[doc_indices[long_indices]] + columns[long_indices]
            ] = impacts[long_indices]
            n_short = np.add.reduceat(
                is_short, sizes_to_offsets(sizes[chunk_terms])[:-1], dtype=np.int64
            )
            self._postings[chunk_terms] = _split_into_byte_strings(
                (impacts << 32 | doc_indices)[is_short], n_short
            )
        self._bounds = np.empty((QUERIES_PER_BATCH, n_documents), np.float32)
        self._segments = [
            self._segment(start, end, width, np.flatnonzero(long_mask))
            for (start, end), width, long_mask in zip(
                pairwise(segment_offsets.tolist()), n_blocks.tolist(), is_long.T
            )
        ]

    def _segment(
        self, start: int, end: int, width: int, long_lists: np.ndarray
    ) -> Segment:
        impacts = self._long_impacts[
            self._row_start[start] : self._row_start[end]
        ].reshape(end - start, -1)[:, 1:]
        maxima = np.zeros((width, len(long_lists)), np.float32)
        for row in np.split(impacts, range(width, len(impacts), width)):
            np.maximum(
                maxima[: len(row)], row.astype(np.float32), out=maxima[: len(row)]
            )
        maxima *= 1 + ROUNDING_ERROR_PER_TERM * (len(long_lists) + 1)
        return Segment(start, end, long_lists, np.ascontiguousarray(maxima.T))

    def block_bounds(self, queries: RaggedArray) -> np.ndarray:
        """Return the block-max bound on long-list scores per query and document. The next call overwrites the result."""
        query_matrix = np.zeros((len(self._column), len(queries.sizes)), np.float32)
        list_ids = self._list_number[queries.values]
        query_matrix[list_ids, queries.row_numbers] = 1
        is_queried = np.bincount(list_ids, minlength=len(query_matrix)) > 0
        bounds = self._bounds[: len(queries.sizes)]
        for start, end, long_lists, maxima in self._segments:
            queried = np.flatnonzero(is_queried[long_lists])
            width = maxima.shape[1]
            first_row = np.matmul(
                query_matrix[long_lists[queried]].T,
                maxima[queried],
                out=bounds[:, start : start + width],
            )
            for row_start in range(start + width, end, width):
                bounds[:, row_start : min(row_start + width, end)] = first_row[
                    :, : end - row_start
                ]
        return bounds

    def walk(self, terms: np.ndarray, scores: np.ndarray) -> int:
        """Add the short-list impacts of ``terms`` to ``scores`` in place and return the number of postings scanned."""
        postings = np.frombuffer(
            b"".join(self._postings.take(terms).tolist()), np.int64
        )
        np.add.at(scores, postings & 0xFFFFFFFF, postings >> 32)
        return len(postings)

    def look_up(self, terms: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return the summed long-list impacts of ``terms`` for a small set of documents."""
        list_ids = self._list_number.take(terms)
        columns = self._column.take(list_ids[list_ids > 0], axis=0).T.take(
            self._segment_of[doc_indices], axis=0
        )
        return self._long_impacts.take(
            self._row_start[doc_indices, None] + columns
        ).sum(axis=1)


def _split_into_byte_strings(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    data = values.tobytes()
    bounds = pairwise((sizes_to_offsets(sizes) * values.itemsize).tolist())
    return np.fromiter((data[start:end] for start, end in bounds), object, len(sizes))


class TopKSearch:
    """Maintains the running top ``k`` documents for each query in a block as shards are searched one at a time."""

    def __init__(
        self,
        queries: QueryBlock,
        idf: np.ndarray,
        average_length: float,
        k: int,
        scoring: ScoringConfig,
    ):
        self.queries, self.k = queries, k
        self._open = partial(
            ShardReader,
            terms=queries.terms,
            idf=idf,
            average_length=average_length,
            scoring=scoring,
        )
        self.scores = np.zeros((len(queries.query_ids), k), np.int64)
        self.doc_ids = np.zeros((len(queries.query_ids), k), np.int64)
        self.postings_walked = self.pivots_scored = 0
        query_terms = RaggedArray(queries.numbers, queries.offsets)
        clusters = cluster_by_vocabulary(query_terms)
        order = np.lexsort((query_terms.sizes, clusters))
        self._steps = [
            (
                batch.tolist(),
                RaggedArray(batch, np.arange(len(batch) + 1)).expanded(query_terms),
            )
            for cluster in np.split(order, np.flatnonzero(np.diff(clusters[order])) + 1)
            for batch in np.array_split(cluster, len(cluster) // QUERIES_PER_BATCH + 1)
        ]

    def visit(self, shard: Shard) -> None:
        reader = self._open(shard)
        for batch, query_terms in self._steps:
            for query_index, terms, block_bounds in zip(
                batch, query_terms, reader.block_bounds(query_terms)
            ):
                self._improve(query_index, terms, block_bounds, reader)

    def _improve(
        self,
        query_index: int,
        terms: np.ndarray,
        block_bounds: np.ndarray,
        reader: ShardReader,
    ) -> None:
        scores = self.scores[query_index]
        doc_ids = self.doc_ids[query_index]
        bounds = block_bounds.astype(np.int64)
        self.postings_walked += reader.walk(terms, bounds)
        pivots = (bounds >= max(scores[-1], 1)).nonzero()[0]
        batch_size = 2 * self.k
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[(-bounds[pivots]).argpartition(batch_size)]
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            exact_scores = (
                bounds[batch]
                - block_bounds[batch].astype(np.int64)
                + reader.look_up(terms, batch)
            )
            self.pivots_scored += len(batch)
            if exact_scores.max() >= scores[-1]:
                all_scores = np.concatenate([scores, exact_scores])
                all_ids = np.concatenate([doc_ids, reader.doc_ids[batch]])
                top_k = np.lexsort((all_ids, -all_scores))[: self.k]
                scores[:], doc_ids[:] = all_scores[top_k], all_ids[top_k]
            pivots = pivots[bounds[pivots] >= scores[-1]]
            batch_size = 8 * batch_size

    def hits(self) -> pa.RecordBatch:
        query_indices, ranks = self.scores.nonzero()
        return pa.record_batch(
            {
                "query_id": self.queries.query_ids[query_indices],
                "doc_id": self.doc_ids[query_indices, ranks],
                "score": self.scores[query_indices, ranks] / IMPACT_SCALE,
            }
        )
