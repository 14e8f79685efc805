"""Build shingle sets as sorted arrays of 64-bit hashes and compare them by exact Jaccard similarity within a tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillstar.llm.arrays import numbered_words

# Maximum number of cells of the document-by-shingle matrix held in memory at once.
MAX_MATRIX_CELLS = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word n-gram hashes. A text shorter than ``shingle_size`` is hashed as a whole."""
    words, vocabulary = numbered_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(vocabulary),
    )
    hashes = hashes[words.values]
    # ngram_hashes[n][i] hashes the n words starting at word i. N-grams that cross a text boundary are never read.
    ngram_hashes = [hashes[:0], hashes]
    for length in range(2, shingle_size + 1):
        mixed = ngram_hashes[-1][:-1] * _HASH_MULTIPLIER
        ngram_hashes.append((mixed ^ (mixed >> np.uint64(29))) + hashes[length - 1 :])
    shingle_sets = []
    for start, n_words in zip(words.offsets.tolist(), words.sizes.tolist()):
        length = min(n_words, shingle_size)
        shingles = np.sort(ngram_hashes[length][start : start + n_words - length + 1])
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


def find_component_roots(
    shingle_sets: list[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Return the lowest index in each set's connected component.

    Two sets are adjacent if their Jaccard similarity is at least ``threshold_percent``. All sets must be non-empty.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection_sizes = _compute_intersection_sizes(shingle_sets, sizes)
    adjacency = 100 * intersection_sizes >= threshold_percent * (
        sizes[:, None] + sizes - intersection_sizes
    )
    roots = np.full(len(shingle_sets), -1)
    for root in range(len(shingle_sets)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _compute_intersection_sizes(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes as the Gram matrix over shared shingles. Valid only off the diagonal."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[
        order[equals_previous | equals_next]
    ]
    column_indices = np.cumsum(~equals_previous[equals_previous | equals_next]) - 1

    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_columns = column_indices.max(initial=-1) + 1
    chunk_size = MAX_MATRIX_CELLS // len(shingle_sets)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(column_indices, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[row_indices[chunk], column_indices[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
