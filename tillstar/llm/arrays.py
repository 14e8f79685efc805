"""Vectorized helpers that encode a batch of texts as word id arrays in a task, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def iter_chunk_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` bounds of chunks whose sizes sum to about ``target_size``. Items are never split."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def rows(self, start: int, end: int) -> RaggedArray:
        offsets = self.offsets[start : end + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def expanded(self, lookup: RaggedArray) -> RaggedArray:
        """Return these rows with each value replaced by the contents of the ``lookup`` row at that index."""
        starts = lookup.offsets[self.values]
        sizes = lookup.offsets[self.values + 1] - starts
        return RaggedArray(
            lookup.values[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[self.offsets],
        )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``text`` to bound a task's working memory."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, end - start)


def numbered_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on ASCII whitespace and dictionary-encode the words. Return each text's word ids and the vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    offsets = sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(word_ids == pc.index(encoded.dictionary, "").as_py())
    return (
        RaggedArray(
            np.delete(word_ids, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        ),
        encoded.dictionary,
    )


def split_and_encode_words(
    texts: pa.Array, split_fn: Callable[[pa.Array], pa.Array]
) -> tuple[RaggedArray, RaggedArray, pa.Array]:
    """Return each text's word ids, each word's subword ids, and the subword vocabulary.

    ``split_fn`` maps each word to its space-separated subwords and processes each distinct word only once.
    """
    word_ids, vocabulary = numbered_words(texts)
    return word_ids, *numbered_words(split_fn(vocabulary))
