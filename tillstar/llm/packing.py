"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Tasks tokenize the documents and split them into pieces, and Spark counts the pieces of each length. The packing plan
is computed from that histogram, whose size is the sequence length. Each piece is then assigned a slot by its rank
among pieces of the same length, so packing is global and the pieces of one length need not fit in a single task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from tillstar.llm.corpus import BATCH_BYTES, coalesce_empty
from tillstar.llm.patterns import Pattern, plan_packing
from tillstar.llm.vocabularies import BatchEncoder, Vocabulary
from tillstar.operators.ordering import with_position
from tillstar.params import ParameterError
from tillstar.sources.scratch import materialize

# Encoding more text per call reduces repeated lookups of common words.
BATCHES_PER_CALL = 20

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length``, and ``ids`` as little-endian uint32
    values. A null or empty text yields one piece containing only ``end_id``. Rows are tokenized independently, even
    if their id is null or duplicated. Other columns are not read. Empty input yields an empty result.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(vocabulary)
        rebatched = rebatch_by_text_size(batches, BATCH_BYTES)
        while batch_group := list(islice(rebatched, BATCHES_PER_CALL)):
            for batch, encoded in zip(
                batch_group, encoder.encode([batch["text"] for batch in batch_group])
            ):
                yield _build_piece_batch(batch["doc_id"], encoded, capacity, end_id)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), coalesce_empty("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` for pieces with a ``length`` between 1 and ``capacity``.

    Both are zero-based and contiguous. Pieces of the same length are ordered by a hash of ``doc_id`` and ``piece``,
    and duplicate rows each get their own slot. Wide columns such as ``ids`` are shuffled only once.
    """
    row_key = F.monotonically_increasing_id().alias("key")
    row_struct = F.struct("*").alias("row")
    sort_hash = F.xxhash64("doc_id", "piece").alias("lot")
    keyed = materialize(
        pieces.drop("sequence_id", "offset").select(
            row_key, F.col("length").cast("bigint"), sort_hash, row_struct
        )
    )
    is_valid_length = F.col("length").between(1, capacity)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        keyed.groupBy(F.when(is_valid_length, F.col("length")).otherwise(0))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ParameterError(
            f"{histogram[0]} pieces have no length from 1 to {capacity}"
        )

    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram))
    )
    ranked = with_position(keyed.drop("row"), ["lot", "key"], ["length"]).withColumn(
        "rank", F.col("position") - 1
    )
    # Safe to broadcast: the number of patterns per length is bounded regardless of the number of pieces.
    assignments = (
        ranked.join(F.broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "key",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return keyed.join(assignments, "key").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into concatenated ``ids`` plus ``doc_ids`` and ``lengths`` arrays."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: RaggedArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_lengths = encoded.sizes + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_index] - piece_index * capacity, capacity
    )
    buffers = [
        None,
        pa.py_buffer(
            sizes_to_offsets(piece_lengths * token_ids.itemsize).astype(np.int32)
        ),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": piece_lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_lengths), buffers),
        }
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Return one row per pattern and length, with the assigned rank range and its first sequence and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for length, n_pieces in pattern:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_pieces * n_sequences,
                    n_pieces,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += n_pieces * n_sequences
            offset += n_pieces * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
