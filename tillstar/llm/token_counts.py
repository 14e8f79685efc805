"""Exact token counts for texts of any length, computed by encoding overlapping chunks and splicing the results.

A long text is split into chunks that are encoded in parallel, with offsets. Splitting changes the tokens near each
chunk boundary, but adjacent chunks usually realign within their overlap. They are spliced at a position where both
have a token boundary with the same preceding and following token.

Such a splice point is provably correct for BPE. A token sequence is the encoding of its text if and only if each
adjacent pair is the encoding of that pair's text, and every pair in the spliced sequence occurs in one of the two
chunks' encodings. If an overlap has no splice point, as in a long run of one letter, the text is retried with a
wider overlap. In the worst case it becomes a single chunk, so every count is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.arrays import rebatch_by_text_size
from tillstar.llm.corpus import coalesce_empty
from tillstar.llm.vocabularies import EncodedText, Vocabulary, create_encoder
from tillstar.params import ParameterError
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import ScratchDir, materialize

OVERLAP_GROWTH_FACTOR = 8
BATCH_BYTES = 4 << 20

_SPLICE_POINTS_TYPE = pa.map_(pa.string(), pa.int64())


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_chunks`` (chunks spliced) for each input row.

    ``vocabulary`` must be a BPE model. No BOS, EOS or other special tokens are added. Null and empty texts have zero
    tokens. Each row is counted independently, even if its id is null or duplicated. Other columns are not read.
    Empty input produces an empty result.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ParameterError("chunks and overlaps need at least one character")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), coalesce_empty("text").alias("text")
    )
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("bigint"))
    is_short = F.col("n_bytes") <= chunk_chars + overlap_chars
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    unchunked_counts = texts.filter(is_short).mapInArrow(
        partial(_count_unchunked_tokens, vocabulary), schema
    )
    count_dfs = [unchunked_counts.withColumn("n_chunks", F.lit(1).cast("bigint"))]

    with ScratchDir(docs.sparkSession) as scratch:
        pending = scratch.keep(
            texts.filter(~is_short).withColumn("row", F.monotonically_increasing_id())
        )
        while not pending.isEmpty():
            chunks = _encode_chunks(
                pending, vocabulary, max(chunk_chars, overlap_chars), overlap_chars
            )
            spliced = materialize(
                _splice_chunks(chunks).join(pending.drop("text"), "row")
            )
            count_dfs.append(spliced.filter("aligned").select(count_dfs[0].columns))
            pending = scratch.keep(
                pending.join(
                    scratch.keep(spliced.filter("NOT aligned")), "row", "left_semi"
                )
            )
            overlap_chars *= OVERLAP_GROWTH_FACTOR
    return reduce(DataFrame.union, count_dfs)


def _count_unchunked_tokens(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = create_encoder(vocabulary)
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        counts = [len(encoder.ids(text)) for text in batch["text"].to_pylist()]
        yield batch.select(["doc_id", "n_bytes"]).append_column(
            "n_tokens", pa.array(counts, pa.int64())
        )


def _encode_chunks(
    texts: DataFrame, vocabulary: Vocabulary, stride: int, overlap: int
) -> DataFrame:
    """Return each chunk's ``row``, ``start``, ``n_tokens`` and splice points in its ``head`` and ``tail`` overlaps."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "row": row,
                        "start": start,
                        "text": text[start : start + stride + overlap],
                    }
                    for row, text in zip(
                        batch["row"].to_pylist(), batch["text"].to_pylist()
                    )
                    for start in range(0, max(len(text) - overlap, 1), stride)
                ]
            )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = create_encoder(vocabulary)
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            counts, heads, tails = [], [], []
            for start, text in zip(
                batch["start"].to_pylist(), batch["text"].to_pylist()
            ):
                encoded = encoder.with_seams(text)
                counts.append(len(encoded.ids))
                heads.append(
                    _get_keyed_splice_points(
                        encoded, start, range(overlap if start else 0)
                    )
                )
                tails.append(
                    _get_keyed_splice_points(
                        encoded, start, range(stride, stride + overlap)
                    )
                )
            columns = {
                "n_tokens": counts,
                "head": pa.array(heads, _SPLICE_POINTS_TYPE),
                "tail": pa.array(tails, _SPLICE_POINTS_TYPE),
            }
            yield pa.record_batch(
                {"row": batch["row"], "start": batch["start"], **columns}
            )

    chunks = texts.select("row", "text").mapInArrow(
        split_into_chunks, "row bigint, start bigint, text string"
    )
    return chunks.repartition(
        get_shuffle_partitions(texts.sparkSession), "row", "start"
    ).mapInArrow(
        encode,
        "row bigint, start bigint, n_tokens bigint, head map<string, bigint>, tail map<string, bigint>",
    )


def _get_keyed_splice_points(
    encoded: EncodedText, start: int, zone: range
) -> list[tuple[str, int]]:
    """Return the token index of each splice point in ``zone``, keyed by full-text offset and adjacent token ids."""
    ids = encoded.ids
    return list(
        {
            f"{start + end} {ids[idx - 1]} {ids[idx]}": idx
            for idx, end in encoded.seams
            if end in zone
        }.items()
    )


def _splice_chunks(chunks: DataFrame) -> DataFrame:
    """Return, per ``row``, ``n_chunks``, whether all chunks ``aligned``, and if so the spliced ``n_tokens``."""
    splice_point = F.get(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head")), 0
    )
    overlap_tokens = (
        F.col("n_tokens")
        - F.col("tail")[F.col("seam")]
        + F.col("next_head")[F.col("seam")]
    )
    return (
        chunks.withColumn(
            "next_head", F.lead("head").over(Window.partitionBy("row").orderBy("start"))
        )
        .withColumn("seam", splice_point)
        .groupBy("row")
        .agg(
            F.count("*").alias("n_chunks"),
            (F.count("seam") == F.count("*") - 1).alias("aligned"),
            F.sum(F.col("n_tokens") - F.zeroifnull(overlap_tokens)).alias("n_tokens"),
        )
    )
