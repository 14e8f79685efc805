"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes the documents it reads, so building the index shuffles no postings. Shards store term frequencies
rather than scores. The document count, average document length and document frequencies are aggregated over all
shards and applied at search time, so a document scores the same in any shard and the merge is exact.

Queries are batched into blocks. Each task searches one block against a group of up to about ``shelf_shards`` shards
and returns only its local top hits. The cost is the number of queries times the number of documents, before pruning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import rebatch_by_text_size
from tillstar.llm.corpus import select_unique_texts
from tillstar.llm.wand import QueryBlock, ScoringConfig, TopKSearch, Shard
from tillstar.operators.ordering import top_n_per_group
from tillstar.params import ParameterError
from tillstar.session import clone_session
from tillstar.sources.scratch import get_current_scratch_dir, materialize

Arrays = TypeVar("Arrays", Shard, QueryBlock)

QUERY_BLOCK_BYTES = 32 << 20


@dataclass(frozen=True)
class SearchIndex:
    """Materialized ``shards``, the global document frequency (``holders``) of each ``term``, and corpus statistics."""

    shards: DataFrame
    terms: DataFrame
    n_shards: int
    n_documents: int
    average_length: float


def build_index(docs: DataFrame, *, shard_bytes: int = 36 << 20) -> SearchIndex:
    """Build a full-text inverted index, with at most about ``shard_bytes`` of text per shard.

    A null or empty text counts as a document with no terms. Rows are deduplicated by id, and rows with a null id
    are skipped. Other columns are not read. Empty input yields an index that returns no hits.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, shard_bytes):
            shard = Shard.of(batch["doc_id"].to_numpy(), batch["text"])
            yield pa.record_batch(
                {
                    "shard": [_serialize_arrays(shard)],
                    "terms": _to_single_row_array(shard.terms),
                    "holders": _to_single_row_array(np.diff(shard.offsets)),
                    "n_documents": [len(shard.doc_ids)],
                    "n_terms": [int(shard.lengths.sum())],
                }
            )

    schema = "shard binary, terms array<string>, holders array<bigint>, n_documents bigint, n_terms bigint"
    shards = materialize(select_unique_texts(docs).mapInArrow(index_partition, schema))
    n_shards, n_documents, n_terms = (
        shards.agg(F.count("*"), F.sum("n_documents"), F.sum("n_terms"))
        .fillna(0)
        .first()
    )
    terms = shards.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    terms = materialize(terms.groupBy("term").agg(F.sum("holders").alias("holders")))
    return SearchIndex(
        shards.select("shard"),
        terms,
        n_shards,
        n_documents,
        n_terms / n_documents if n_terms else 1.0,
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int,
    *,
    scoring: ScoringConfig = ScoringConfig(),
    block_queries: int = 10_000,
    shelf_shards: int = 32,
) -> DataFrame:
    """Return the top ``k`` hits (``rank``, ``doc_id``, ``score``) for each query (``query_id``, ``text``).

    A query consists of the distinct terms in its full text. The IDF of a term found in n of N documents is
    ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Ties go to the smaller id. Documents with no matching term are excluded, so
    a null or empty query has no hits. Null and duplicate query ids are handled like document ids in ``build_index``.
    """
    if k < 1:
        raise ParameterError("k must be at least 1")
    average_length = index.average_length

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searchers: dict[int, TopKSearch] = {}
        for batch in batches:
            block_ids = batch["block"].to_pylist()
            for block_id, query_bytes, idf, shard_data in zip(
                block_ids, batch["queries"], batch["idf"], batch["shard"]
            ):
                if block_id not in searchers:
                    weights = np.array(idf.values)
                    searchers[block_id] = TopKSearch(
                        _deserialize_arrays(QueryBlock, query_bytes),
                        weights,
                        average_length,
                        k,
                        scoring,
                    )
                searchers[block_id].visit(_deserialize_arrays(Shard, shard_data))
        for searcher in searchers.values():
            yield searcher.hits()

    spark = queries.sparkSession
    query_blocks, n_blocks = _build_query_blocks(index, queries, block_queries)
    cores_per_block = spark.sparkContext.defaultParallelism / n_blocks
    shard_groups = index.shards.coalesce(
        math.ceil(max(index.n_shards / shelf_shards, cores_per_block))
    )
    # Cross join blocks with shard groups. The hint makes tasks read their shards in place, with no broadcast or shuffle.
    shard_block_pairs = shard_groups.hint("shuffle_replicate_nl").join(query_blocks)
    hits = _with_single_row_batches(shard_block_pairs).mapInArrow(
        search_partition, "query_id bigint, doc_id bigint, score double"
    )
    top_hits = top_n_per_group(
        get_current_scratch_dir(spark).keep(hits),
        [F.desc("score"), "doc_id"],
        k,
        ["query_id"],
    )
    return top_hits.select(
        "query_id", F.col("position").alias("rank"), "doc_id", "score"
    )


def _build_query_blocks(
    index: SearchIndex, queries: DataFrame, block_queries: int
) -> tuple[DataFrame, int]:
    """Return one partition per ``block``, with its serialized ``queries`` and term ``idf``, plus the block count."""
    unique_queries = materialize(
        select_unique_texts(queries.select(F.col("query_id").alias("doc_id"), "text"))
    )
    n_queries, total_bytes = (
        unique_queries.agg(F.count("*"), F.sum(F.octet_length("text")))
        .fillna(0)
        .first()
    )
    n_blocks = math.ceil(
        max(n_queries / block_queries, total_bytes / QUERY_BLOCK_BYTES, 1)
    )

    def build_block(group: pa.Table) -> pa.Table:
        block = QueryBlock.of(
            group["doc_id"].to_numpy(), group["text"].combine_chunks()
        )
        return pa.table(
            {
                "block": group["block"][:1],
                "queries": [_serialize_arrays(block)],
                "terms": _to_single_row_array(block.terms),
            }
        )

    partitioned = unique_queries.withColumn(
        "block", F.pmod(F.hash("doc_id"), F.lit(n_blocks))
    ).repartitionById(n_blocks, "block")
    blocks = materialize(
        partitioned.groupBy("block").applyInArrow(
            build_block, "block int, queries binary, terms array<string>"
        )
    )
    doc_freq = F.zeroifnull("holders")
    idf = F.log1p((index.n_documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    weights = (
        blocks.select("block", F.posexplode("terms").alias("number", "term"))
        .join(index.terms, "term", "left")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("number", idf)))["idf"].alias("idf"))
    )
    return (
        blocks.drop("terms").join(weights, "block").repartitionById(n_blocks, "block"),
        n_blocks,
    )


def _with_single_row_batches(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session with an Arrow batch size of one, because each row is megabytes in size."""
    session = clone_session(
        df.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    )
    return session.createDataFrame([], df.schema).limit(0).union(df)


def _to_single_row_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _serialize_arrays(arrays: Shard | QueryBlock) -> bytes:
    """Serialize the arrays to one compressed blob, so the JVM does not process millions of individual elements."""
    batch = pa.record_batch(
        {
            name: _to_single_row_array(values)
            for name, values in arrays._asdict().items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(
    target_type: type[Arrays], serialized: pa.BinaryScalar
) -> Arrays:
    batch = pa.ipc.open_stream(
        serialized.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return target_type(
        *(
            batch[name].values if name == "terms" else batch[name].values.to_numpy()
            for name in target_type._fields
        )
    )
