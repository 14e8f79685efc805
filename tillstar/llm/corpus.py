"""Corpus table readers, plus the tokenization and document id rules shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import clone_session
from tillstar.sources.files import without_wildcards
from tillstar.sources.scratch import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 2 << 20

# Broadcast up to this many ids (16 MB). Above this threshold, the join shuffles the texts.
BROADCAST_IDS = 2_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        without_wildcards(f"{data_dir.rstrip('/')}/{name}.parquet")
    )


def coalesce_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def with_small_arrow_batches(texts_df: DataFrame) -> DataFrame:
    """Rebind the DataFrame to a session that limits Arrow batches to ``BATCH_BYTES`` instead of 64 MB."""
    session = clone_session(
        texts_df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
    )
    return session.createDataFrame([], texts_df.schema).limit(0).union(texts_df)


def broadcast_if_small(rows: DataFrame, num_entries: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` for joins with texts if its count of ids or spans is small enough."""
    return F.broadcast(rows) if num_entries <= BROADCAST_IDS else rows


class DocIdSet:
    """Materialized and counted ``doc_id`` values, used to filter documents without shuffling their texts."""

    def __init__(self, rows: DataFrame):
        ids_df = materialize(rows.select("doc_id"))
        self.size = ids_df.count()
        self._ids = broadcast_if_small(ids_df, self.size)

    def select_from(self, docs_df: DataFrame) -> DataFrame:
        return docs_df.join(
            self._ids, docs_df["doc_id"] == self._ids["doc_id"], "left_semi"
        )

    def remove_from(self, docs_df: DataFrame) -> DataFrame:
        return docs_df.join(
            self._ids, docs_df["doc_id"] == self._ids["doc_id"], "left_anti"
        )


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the row with the lexicographically greatest text.

    Rows with a null id are all kept. Only rows with duplicate ids are shuffled.
    """
    counts_df = docs_df.groupBy("doc_id").agg(F.count("doc_id").alias("rows"))
    duplicate_ids = DocIdSet(counts_df.filter("rows > 1"))
    if not duplicate_ids.size:
        return docs_df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(coalesce_empty("text"), F.to_json(row))).alias(
        "row"
    )
    deduplicated_df = (
        duplicate_ids.select_from(docs_df)
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )
    return duplicate_ids.remove_from(docs_df).union(deduplicated_df)


def select_unique_texts(docs_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``columns``, with one row per non-null id."""
    unique_docs_df = deduplicate_by_doc_id(docs_df).filter(F.col("doc_id").isNotNull())
    return unique_docs_df.select(
        F.col("doc_id").cast("bigint"), coalesce_empty("text").alias("text"), *columns
    )


def filter_kept_documents(docs_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag is false and deduplicate the rest by id, preserving all columns."""
    return deduplicate_by_doc_id(
        DocIdSet(verdicts_df.filter(~F.col("kept"))).remove_from(docs_df)
    )
