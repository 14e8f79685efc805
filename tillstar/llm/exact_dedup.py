"""Exact deduplication using an extendible hash index on shared storage, built with DataFrame functions only.

A text's *body* is its bytes with whitespace removed, and its *key* is a hash of the body. The directory maps a
key's leading bits to a bucket (Fagin et al., "Extendible Hashing", 1979). Each owner task handles a range of
buckets and writes one entry per distinct body; bodies with the same key form a collision chain. Documents are
matched to entries by comparing bytes along the chain, so hash collisions never cause false matches.

A document with a unique key needs no comparison, so only bodies with a shared key are shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.corpus import (
    WHITESPACE,
    DocIdSet,
    select_unique_texts,
    filter_kept_documents,
)
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import materialize

# Salting limits skew: an owner task receives at most this many rows per text, however many duplicates it has.
NUM_SALTS = 32


@dataclass(frozen=True)
class HashDirectory:
    """Maps each ``slot`` (the leading ``depth`` bits of a key) to its ``bucket`` and that bucket's ``local_depth``.

    A bucket covers a range of slots and uses the first as its id. The table grows with the corpus, so lookups use a join.
    """

    key_bits: int
    depth: int
    slots: DataFrame

    def route(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` for each row's ``key``."""
        with_slot_df = df.withColumn(
            "slot", F.shiftright("key", self.key_bits - self.depth)
        )
        return with_slot_df.join(self.slots, "slot").select(*df.columns, "bucket")

    def owner(self, num_partitions: int) -> Column:
        """Return the partition id of each ``bucket``, splitting the key range evenly across ``num_partitions``."""
        return F.shiftright(F.col("bucket") * num_partitions, self.depth).cast("int")


def build_hash_directory(
    keys_df: DataFrame, key_bits: int, bucket_capacity: int
) -> HashDirectory:
    """Build the directory, doubling it until no bucket holds more than ``bucket_capacity`` distinct keys.

    Only overflowing buckets are split; the others are shared by several slots. Duplicates count as one key,
    so a heavily duplicated text cannot overflow a bucket.
    """
    # Start at the minimum depth that could fit all keys, which avoids scanning them at smaller depths.
    depth = (max(keys_df.count() - 1, 0) // bucket_capacity).bit_length()
    while True:
        slot = F.shiftright("key", key_bits - depth).alias("slot")
        slot_counts_df = materialize(
            keys_df.groupBy(slot).agg(F.count("*").alias("load"))
        )
        if slot_counts_df.filter(F.col("load") > bucket_capacity).isEmpty():
            break
        depth += 1

    suffix_bits = f"{depth} - local_depth"
    overflowing_df = (
        slot_counts_df.withColumn(
            "local_depth", F.explode(F.sequence(F.lit(0), F.lit(depth)))
        )
        .groupBy(
            "local_depth", F.expr(f"shiftright(slot, {suffix_bits})").alias("prefix")
        )
        .agg(F.sum("load").alias("load"))
        .filter(F.col("load") > bucket_capacity)
    )
    root_bucket_df = keys_df.sparkSession.sql("SELECT 0 AS local_depth, 0L AS prefix")
    child_buckets_df = overflowing_df.selectExpr(
        "local_depth + 1", "explode(array(2 * prefix, 2 * prefix + 1))"
    )
    buckets_df = root_bucket_df.union(child_buckets_df).join(
        overflowing_df, ["local_depth", "prefix"], "left_anti"
    )
    first_slot = F.expr(f"shiftleft(prefix, {suffix_bits})")
    last_slot = F.expr(f"shiftleft(prefix + 1, {suffix_bits}) - 1")
    slots_df = buckets_df.select(
        F.explode(F.sequence(first_slot, last_slot)).alias("slot"),
        first_slot.alias("bucket"),
        "local_depth",
    )
    return HashDirectory(key_bits, depth, materialize(slots_df))


def write_buckets(probes_df: DataFrame, directory: HashDirectory) -> DataFrame:
    """Write and return one index entry per distinct ``key`` and ``body``, partitioned by owner and sorted by key.

    ``link`` is the entry's position in its key's collision chain, ``keep_id`` is the id of its longest document,
    and ``group_size`` is its document count.
    """
    num_partitions = get_shuffle_partitions(probes_df.sparkSession)
    sort_key = F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")
    salted_groups = probes_df.withColumn(
        "salt", F.spark_partition_id() % NUM_SALTS
    ).groupBy("bucket", "key", "body", "salt")
    chain_window = Window.partitionBy("owner", "key").orderBy("body")
    return materialize(
        salted_groups.agg(F.count("*").alias("copies"), F.min(sort_key).alias("best"))
        .withColumn("owner", directory.owner(num_partitions))
        .repartitionById(num_partitions, "owner")
        .groupBy("owner", "bucket", "key", "body")
        .agg(
            F.min("best")["doc_id"].alias("keep_id"),
            F.sum("copies").alias("group_size"),
        )
        .withColumn("link", F.row_number().over(chain_window) - 1)
        .drop("owner")
    )


def find_exact_duplicates(
    docs_df: DataFrame, *, bucket_capacity: int = 1024, key_bits: int = 62
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the ``text_sha256`` of its
    body, and its index entry's ``bucket`` and ``link``. Each group keeps the text with the most code points,
    breaking ties by smallest id.

    Null, empty and blank texts form one group, and long texts are compared in full. Rows with the same id count as
    one document, and rows with a null id are omitted. Other columns are not read. Empty input gives an empty result.
    """
    texts_df = select_unique_texts(docs_df)
    body = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, F.col("text")
    ).cast("binary")
    key = F.shiftrightunsigned(F.xxhash64("body"), 64 - key_bits)
    hashed_df = materialize(
        texts_df.select(
            "doc_id", F.length("text").alias("n_chars"), body.alias("body")
        ).select(
            "doc_id",
            "n_chars",
            key.alias("key"),
            F.sha2("body", 256).alias("text_sha256"),
        )
    )
    key_counts_df = materialize(
        hashed_df.groupBy("key").agg(F.count("*").alias("holders"))
    )
    directory = build_hash_directory(key_counts_df, key_bits, bucket_capacity)

    candidate_ids = DocIdSet(
        hashed_df.join(key_counts_df.filter("holders > 1"), "key", "left_semi")
    )
    bodies_df = candidate_ids.select_from(texts_df).select("doc_id", body.alias("body"))
    probes_df = directory.route(hashed_df).join(bodies_df, "doc_id", "left")
    probes_df = materialize(
        probes_df.withColumn("body", F.coalesce("body", F.lit(b"")))
    )

    matched_df = probes_df.join(
        write_buckets(probes_df, directory), ["bucket", "key", "body"]
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return matched_df.select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "bucket", "link"
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with all columns. Rows with a null id are also kept."""
    return filter_kept_documents(docs_df, find_exact_duplicates(docs_df))
