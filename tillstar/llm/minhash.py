"""Near-duplicate detection using min-max hashing and LSH, with every link verified on the full shingle sets.

Each permutation of the shingle hashes yields two signature values, the minimum and the maximum (Ji et al.,
"Min-Max Hash for Jaccard Similarity", 2013). Each matches between two sets with probability equal to their Jaccard
similarity, so the estimate is unbiased with half the permutations of MinHash, and has slightly lower variance.

Documents that match on a signature band share an LSH *bucket*, whose smallest id is its *leader*. Candidate pairs
are never enumerated. Instead, documents are compared in *tiles* of bounded size, and each tile returns only a
spanning forest of its links:

1. Documents with identical shingle sets are deduplicated.
2. Each document is assigned to one tile, together with its smallest leader. This connects a cluster of near
   duplicates of any size in linear time.
3. If a bucket still contains multiple connected components, documents outside the largest are compared with all
   other members, tile by tile. Similar documents that share a bucket therefore always end up in one component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillstar.llm.arrays import rebatch_by_text_size
from tillstar.llm.corpus import (
    BATCH_BYTES,
    DocIdSet,
    select_unique_texts,
    with_small_arrow_batches,
    filter_kept_documents,
)
from tillstar.llm.shingles import build_shingle_sets, find_component_roots
from tillstar.operators.components import find_connected_components
from tillstar.operators.joins import skew_safe_join
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import get_current_scratch_dir, materialize

SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. The number of bands is chosen so that the false negative rate at the threshold is at most
    ``miss_chance``. A tile holds two chunks of about ``chunk_documents`` documents or ``chunk_bytes`` of text.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 7
    miss_chance: float = 1e-6
    chunk_documents: int = 250
    chunk_bytes: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the similarity is 1 to 100 percent"
            )

    @property
    def permutations(self) -> int:
        band_mismatch_prob = max(
            1 - (self.percent / 100) ** self.band_rows, self.miss_chance
        )
        return (
            math.ceil(math.log(self.miss_chance, band_mismatch_prob) / 2)
            * self.band_rows
        )


class MinMaxHasher:
    """Compute min-max hash signatures using random permutations ``a * x + b`` (``a`` odd) of the 32-bit integers."""

    def __init__(self, permutations: int, seed: int):
        self._factors, self._shifts = np.random.default_rng(seed).integers(
            0, 1 << 32, (2, permutations, 1), np.uint32
        )
        self._factors |= 1

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return all minima followed by all maxima, so that the rows of a band come from different permutations."""
        minima, maxima = [], []
        for start in range(0, len(shingles), SHINGLES_PER_BATCH):
            permuted = self._factors * shingles[
                start : start + SHINGLES_PER_BATCH
            ].astype(np.uint32)
            permuted += self._shifts
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.min(minima, axis=0), np.max(maxima, axis=0)])


def find_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept. Words are
    split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms a single shingle; null,
    empty or blank text has no shingles and never matches. Long texts are not truncated. Rows with the same id are
    treated as one document, and rows with a null id are dropped. Other columns are ignored. Empty input returns
    no rows.
    """
    texts = select_unique_texts(docs)
    schema = "doc_id bigint, n_shingles bigint, weight bigint, fingerprint binary, bands array<bigint>"
    sketches = with_small_arrow_batches(texts).mapInArrow(
        partial(_compute_sketches, likeness), schema
    )
    sketches = get_current_scratch_dir(docs.sparkSession).keep(sketches)
    nonempty = sketches.filter("n_shingles > 0")
    canonical_ids = materialize(
        nonempty.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    duplicates = materialize(
        nonempty.join(canonical_ids, "fingerprint")
        .filter("doc_id != first_id")
        .select("doc_id", "first_id")
    )

    members = materialize(
        _find_bucket_members(DocIdSet(duplicates).remove_from(nonempty))
    )
    candidates = materialize(
        DocIdSet(members.select("doc_id").distinct()).select_from(texts)
    )
    links = _verify_candidate_links(
        _assign_to_min_leader(members), candidates, sketches, likeness
    )
    components = find_connected_components(links)
    unresolved = _prune_isolated_candidates(
        _find_unresolved_neighbourhoods(members, components), candidates, likeness
    )
    links = _verify_candidate_links(unresolved, candidates, sketches, likeness)
    components = find_connected_components(components.union(links))

    return (
        sketches.join(duplicates, "doc_id", "left")
        .withColumn("node", F.coalesce("first_id", "doc_id"))
        .join(components, "node", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("leader", "node").alias("component_id")
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all columns. Rows with a null id are also kept."""
    return filter_kept_documents(docs, find_near_duplicates(docs, likeness))


def _compute_sketches(
    likeness: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = MinMaxHasher(likeness.permutations, likeness.seed)
    n_bands = 2 * likeness.permutations // likeness.band_rows
    band_coeffs = np.random.default_rng(likeness.seed + 1).integers(
        0, 1 << 64, (n_bands, likeness.band_rows), np.uint64
    )
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
        signatures = np.zeros((len(shingle_sets), band_coeffs.size), np.uint64)
        for signature, shingles in zip(signatures, shingle_sets):
            if len(shingles):
                signature[:] = hasher.signature(shingles)
        bands = (
            (signatures.reshape(-1, *band_coeffs.shape) * band_coeffs)
            .sum(axis=2)
            .view(np.int64)
        )
        n_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "weight": np.maximum(
                    n_bytes, likeness.chunk_bytes // likeness.chunk_documents
                ),
                "fingerprint": [xxh3_128_digest(shingles) for shingles in shingle_sets],
                "bands": pa.FixedSizeListArray.from_arrays(bands.ravel(), n_bands).cast(
                    pa.list_(pa.int64())
                ),
            }
        )


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``band``, ``doc_id`` and ``leader`` for each member of a bucket with more than one member."""
    doc_bands = sketches.select(F.explode("bands").alias("band"), "doc_id")
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    return skew_safe_join(
        doc_bands, buckets.filter("members > 1").drop("members"), "band"
    )


def _assign_to_min_leader(members: DataFrame) -> DataFrame:
    """Assign each document to its smallest leader's neighbourhood, setting ``meets_all`` only for the leader."""
    assignments = (
        members.groupBy("doc_id")
        .agg(F.min("leader").alias("leader"))
        .filter("doc_id != leader")
    )
    neighbours = assignments.select(
        "leader", F.explode(F.array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    return materialize(
        neighbours.withColumn("meets_all", F.col("doc_id") == F.col("leader"))
    )


def _find_unresolved_neighbourhoods(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components, keyed by leader.

    ``meets_all`` is set for documents outside the neighbourhood's largest component.
    """
    labelled = members.join(components.toDF("doc_id", "component"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    buckets = labelled.groupBy("band").agg(
        (F.min("component") != F.max("component")).alias("is_open")
    )
    unresolved = skew_safe_join(
        labelled, buckets.filter("is_open"), "band", "left_semi"
    )
    neighbours = materialize(
        unresolved.select("leader", "doc_id", "component").distinct()
    )
    sizes = neighbours.groupBy("leader", "component").count()
    largest = sizes.groupBy("leader").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    is_probe = (F.col("component") != F.col("largest")).alias("meets_all")
    return materialize(
        skew_safe_join(neighbours, largest, "leader").select(
            "leader", "doc_id", is_probe
        )
    )


def _prune_isolated_candidates(
    neighbours: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Prune documents from oversized neighbourhoods when they provably have no match there.

    Documents generated from one template often share buckets without being similar, and comparing them pairwise
    would take quadratic time. A document cannot match if too few of its shingles occur in any of the others.
    """
    probe_counts = neighbours.filter("meets_all").groupBy("leader").count()
    oversized = materialize(
        probe_counts.filter(F.col("count") > likeness.chunk_documents)
    )
    if oversized.isEmpty():
        return neighbours

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            shingles, first_indices, doc_freqs = np.unique(
                np.concatenate(shingle_sets), return_index=True, return_counts=True
            )
            doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[first_indices]
            columns = [
                shingles.view(np.int64),
                doc_freqs,
                batch["doc_id"].take(doc_indices),
                sizes[doc_indices],
            ]
            yield pa.record_batch(
                columns, names=["shingle", "holders", "doc_id", "n_shingles"]
            )

    oversized_members = neighbours.join(oversized, "leader", "left_semi")
    isolated = (
        DocIdSet(oversized_members.select("doc_id").distinct())
        .select_from(texts)
        .mapInArrow(
            count_shingles,
            "shingle bigint, holders bigint, doc_id bigint, n_shingles bigint",
        )
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("doc_id", "size")
        .agg(F.count("*").alias("unshared"))
        .filter(f"100 * (size - unshared) < {likeness.percent} * size")
    )
    return materialize(
        neighbours.join(
            oversized_members.join(isolated, "doc_id", "left_semi"),
            ["leader", "doc_id"],
            "left_anti",
        )
    )


def _verify_candidate_links(
    neighbours: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    likeness: MinHashConfig,
) -> DataFrame:
    """Return links connecting each probe document (``meets_all``) to every similar document in its neighbourhood.

    Each neighbourhood is hash-partitioned into a grid: every document is assigned a column, and probes are also
    assigned a row. Each tile compares one row with one column.
    """
    weighted = neighbours.join(sketches.select("doc_id", "weight"), "doc_id")
    chunk_fraction = F.least(F.col("weight") / likeness.chunk_bytes, F.lit(1.0)).cast(
        "decimal(10, 9)"
    )
    grids = weighted.groupBy("leader").agg(
        F.ceil(F.sum(F.when(F.col("meets_all"), chunk_fraction)))
        .cast("bigint")
        .alias("n_rows"),
        F.ceil(F.sum(chunk_fraction)).cast("bigint").alias("n_columns"),
    )
    n_rows = F.col("n_rows")
    n_columns = F.col("n_columns")
    row = F.pmod(F.xxhash64("doc_id"), n_rows)
    column = F.pmod(F.xxhash64("doc_id"), n_columns)
    column_tiles = F.sequence(column, (n_rows - 1) * n_columns + column, n_columns)
    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = F.when(
        F.col("meets_all"), F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), likeness.shingle_words
        )
        roots = ids[find_component_roots(shingle_sets, likeness.percent)]
        return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})

    return materialize(
        skew_safe_join(weighted, grids.filter(n_rows > 0), "leader")
        .join(texts, "doc_id")
        .select("leader", F.explode(tiles).alias("tile"), "doc_id", "text")
        .repartition(get_shuffle_partitions(texts.sparkSession), "leader", "tile")
        .groupBy("leader", "tile")
        .applyInArrow(find_tile_links, "doc_id bigint, root bigint")
    )
