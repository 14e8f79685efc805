"""Line-level deduplication: remove later occurrences of repeated runs of lines using a suffix array over line ids."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.arrays import sizes_to_offsets, rebatch_by_text_size
from tillstar.llm.corpus import WHITESPACE, select_unique_texts
from tillstar.llm.suffix_array import find_longest_previous_matches
from tillstar.sources.scratch import get_current_scratch_dir, materialize, scratch_scope

_RUNS_TYPE = "array<struct<start: int, length: int>>"


def remove_repeated_lines(
    docs: DataFrame, *, suffixes_per_slice: int = 100_000
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``lines_removed`` and the removed ``runs`` for each document.

    A run of consecutive lines of any length is removed if an identical run starts earlier, either in a document
    with a smaller id or in the same document. Runs of only blank lines are kept, since they are formatting rather
    than content. ``runs`` lists the maximal removed runs as a zero-based ``start`` line and a ``length``; they may
    overlap. Lines are split on line feeds and compared exactly, using a 128-bit hash.

    Null text is treated as empty, and text with nothing to remove is unchanged. Long texts are not truncated. Rows
    with the same id are treated as one document, and rows with a null id are dropped. Other columns are ignored.
    Empty input returns no rows.
    """
    texts = select_unique_texts(docs)
    outer_scratch_dir = get_current_scratch_dir(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        lines = texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")
        )
        line_hashes = materialize(
            lines.select("doc_id", "pos", F.unhex(F.md5("line")).alias("symbol"))
        )
        runs = outer_scratch_dir.keep(
            _find_maximal_runs(
                find_longest_previous_matches(line_hashes, suffixes_per_slice)
            )
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 4 << 20):
            rows = zip(batch["text"].to_pylist(), batch["runs"].to_pylist())
            deduped_texts, removed_counts, removed_runs = zip(
                *(_remove_runs(*row) for row in rows)
            )
            columns = [
                batch["doc_id"],
                pa.array(deduped_texts),
                pa.array(removed_counts),
                pa.array(removed_runs, batch["runs"].type),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "text", "lines_removed", "runs"]
            )

    # The runs grow with the corpus, so avoid a broadcast. A shuffle hash join shuffles each text once, with no sort.
    texts_with_runs = texts.join(runs.hint("shuffle_hash"), "doc_id", "left")
    texts_with_runs = texts_with_runs.withColumn(
        "runs", F.coalesce("runs", F.array().cast(_RUNS_TYPE))
    )
    return texts_with_runs.mapInArrow(
        deduplicate_batches,
        f"doc_id bigint, text string, lines_removed bigint, runs {_RUNS_TYPE}",
    )


def _find_maximal_runs(matches: DataFrame) -> DataFrame:
    """Collect each document's matches into ``runs``, dropping any match contained in the previous one."""
    end = F.col("pos") + F.col("length")
    run = F.struct(F.col("pos").alias("start"), "length")
    return (
        matches.withColumn(
            "covered",
            F.lag(end, 1, 0).over(Window.partitionBy("doc_id").orderBy("pos")),
        )
        .filter(end > F.col("covered"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )


def _remove_runs(text: str, runs: list[dict]) -> tuple[str, int, list[dict]]:
    if not runs:
        return text, 0, []
    lines = text.split("\n")
    nonblank_prefix_sums = sizes_to_offsets(
        np.array([bool(line.strip(WHITESPACE)) for line in lines])
    )
    keep_mask = np.ones(len(lines), bool)
    removed_runs = []
    for run in runs:
        start = run["start"]
        end = run["start"] + run["length"]
        if nonblank_prefix_sums[end] > nonblank_prefix_sums[start]:
            keep_mask[start:end] = False
            removed_runs.append(run)
    return (
        "\n".join(compress(lines, keep_mask)),
        len(lines) - int(keep_mask.sum()),
        removed_runs,
    )
