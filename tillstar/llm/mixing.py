"""Mix sources to target weights by sampling fixed-length blocks, using only built-in DataFrame functions.

1. Each source's documents are concatenated in pseudorandom order and split into blocks of equal length.
2. Each output shard samples how many of its slots go to each source. The distribution is multinomial, conditioned
   on the source totals: sampling is without replacement, so shards vary randomly while every target is still met.
3. Each source's slots are numbered across shards and mapped to blocks through a permutation of its block numbers.
   Each epoch uses its own permutation, so no block repeats until all blocks have been used.
4. Blocks are joined to slots on source and block number.

Tokens are words delimited by ASCII whitespace. All randomness comes from seeded hashes, so reruns and task retries
are deterministic. The mixture is computed from token counts alone, and no source has to fit in a single task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.corpus import WORD_PATTERN, select_unique_texts, deduplicate_by_doc_id
from tillstar.operators.ordering import with_position, with_running_totals
from tillstar.sources.scratch import materialize

SHUFFLE_ROUNDS = 48
DRAWS_PER_ROW = 4096


class DataMixture(NamedTuple):
    """A sampled data mixture.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``spans`` describes the output: each row places ``length`` tokens of ``doc_id``, beginning at token ``start``,
    at ``offset`` within the block in ``slot`` of ``shard``, as part of its source's ``epoch``. All indices are
    zero-based.
    """

    documents: DataFrame
    spans: DataFrame


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> DataMixture:
    """Sample ``share`` times the corpus's token count, meeting each ``source``'s target to the nearest token.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_number``, the source's one-based rank
    in code point order. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources by weight. Sources with a null or non-positive weight are not sampled.

    A null source is treated as a regular source and sorts last. Null and empty texts have size 0 and are never
    sampled; long texts span multiple blocks. Rows with the same id are treated as one document, and rows with a
    null id are dropped. Other columns are ignored. Empty input returns an empty mixture.
    """
    size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_sizes = materialize(
        select_unique_texts(docs, "source").select("doc_id", "source", size)
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_position(sources, [F.asc_nulls_last("source")]).withColumnRenamed(
        "position", "source_number"
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    sources = _with_token_targets(sources, share, max_epochs)

    source_lookup = sources.withColumnRenamed("source", "name")
    documents = materialize(
        doc_sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("name")))
    )
    slots = _sample_blocks(sources, block_tokens, shard_blocks, seed)
    spans = (
        _pack_blocks(documents, block_tokens, seed)
        .join(slots, ["source_number", "block"])
        .withColumn("length", F.least("length", F.col("wanted") - F.col("offset")))
        .filter("length > 0")
    )
    return DataMixture(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        spans.select("shard", "slot", "offset", "doc_id", "start", "length", "epoch"),
    )


def build_mixed_documents(docs: DataFrame, mix: DataMixture) -> DataFrame:
    """Return the mixture with the columns of ``docs``, one row per contiguous run of words sampled in an epoch.

    Fully sampled texts are unchanged. In a source's final, partial epoch, a text that extends beyond the sampled
    blocks is trimmed to the words inside them. Non-adjacent words are never concatenated.
    """
    # Gaps and islands: adjacent spans have the same number of skipped words before them.
    cumulative_length = F.sum("length").over(
        Window.partitionBy("doc_id", "epoch").orderBy("start")
    )
    runs = (
        mix.spans.withColumn(
            "left_out", F.col("start") + F.col("length") - cumulative_length
        )
        .groupBy("doc_id", "epoch", "left_out")
        .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
        .join(mix.documents.select("doc_id", "size"), "doc_id")
    )
    doc_runs = (
        deduplicate_by_doc_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(runs, "doc_id")
    )

    words_with_whitespace = F.regexp_extract_all(
        "row.text", F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
    )
    sliced_text = F.array_join(
        F.slice(
            words_with_whitespace,
            F.col("start").cast("int") + 1,
            F.col("length").cast("int"),
        ),
        "",
    )
    text = F.when(F.col("length") == F.col("size"), F.col("row.text")).otherwise(
        sliced_text
    )
    return doc_runs.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which is a bijection for every size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _with_token_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: the source's weight times a common scale factor, limited to its cap.

    Sources saturate in order of cap / weight. Assuming that all sources before a given one are saturated yields a
    lower bound on the scale factor, which is exact for the first unsaturated source.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    total_tokens, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum(weight))
    ).first()
    ordered = sources.filter(weight > 0).withColumn("full_at", cap / weight)
    ordered = with_running_totals(
        ordered, ["full_at", "source_number"], {"ceilings": cap, "weights": weight}
    )
    remaining_tokens = share * total_tokens - (F.col("ceilings") - cap)
    remaining_weight = F.greatest(total_weight - (F.col("weights") - weight), weight)
    scale = ordered.agg(F.max(remaining_tokens / remaining_weight)).first()[0] or 0.0
    return sources.withColumn("target", F.least(weight * scale, cap.cast("double")))


def _pack_blocks(documents: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Split each source into blocks, returning one row per document span with its ``block`` and ``offset``."""
    sort_key = F.xxhash64(F.lit(seed), "doc_id").alias("lot")
    keyed_docs = documents.filter("size > 0").select(
        "source_number", "doc_id", "size", sort_key
    )
    doc_offsets = with_running_totals(
        keyed_docs, ["lot", "doc_id"], {"stop": F.col("size")}, ["source_number"]
    )
    blocks = F.expr(
        f"sequence((stop - size) div {block_tokens}, (stop - 1) div {block_tokens})"
    )
    doc_start = F.col("stop") - F.col("size")
    block_start = F.col("block") * block_tokens
    span_start = F.greatest(doc_start, block_start)
    return doc_offsets.withColumn("block", F.explode(blocks)).select(
        "source_number",
        "block",
        (span_start - block_start).alias("offset"),
        "doc_id",
        (span_start - doc_start).alias("start"),
        (F.least("stop", block_start + block_tokens) - span_start).alias("length"),
    )


def _sample_blocks(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return one row per ``shard`` and ``slot`` with its source, ``epoch``, ``block`` and remaining token quota.

    The remaining quota is in ``wanted``. A source's partial block always comes last in each epoch, so the number
    of tokens before any draw can be computed without a running total.
    """
    quotas = (
        sources.select(
            "source_number",
            "source_size",
            F.round("target").cast("bigint").alias("quota"),
        )
        .filter("quota > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_tokens))
        .withColumn(
            "draws",
            F.expr(
                f"quota div source_size * blocks + ceil(quota % source_size / {block_tokens})"
            ),
        )
    )
    slot_counts = allocate_shard_slots(quotas, shard_blocks, seed)
    slot_counts = with_running_totals(
        slot_counts, ["shard"], {"drawn": F.col("slots")}, ["source_number"]
    )
    draws = (
        slot_counts.join(quotas, "source_number")
        .withColumn("draw", F.explode(F.expr("sequence(drawn - slots, drawn - 1)")))
        .withColumns(
            {"epoch": F.expr("draw div blocks"), "place": F.expr("draw % blocks")}
        )
    )
    position = F.col("place")
    n_full_blocks = F.expr(f"source_size div {block_tokens}")
    permuted_block = permute_index(
        position, n_full_blocks, F.xxhash64(F.lit(seed), "source_number", "epoch")
    )
    sort_key = F.xxhash64(F.lit(seed), "source_number", "draw")
    return draws.select(
        "shard",
        (
            F.row_number().over(
                Window.partitionBy("shard").orderBy(sort_key, "source_number", "draw")
            )
            - 1
        ).alias("slot"),
        "source_number",
        "epoch",
        F.when(position < n_full_blocks, permuted_block)
        .otherwise(position)
        .alias("block"),
        F.expr(f"quota - epoch * source_size - place * {block_tokens}").alias("wanted"),
    )


def allocate_shard_slots(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Randomly distribute each source's ``draws`` across shards and count the ``slots`` per source and ``shard``."""
    total_draws = quotas.agg(F.sum("draws")).first()[0] or 1
    draw_ranges = with_running_totals(
        quotas.select("source_number", "draws"),
        ["source_number"],
        {"stop": F.col("draws")},
    )
    permuted_draws = (
        draw_ranges.withColumn(
            "first",
            F.explode(F.expr(f"sequence(stop - draws, stop - 1, {DRAWS_PER_ROW})")),
        )
        .repartition("first")
        .withColumn(
            "ticket",
            F.explode(
                F.expr(f"sequence(first, least(first + {DRAWS_PER_ROW}, stop) - 1)")
            ),
        )
        .withColumn(
            "place", permute_index(F.col("ticket"), F.lit(total_draws), F.lit(seed))
        )
    )
    shard = F.expr(f"place div {shard_blocks}").alias("shard")
    return permuted_draws.groupBy("source_number", shard).agg(
        F.count("*").alias("slots")
    )
