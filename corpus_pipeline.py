"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve their input columns. Null text is
treated as empty, texts are processed in full regardless of length, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.corpus import DocIdSet, with_small_arrow_batches, read_corpus_table
from tillstar.llm.exact_dedup import drop_exact_duplicates
from tillstar.llm.jobs import (
    QUALITY_THRESHOLD,
    SEQUENCE_LENGTH,
    build_default_mix,
    tokenize_default_pieces,
    read_training_labels,
)
from tillstar.llm.minhash import MinHashConfig, drop_near_duplicates
from tillstar.llm.mixing import build_mixed_documents
from tillstar.llm.packing import pack_pieces
from tillstar.llm.quality import (
    extract_document_features,
    drop_low_quality_documents,
    fit_quality_model,
)
from tillstar.session import build_session
from tillstar.sources.scratch import get_current_scratch_dir, materialize, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop the rows it rejects, regardless of their id."""
    docs = with_small_arrow_batches(docs)
    labels = read_training_labels(spark, sf_dir)
    # Materialize first so that no task needs two Python workers, one for feature extraction and one for fitting.
    features = materialize(
        extract_document_features(DocIdSet(labels).select_from(docs))
    )
    model = fit_quality_model(features, labels)
    return drop_low_quality_documents(docs, model, QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace.

    Keeps the longest text, breaking ties by smallest id. Rows with a null id are kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents connected by at least 80% Jaccard similarity of their five-word shingles.

    Keeps the smallest id in each cluster. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat or slice documents so each source meets its target share. Rows with a null id are not sampled.

    Repeated documents keep their id. Each contiguous span of a sliced document becomes its own row with the same id.
    ``n_chars``, if present, is recomputed from the sampled text.
    """
    mixed = build_mixed_documents(docs, build_default_mix(docs))
    return (
        mixed.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else mixed
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and return each piece's ``ids`` with its sequence and offset."""
    return pack_pieces(
        tokenize_default_pieces(with_small_arrow_batches(docs)), SEQUENCE_LENGTH
    )


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = get_current_scratch_dir(spark).keep(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
