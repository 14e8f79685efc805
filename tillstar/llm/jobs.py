"""Job entry points that run the operators on a data directory with production settings.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``labels.parquet`` (``doc_id``, ``quality``) and ``pages.parquet`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.corpus import read_corpus_table
from tillstar.llm.exact_dedup import find_exact_duplicates
from tillstar.llm.extraction import extract_main_text, fit_block_model
from tillstar.llm.language import fit_language_model, identify_languages
from tillstar.llm.line_dedup import remove_repeated_lines
from tillstar.llm.minhash import MinHashConfig, find_near_duplicates
from tillstar.llm.mixing import DataMixture, mix_sources
from tillstar.llm.packing import tokenize_into_pieces, pack_pieces
from tillstar.llm.quality import extract_document_features, fit_quality_model
from tillstar.llm.search import build_index, search
from tillstar.llm.token_counts import count_tokens
from tillstar.llm.vocabularies import load_vocabulary
from tillstar.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 2048


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality classifier's training labels, excluding the holdout split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def build_default_mix(docs: DataFrame) -> DataMixture:
    """Build a mixture with the corpus's word count, source weights cycling through 1, 2, 3, and at most 3 epochs."""
    return mix_sources(
        docs, (F.col("source_number") - 1) % 3 + 1, share=1.0, max_epochs=3
    )


def tokenize_default_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with word BPE, append end token 0, and split them into pieces that fit in a sequence."""
    vocabulary = load_vocabulary("word_bpe_49k.json", tokenizer_dir)
    return tokenize_into_pieces(docs, vocabulary, capacity=SEQUENCE_LENGTH, end_id=0)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        MinHashConfig(shingle_words, percent),
    )


def similar_documents(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 20
) -> DataFrame:
    """Run a BM25 search, querying with the full text of each document whose id is a multiple of ``query_every``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    queries = docs.filter(F.col("doc_id") % query_every == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search(build_index(docs), queries, k)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model on the documents and identify each page's language from its text, markup and URL."""
    model = fit_language_model(read_corpus_table(spark, data_dir, "documents"))
    return identify_languages(read_corpus_table(spark, data_dir, "pages"), model)


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_default_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and flag the one to keep in each group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "bucket", "link"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = extract_main_text(pages, fit_block_model(pages))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "piece_bpe_32k.model",
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length ``limit``."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        load_vocabulary(tokenizer, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "n_chunks",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and report the number of words sampled from each document."""
    mix = build_default_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_counts = mix.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return mix.documents.join(sampled_counts, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Train the quality classifier on the 80% training split and score every document."""
    features = materialize(
        extract_document_features(read_corpus_table(spark, data_dir, "documents"))
    )
    model = fit_quality_model(features, read_training_labels(spark, data_dir))
    score = model.score(F.col("statistics")).alias("score")
    scored = features.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
