"""Language identification for web pages by Bayesian fusion of text, markup and URL evidence.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes over hashed byte 4-grams, trained on all labelled documents. The other factors are
estimated from the pages themselves: each page votes for its text's predicted language, weighted by confidence.
The host prior uses hierarchical smoothing (global, domain suffix, site, host), so an unseen host backs off to its
site or suffix, while a large host is dominated by its own counts. Estimates are leave-one-out: a page's own vote
is excluded from its evidence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.corpus import coalesce_empty
from tillstar.llm.extraction import BlockModel
from tillstar.llm.page_blocks import parse_page
from tillstar.operators.joins import skew_safe_join
from tillstar.params import ParameterError
from tillstar.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
NGRAM_BYTES = 4
NGRAM_HASH_BITS = 16

# Interpolate each language with a shared background distribution, so that unseen n-grams favour no language.
BACKGROUND_WEIGHT = 0.01

# Matches a host's top-level domain, or a country-code second-level domain such as co.uk or com.au.
DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*)$"


@dataclass(frozen=True)
class NgramLanguageModel:
    """The supported ``languages`` and a matrix of log-probabilities indexed by n-gram hash and language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: str) -> np.ndarray:
        """Return each language's log-likelihood relative to the most likely language.

        The n-grams overlap, so scores are divided by the n-gram length to count each byte only once.
        """
        ngrams, counts = np.unique(_hash_ngrams(text), return_counts=True)
        scores = counts @ self.log_probabilities[ngrams] / NGRAM_BYTES
        return scores - scores.max()


def fit_language_model(
    docs: DataFrame, *, max_languages: int = 300
) -> NgramLanguageModel:
    """Fit an n-gram model on the full ``text`` of every document with a ``lang`` label.

    With no labelled text, the only language is ``und``. The model uses 256 KB per language, and more than
    ``max_languages`` languages raises ``ParameterError``.
    """
    if docs.select("lang").dropna().distinct().count() > max_languages:
        raise ParameterError(f"the documents have more than {max_languages} languages")
    ngram_counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(_count_ngrams, "lang string, gram bigint, times bigint")
    )
    ngram_counts = (
        ngram_counts.groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    languages = sorted(ngram_counts["lang"].unique().to_pylist())
    if not languages:
        return NgramLanguageModel(
            [UNDETERMINED_LANGUAGE], np.zeros((1 << NGRAM_HASH_BITS, 1), np.float32)
        )

    counts = np.zeros((1 << NGRAM_HASH_BITS, len(languages)))
    counts[
        ngram_counts["gram"].to_numpy(),
        pc.index_in(ngram_counts["lang"], pa.array(languages)).to_numpy(),
    ] = ngram_counts["times"]
    probs = counts / counts.sum(axis=0)
    background = (probs.mean(axis=1, keepdims=True) + 1 / len(counts)) / 2
    return NgramLanguageModel(
        languages,
        np.log((1 - BACKGROUND_WEIGHT) * probs + BACKGROUND_WEIGHT * background).astype(
            np.float32
        ),
    )


def identify_languages(
    pages: DataFrame,
    model: NgramLanguageModel,
    *,
    prior_strength: float = 5.0,
    declared_accuracy: float = 0.9,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``language``, ``confidence``, ``text_language`` and ``declared`` for each row.

    ``prior_strength`` is the pseudocount, in pages, that each level of the hierarchy inherits from its parent.
    ``declared_accuracy`` is the prior probability that a page's declared language is correct.

    Missing evidence, such as a null URL or empty text, is ignored; with no evidence at all the language is
    ``und``. Ties are broken alphabetically. Long pages are not truncated. Each row is classified and votes
    separately, even if its id is null or duplicated. Other columns are ignored. Empty input returns no rows.
    """
    evidence = materialize(_extract_page_evidence(pages, model))
    languages = F.array(*map(F.lit, model.languages))
    global_votes, declared_page_votes = _aggregate_global_votes(
        evidence, model.languages
    )

    def leave_one_out(votes: Column, language: Column) -> Column:
        own_vote = F.when(F.col("text_language") == language, F.col("vote"))
        return F.greatest(
            F.zeroifnull(votes[language]) - F.zeroifnull(own_vote), F.lit(0)
        ).cast("double")

    def smooth_votes(votes: Column) -> Column:
        return F.zip_with(
            languages,
            "prior",
            lambda language, parent_prior: leave_one_out(votes, language)
            + prior_strength * parent_prior,
        )

    df = evidence.withColumn(
        "prior", F.array_repeat(F.lit(1 / len(model.languages)), len(model.languages))
    )
    df = _with_normalised_weights(df, "prior", smooth_votes(global_votes))
    for level in ("suffix", "site", "host"):
        df = _with_normalised_weights(
            _with_votes_by_key(df, evidence, level),
            "prior",
            smooth_votes(F.col("votes")),
        )

    def score_language(language: Column, index: Column) -> Column:
        declared = F.col("declared")
        error_prob = (1 - declared_accuracy) / len(model.languages)
        declared_prior = F.when(declared == language, declared_accuracy).otherwise(
            error_prob
        )
        smoothed_votes = (
            leave_one_out(F.col("votes"), language) + prior_strength * declared_prior
        )
        declared_likelihood = F.when(
            declared.isNotNull(),
            smoothed_votes
            / (leave_one_out(declared_page_votes, language) + prior_strength),
        )
        return (
            F.col("likelihoods")[index]
            * F.coalesce(declared_likelihood, F.lit(1.0))
            * F.col("prior")[index]
        )

    df = _with_normalised_weights(
        _with_votes_by_key(df, evidence, "declared"),
        "posterior",
        F.transform(languages, score_language),
    )
    confidence = F.array_max("posterior")
    predicted_language = F.get(
        languages, (F.array_position("posterior", confidence) - 1).cast("int")
    )
    has_evidence = F.coalesce("text_language", "declared", "host").isNotNull()
    return df.select(
        "page_id",
        "url",
        F.when(has_evidence, predicted_language)
        .otherwise(UNDETERMINED_LANGUAGE)
        .alias("language"),
        F.when(has_evidence, confidence).otherwise(0.0).alias("confidence"),
        "text_language",
        "declared",
    )


def _hash_ngrams(text: str) -> np.ndarray:
    data = f" {text.lower()} ".encode()
    ngrams = np.ndarray(max(len(data) - NGRAM_BYTES + 1, 0), "<u4", data, strides=(1,))
    return (ngrams * np.uint32(0x9E3779B1)) >> (32 - NGRAM_HASH_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(1 << NGRAM_HASH_BITS, np.int64))
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            np.add.at(
                counts_by_language[language],
                _hash_ngrams(text.as_py()).astype(np.intp),
                1,
            )
    for language, counts in counts_by_language.items():
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(ngrams)),
                "gram": ngrams,
                "times": counts[ngrams],
            }
        )


def _extract_page_evidence(pages: DataFrame, model: NgramLanguageModel) -> DataFrame:
    """Extract text, markup and URL features for each page.

    ``vote`` is the probability margin between the text's two most likely languages, from 0 to 1.
    """
    result_type = pa.struct(
        {
            "likelihoods": pa.list_(pa.float64()),
            "text_language": pa.string(),
            "vote": pa.float64(),
            "tag": pa.string(),
        }
    )

    def score_page(html: str) -> tuple:
        page = parse_page(html)
        text = BlockModel().main_text(page) or " ".join(
            block.text for block in page.blocks
        )
        likelihoods = np.exp(model.log_likelihoods(text))
        vote = (1 - sorted([0, *likelihoods])[-2]) / likelihoods.sum()
        return (
            likelihoods.tolist(),
            model.languages[likelihoods.argmax()] if vote else None,
            vote,
            page.language,
        )

    @F.arrow_udf(
        "likelihoods array<double>, text_language string, vote double, tag string"
    )
    def score_pages(html_batch: pa.Array) -> pa.Array:
        return pa.array([score_page(html.as_py()) for html in html_batch], result_type)

    def extract_or_null(text: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(F.lower(text), pattern, 1), F.lit(""))

    host = extract_or_null(
        F.col("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])",
    )
    return pages.select(
        "page_id",
        "url",
        host.alias("host"),
        score_pages(coalesce_empty("html")).alias("read"),
    ).select(
        "page_id",
        "url",
        "host",
        extract_or_null(
            F.col("host"), rf"(?:^|\.)([^.]+\.{DOMAIN_SUFFIX_PATTERN})"
        ).alias("site"),
        extract_or_null(F.col("host"), rf"\.({DOMAIN_SUFFIX_PATTERN})").alias("suffix"),
        extract_or_null(F.col("read.tag"), r"^\s*([a-z]{2,3})(?![a-z])").alias(
            "declared"
        ),
        "read.likelihoods",
        "read.text_language",
        # Cast to decimal so that sums do not depend on aggregation order.
        F.col("read.vote").cast("decimal(7, 6)").alias("vote"),
    )


def _aggregate_global_votes(
    evidence: DataFrame, languages: list[str]
) -> tuple[Column, Column]:
    """Return two maps from language to total votes: one over all pages, one over pages that declare a language."""
    declared_page_vote = F.when(F.col("declared").isNotNull(), F.col("vote"))
    rows = (
        evidence.groupBy("text_language")
        .agg(F.sum("vote"), F.zeroifnull(F.sum(declared_page_vote)))
        .collect()
    )
    totals = dict.fromkeys(languages, (0, 0)) | {
        language: votes for language, *votes in rows if language is not None
    }
    keys = F.array(*map(F.lit, totals))
    return tuple(
        F.map_from_arrays(keys, F.array(*map(F.lit, votes)))
        for votes in zip(*totals.values())
    )


def _with_votes_by_key(df: DataFrame, evidence: DataFrame, key: str) -> DataFrame:
    """Add ``votes``, a map from language to total votes over pages sharing the row's ``key``; null if unmatched."""
    totals = (
        evidence.dropna(subset=[key, "text_language"])
        .groupBy(key, "text_language")
        .agg(F.sum("vote").alias("vote"))
    )
    votes = totals.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("text_language", "vote"))).alias(
            "votes"
        )
    )
    return skew_safe_join(df.drop("votes"), votes, key, "left")


def _with_normalised_weights(
    df: DataFrame, col_name: str, weights: Column
) -> DataFrame:
    df = df.withColumn(col_name, weights).withColumn(
        "total", F.aggregate(col_name, F.lit(0.0), lambda acc, x: acc + x)
    )
    return df.withColumn(
        col_name, F.transform(col_name, lambda weight: weight / F.col("total"))
    ).drop("total")
