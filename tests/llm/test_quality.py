import zlib
from itertools import compress

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    documents,
    generate_text,
    read_table_rows,
)
from tillstar.llm.jobs import quality_scores, read_training_labels
from tillstar.llm.quality import (
    extract_document_features,
    drop_low_quality_documents,
    fit_quality_model,
    extract_text_features,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_spam_text(seed):
    """Generate synthetic spam: all-caps text, symbol-heavy text or a single repeated word."""
    text = generate_text(seed, 40 + seed)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " ### "),
        "buy " * (40 + seed),
    ][seed % 3]


def build_feature_matrix(texts):
    return np.array([extract_text_features((text or "").encode()) for text in texts])


def test_job_is_accurate_on_held_out_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in quality_scores(spark, sample_dir).collect()
    }
    assert sorted(predictions) == sorted(row[0] for row in read_table_rows(sample_dir))
    for doc_id, held_out, score, predicted in predictions.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    assert not any(
        predictions[row.doc_id].held_out
        for row in read_training_labels(spark, sample_dir).collect()
    )
    labels = read_table_rows(sample_dir, "labels")
    is_correct = [
        predictions[doc_id].predicted == quality
        for doc_id, quality, _ in labels
        if predictions[doc_id].held_out
    ]
    assert np.mean(is_correct) > 0.97


def test_model_matches_reference_discriminant_and_filters_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 1 + n**2 // 20) if n % 4 else generate_spam_text(n))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    features_df = extract_document_features(documents(spark, rows))
    model = fit_quality_model(
        features_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        pooling=0.5,
        shrinkage=0.2,
    )

    train_features = build_feature_matrix(text for _, text in rows)
    test_features = build_feature_matrix(row[1] for row in EDGE_CASE_ROWS)
    samples_by_class = [
        train_features[::4],
        np.delete(train_features, slice(None, None, 4), axis=0),
    ]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in samples_by_class)
        / 200
    )
    for samples, class_model in zip(samples_by_class, (model.poor, model.good)):
        covariance = 0.4 * (np.cov(samples.T, bias=True) + pooled_cov) + np.diag(
            0.2 * train_features.var(axis=0) + 1e-6
        )
        centered = test_features - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        expected = (
            np.log((len(samples) + 1) / 202)
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )
        assert class_model.log_density(test_features) == pytest.approx(expected)
    unseen_features = build_feature_matrix(
        [
            generate_text(500, 90),
            generate_spam_text(501),
            generate_spam_text(502),
            generate_spam_text(503),
        ]
    )
    assert model.probabilities(unseen_features).round().tolist() == [1, 0, 0, 0]

    docs_df = make_edge_case_documents(spark)
    filtered_df = drop_low_quality_documents(docs_df, model, 0.3)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row[:4] for row in filtered_df.collect()] == list(
        compress(EDGE_CASE_ROWS, model.probabilities(test_features) >= 0.3)
    )


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 0), (2, 1)], 1 / 2)]
)
def test_too_few_or_identical_examples_yield_smoothed_class_prior(spark, labels, score):
    docs_df = documents(spark, [(doc_id, "same") for doc_id, _ in labels])
    model = fit_quality_model(
        extract_document_features(docs_df), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert model.probabilities(build_feature_matrix(["", "same"])) == pytest.approx(
        [score, score]
    )
    assert drop_low_quality_documents(docs_df, model, 0.3).count() == len(labels)
