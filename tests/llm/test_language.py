"""Tests for language identification. All pages and URLs defined here are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    LONG_TEXT,
    make_edge_case_documents,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tillstar.llm.corpus import read_corpus_table
from tillstar.llm.jobs import page_languages
from tillstar.llm.language import fit_language_model, identify_languages
from tillstar.params import ParameterError

PAGES_SCHEMA = "page_id bigint, url string, html string"
ENGLISH_TEXT = "the weather was fine and the children were playing with their friends in the garden"
GERMAN_TEXT = (
    "das wetter war schön und die kinder spielten mit ihren freunden im garten"
)


def test_text_model_is_accurate_on_held_out_documents(spark, sample_dir):
    model = fit_language_model(
        read_corpus_table(spark, sample_dir, "documents").filter(
            F.col("doc_id") % 5 > 0
        )
    )
    held_out = [
        (text, lang)
        for doc_id, text, lang, *_ in read_table_rows(sample_dir)
        if doc_id % 5 == 0
    ]
    assert (
        np.mean(
            [
                model.languages[model.log_likelihoods(text).argmax()] == lang
                for text, lang in held_out
            ]
        )
        > 0.97
    )


def test_job_predictions_match_language_in_url_path(spark, sample_dir):
    predictions = page_languages(spark, sample_dir).collect()
    assert sorted(row.page_id for row in predictions) == sorted(
        row[0] for row in read_table_rows(sample_dir, "pages")
    )
    assert np.mean([f"/{row.language}/" in row.url for row in predictions]) > 0.97


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, as_if_large
):
    model = fit_language_model(
        documents(
            spark,
            [
                (1, ENGLISH_TEXT, "en"),
                (2, GERMAN_TEXT, "de"),
                (3, None, "fr"),
                (4, "x", None),
            ],
        )
    )
    background_rows = [
        (None, f"http://site{n}.de/", f'<html lang="de"><p>{GERMAN_TEXT}')
        for n in range(30)
    ]
    background_rows += [
        (None, f"http://site{n}.com/", f'<html lang="en"><p>{ENGLISH_TEXT}')
        for n in range(200)
    ]
    background_rows += [(None, "https://www.expats.de/", ENGLISH_TEXT)] * 20 + [
        (None, "https://amt.expats.de/", GERMAN_TEXT)
    ] * 8
    cases = {
        "suffix": ("HTTP://user@New.DE.:80/x", None, "de"),
        "site": ("http://new.expats.de", "", "en"),
        "host": ("http://amt.expats.de", "", "de"),
        "corpus": ("http://10.0.0.1/", "", "en"),
        "markup": ("http://new.org", '<html lang="DE-at">', "de"),
        "markup alone": (None, '<html lang="de">', "de"),
        "text": (
            "http://amt.expats.de",
            f'<html lang="de"><nav>{GERMAN_TEXT}</nav><main>{ENGLISH_TEXT}</main>',
            "en",
        ),
        "end of a long text": ("no address", "0 " * 500_000 + GERMAN_TEXT * 3, "de"),
        "nothing": (None, None, "und"),
    }
    case_rows = [
        (page_id, url, page_html)
        for page_id, (url, page_html, _) in enumerate(cases.values())
    ]
    predictions = identify_languages(
        with_conflicting_columns(
            spark.createDataFrame(background_rows + case_rows, PAGES_SCHEMA)
        ),
        model,
    ).collect()
    assert len(predictions) == len(background_rows + case_rows) and all(
        0 <= row.confidence <= 1 for row in predictions
    )
    language_by_case = {
        list(cases)[row.page_id]: row.language
        for row in predictions
        if row.page_id is not None
    }
    assert language_by_case == {
        name: language for name, (_, _, language) in cases.items()
    }


def test_page_is_excluded_from_its_own_prior_and_ties_break_alphabetically(spark):
    model = fit_language_model(
        documents(spark, [(1, ENGLISH_TEXT, "en"), (2, GERMAN_TEXT, "de")])
    )
    likelihoods = np.exp(model.log_likelihoods("gar"))
    for page_html, confidence in (
        ("gar", likelihoods.max() / likelihoods.sum()),
        ("", 0.5),
    ):
        prediction = identify_languages(
            spark.createDataFrame([(1, "http://a.b.de", page_html)], PAGES_SCHEMA),
            model,
        ).first()
        assert (prediction.language, prediction.confidence) == (
            "de",
            pytest.approx(confidence),
        )


def test_handles_edge_cases_and_empty_input(spark):
    model = fit_language_model(make_edge_case_documents(spark))
    assert (
        model.languages == ["en", "fr"]
        and model.log_likelihoods(LONG_TEXT).argmax() == 0
    )
    assert identify_languages(spark.createDataFrame([], PAGES_SCHEMA), model).isEmpty()
    pages = spark.createDataFrame([(1, "http://a.de", GERMAN_TEXT)], PAGES_SCHEMA)
    assert (
        identify_languages(pages, fit_language_model(documents(spark, [])))
        .first()
        .language
        == "und"
    )
    with pytest.raises(ParameterError):
        fit_language_model(make_edge_case_documents(spark), max_languages=1)
