"""Tests for language identification: GRU gradients and accuracy on held-out text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.llm import byte_gru, queries
from headway.llm.corpus import read_corpus_table
from headway.llm.language_id import (
    fit_language_id_model,
    identify_languages,
    filter_by_language,
)
from tests.comparing import assert_rows_equal, records
from tests.llm.samples import SYLLABLES, documents, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id in range(20)
        for lang in SYLLABLES
    ]
    return fit_language_id_model(
        documents(spark, rows + make_edge_case_rows()), steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = byte_gru.GruWeights(
        *(param.astype(np.float64) for param in byte_gru.init_weights(3, 4, rng))
    )
    windows = rng.integers(0, 5, (9, 4))
    labels = rng.integers(0, 3, (9, 4))
    windows[6:, 0] = byte_gru.PAD_ID

    def compute_loss(perturbed_weights: byte_gru.GruWeights) -> float:
        label_probs = np.take_along_axis(
            byte_gru.predict_position_probabilities(perturbed_weights, windows),
            labels[:, None],
            axis=1,
        )[:, 0]
        return -np.log(label_probs[windows != byte_gru.PAD_ID]).mean()

    for name, gradient in (
        byte_gru.compute_gradients(weights, windows, labels)._asdict().items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                weights._replace(**{name: getattr(weights, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4, abs=0
        )


def test_prediction_uses_full_text(spark, model):
    mostly_german_text = generate_text(92, 900) + " " + generate_text(93, 9_000, "de")
    rows = [
        (1, generate_text(90, 15, "de"), "es"),
        (2, generate_text(91, 15, "es")),
        (3, mostly_german_text),
    ]
    predictions = records(
        identify_languages(documents(spark, rows), model).orderBy("doc_id")
    )
    assert [row["lang_pred"] for row in predictions] == ["de", "es", "de"]
    assert 0.05 < dict(predictions[2]["probabilities"])["en"] < 0.15


def test_segments_label_every_byte_position(spark, model):
    english_text = generate_text(94, 40, "en")
    spanish_text = generate_text(95, 40, "es")
    docs_df = documents(
        spark, [(1, f"{english_text} {spanish_text}"), (2, None)]
    ).coalesce(1)
    (_, segments), (_, null_text_segments) = sorted(
        docs_df.select("doc_id", model.segments(F.col("text"))).collect()
    )
    labels = [
        segment.lang for segment in segments for _ in range(segment.start, segment.end)
    ]
    expected_labels = ["en"] * (len(english_text) + 1) + ["es"] * len(
        spanish_text.encode()
    )
    assert (
        null_text_segments == []
        and np.mean(np.array(labels) == np.array(expected_labels)) > 0.85
    )


def test_edge_case_rows_get_a_language_only_if_they_contain_letters(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    result_df = identify_languages(docs_df, model)
    expected = [
        (row[0], any(map(str.isalpha, row[1] or ""))) for row in make_edge_case_rows()
    ]
    assert_rows_equal(result_df.select("doc_id", F.col("lang_pred") != "und"), expected)
    assert_rows_equal(
        result_df.select("doc_id", F.col("score").between(1 / 3, 1)), expected
    )
    assert result_df.filter("doc_id = 10020").select("score").distinct().count() == 2


def test_filter_drops_mixed_and_excluded_languages(spark, model):
    mixed_text = " ".join(generate_text(96, 50, lang) for lang in SYLLABLES)
    docs_df = documents(
        spark,
        [
            (1, generate_text(97, 30)),
            (2, generate_text(98, 30, "de")),
            (3, mixed_text),
            (4, "12 34"),
            (5, None),
        ],
    )
    assert_rows_equal(filter_by_language(docs_df, model), docs_df.filter("doc_id <= 2"))
    assert_rows_equal(
        filter_by_language(docs_df, model, languages=["de"]),
        docs_df.filter("doc_id = 2"),
    )


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    untrained_model = fit_language_id_model(documents(spark, []))
    assert identify_languages(documents(spark, []), untrained_model).collect() == []
    result_df = identify_languages(documents(spark, [(1, "thing")]), untrained_model)
    assert_rows_equal(result_df.drop("probabilities"), [(1, "und", 0.0)])


def test_filter_on_unlabelled_corpus_keeps_texts_with_letters(spark):
    docs_df = documents(spark, [(1, generate_text(1, 30)), (2, "12 34"), (3, None)])
    untrained_model = fit_language_id_model(docs_df)
    assert_rows_equal(
        filter_by_language(docs_df, untrained_model), docs_df.filter("doc_id = 1")
    )
    assert filter_by_language(docs_df, untrained_model, languages=["en"]).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    joined_df = queries.language_id(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        joined_df.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )
