"""Tests for the Bloom filter language model against exact n-gram counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from headway.llm import log_bloom, queries
from headway.llm.lm_scoring import (
    CONTEXT_PRIOR_COUNT,
    INTERPOLATION_WEIGHT,
    fit_ngram_model,
    score_texts,
)
from tests.comparing import assert_rows_equal
from tests.llm.samples import documents, make_edge_case_rows, generate_text, tokenize

TRAINING_ROWS = make_edge_case_rows() + [
    (doc_id, generate_text(doc_id % 40, 50)) for doc_id in range(60)
]
HELD_OUT_ROWS = [(100, generate_text(100, 80)), (101, generate_text(101, 80, "de"))]


def extract_ngrams(text: str | None) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    tokens = ["", *tokenize(text), ""]
    return [
        [tuple(tokens[end - n : end]) for n in (1, 2, 3) if n <= end]
        for end in range(2, len(tokens) + 1)
    ]


NGRAM_COUNTS = Counter(
    ngram
    for row in TRAINING_ROWS
    for token_ngrams in extract_ngrams(row[1])
    for ngram in token_ngrams
)
UNIGRAM_COUNTS = [count for ngram, count in NGRAM_COUNTS.items() if len(ngram) == 1]
SMOOTHED_UNIGRAM_TOTAL = sum(UNIGRAM_COUNTS) + 0.1 * (len(UNIGRAM_COUNTS) + 1)


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(log_bloom, "SHARD_COUNTS", 20_000)
        return fit_ngram_model(documents(spark, TRAINING_ROWS))


def test_bloom_filter_never_underestimates_log_counts(spark):
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=20_000, dtype=np.uint64)
    counts = rng.zipf(2.0, 20_000).clip(max=5_000)
    batches = np.array_split(rng.permutation(np.repeat(keys, counts)), 4)
    partial_counts_df = spark.createDataFrame(
        pa.Table.from_batches(
            [log_bloom.compute_partial_counts(batch, 5) for batch in batches]
        )
    )
    collected_filter = log_bloom.build_filter(partial_counts_df, 5).gather()
    errors = log_bloom.probe(*collected_filter, keys) - (1 + np.floor(np.log2(counts)))
    assert errors.min() == 0 and np.mean(errors > 0) < 0.012
    assert (
        np.mean(
            log_bloom.probe(
                *collected_filter, rng.integers(2**64, size=20_000, dtype=np.uint64)
            )
            > 0
        )
        < 0.012
    )


def test_base_scores_use_exact_counts(spark, model):
    expected = []
    for doc_id, text, *_ in TRAINING_ROWS + HELD_OUT_ROWS:
        counts = [
            NGRAM_COUNTS[token_ngrams[0]] for token_ngrams in extract_ngrams(text)
        ]
        base_score = sum(
            math.log10((count + 0.1) / SMOOTHED_UNIGRAM_TOTAL) for count in counts
        )
        expected.append(
            (
                doc_id,
                len(counts),
                sum(map(bool, counts)),
                sum(UNIGRAM_COUNTS),
                base_score,
            )
        )
    result_df = score_texts(documents(spark, TRAINING_ROWS + HELD_OUT_ROWS), model)
    assert_rows_equal(result_df.drop("score", "perplexity"), expected)


def test_scores_approximate_exact_count_scores(spark, model):
    rows = TRAINING_ROWS[-5:] + HELD_OUT_ROWS
    scores = dict(
        score_texts(documents(spark, rows), model).select("doc_id", "score").collect()
    )
    for doc_id, text in rows:
        exact_score = 0.0
        for unigram, *higher_order_ngrams in extract_ngrams(text):
            probability = (NGRAM_COUNTS[unigram] + 0.1) / SMOOTHED_UNIGRAM_TOTAL
            for ngram in higher_order_ngrams:
                context_count = NGRAM_COUNTS[ngram[:-1]]
                weight = (
                    INTERPOLATION_WEIGHT
                    * context_count
                    / (context_count + CONTEXT_PRIOR_COUNT)
                )
                probability = (
                    weight * NGRAM_COUNTS[ngram] / max(context_count, 1)
                    + (1 - weight) * probability
                )
            exact_score += math.log10(probability)
        assert scores[doc_id] == pytest.approx(exact_score, rel=0.1)


def test_scores_unchanged_when_filter_exceeds_broadcast_limit(spark, model):
    docs_df = documents(spark, make_edge_case_rows() + HELD_OUT_ROWS)
    assert model.ngrams.shards > 5
    assert_rows_equal(
        score_texts(docs_df, model, max_broadcast_bytes=0), score_texts(docs_df, model)
    )


def test_model_fit_on_empty_corpus_returns_zero_scores(spark):
    untrained_model = fit_ngram_model(documents(spark, []))
    assert score_texts(documents(spark, []), untrained_model).collect() == []
    assert_rows_equal(
        score_texts(documents(spark, [(1, "a b")]), untrained_model),
        [(1, 3, 0, 0, 0.0, 0.0, 1.0)],
    )


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = queries.lm_scoring(spark, sample_dir).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0
