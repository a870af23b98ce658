"""Toxicity scoring on deobfuscated text.

A term is a whole word or a word prefix. Labelled texts are used to estimate the probability that each term is
abusive, meaning far more frequent in toxic texts than expected by chance. A text's evidence is its expected
number of distinct abusive words, which a logistic calibration curve maps to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.batches import TokenizedTexts, split_words, iter_text_slices
from headway.llm.corpus import configure_arrow_batch_size
from headway.llm.deobfuscation import fit_character_model, deobfuscate_words
from headway.sources.workspace import ScratchTables

THRESHOLD = 0.7
SAMPLE_DOCUMENTS = 20_000
LEXICON_TERMS = 20_000
STEM_LENGTHS = range(4, 9)
LONG_TEXT_WORDS = 1_000

# Examples are treated as near-duplicates if any MinHash value of their word shingles matches.
DEDUP_NUM_HASHES = 4
DEDUP_SHINGLE_WORDS = 5

# An abusive term has ENRICHMENT times the baseline odds of being in a toxic text; the prior expects EXPECTED_TERMS.
ENRICHMENT = 60.0
EXPECTED_TERMS = 6
MIN_LOG_ODDS = -1.0


class Lexicon(NamedTuple):
    """The ``log_odds`` that each of ``terms`` is abusive, and the log-odds ``shifts`` per clean or toxic occurrence."""

    terms: pa.Array
    log_odds: np.ndarray
    shifts: np.ndarray

    def evidence(
        self, tokens: TokenizedTexts, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the evidence for each text. For training texts, pass ``labels`` to get leave-one-out values."""
        stems = [
            pc.utf8_slice_codeunits(tokens.vocabulary, 0, length)
            for length in STEM_LENGTHS
        ]
        forms = [pc.binary_join_element_wise(tokens.vocabulary, "", " "), *stems]
        term_ids = np.stack(
            [pc.index_in(form, self.terms).fill_null(-1).to_numpy() for form in forms],
            axis=1,
        )
        term_ids[:, 1:][
            pc.utf8_length(tokens.vocabulary).to_numpy()[:, None]
            < np.array(STEM_LENGTHS)
        ] = -1
        match_indices = np.flatnonzero((term_ids >= 0).any(axis=1)[tokens.codes])
        text_indices, codes = np.unique(
            [tokens.owners()[match_indices], tokens.codes[match_indices]], axis=1
        )
        log_odds = np.append(self.log_odds, -np.inf)[term_ids[codes]]
        if labels is not None:
            text_term_keys = (
                text_indices[:, None] * (len(self.terms) + 1) + term_ids[codes]
            )
            _, inverse, counts = np.unique(
                text_term_keys, return_inverse=True, return_counts=True
            )
            log_odds -= counts[inverse] * self.shifts[labels[text_indices], None]
        max_log_odds = log_odds.max(axis=1)
        return np.bincount(
            text_indices,
            _sigmoid(max_log_odds) * (max_log_odds >= MIN_LOG_ODDS),
            len(tokens.offsets) - 1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast character model (``characters``), a ``lexicon`` and calibration coefficients (``curve``)."""

    characters: Broadcast
    lexicon: Lexicon
    curve: np.ndarray

    def restore(self, text: Column) -> Column:
        """Normalize ``text`` to the model's input: lowercase deobfuscated words separated by single spaces."""
        return _deobfuscate_text(text, self.characters)

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic."""

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            features = [
                _extract_features(tokens, self.lexicon)
                for tokens in _deobfuscate_slices(texts, self.characters)
            ]
            return pa.array(_sigmoid(np.concatenate(features) @ self.curve))

        return predict_probability(F.make_valid_utf8(text))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on up to ``sample_documents`` labelled documents.

    Labels with a null ``doc_id`` or ``toxic`` value are ignored. Duplicate texts count once and are toxic if any
    of their labels is; most near-duplicates are removed too. With no labels, every score is 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    char_model = docs.sparkSession.sparkContext.broadcast(fit_character_model(docs))
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_documents)
    with ScratchTables() as scratch:
        sampled_docs = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        deobfuscated = sampled_docs.select(
            _deobfuscate_text(F.col("text"), char_model).alias("text"), "toxic"
        )
        examples = scratch.store(
            deobfuscated.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        examples = scratch.store(_deduplicate_examples(examples))
        lexicon = _fit_lexicon(examples, scratch)
        return ToxicityModel(
            char_model,
            lexicon,
            _fit_calibration_curve(examples, lexicon, sample_documents),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and ``predicted``, which is 1 at or above ``threshold``.

    Scores depend only on the text, which is never truncated. Null or empty text is scored as having no evidence.
    Null ids are preserved, duplicate rows get equal scores, other columns are ignored and empty input gives no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _deobfuscate_slices(
    texts: pa.Array, char_model: Broadcast
) -> Iterator[TokenizedTexts]:
    return (
        deobfuscate_words(texts[chunk], char_model.value)
        for chunk in iter_text_slices(texts)
    )


def _deobfuscate_text(text: Column, char_model: Broadcast) -> Column:
    @F.arrow_udf("string")
    def deobfuscate_batch(texts: pa.Array) -> pa.Array:
        chunks = _deobfuscate_slices(texts, char_model)
        word_lists = (
            pa.ListArray.from_arrays(offsets, vocabulary.take(codes))
            for vocabulary, codes, offsets in chunks
        )
        return pa.concat_arrays([pc.binary_join(words, " ") for words in word_lists])

    return deobfuscate_batch(F.make_valid_utf8(text))


def _extract_features(
    tokens: TokenizedTexts, lexicon: Lexicon, labels: np.ndarray | None = None
) -> np.ndarray:
    """Build intercept, evidence and evidence-length interaction features; an isolated match means less in long text."""
    evidence = np.log1p(lexicon.evidence(tokens, labels))
    scaled_length = np.tanh(np.diff(tokens.offsets) / LONG_TEXT_WORDS)
    return np.column_stack(
        [np.ones(len(evidence)), evidence, np.tanh(evidence) * scaled_length]
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates using MinHash. Many copies of one toxic text would make all its rare words look abusive."""
    words = F.col("words")
    shingles = F.transform(
        words, lambda _, i: F.xxhash64(F.slice(words, i + 1, DEDUP_SHINGLE_WORDS))
    )
    hashed = examples.select(
        F.xxhash64("text").alias("draw"), "toxic", F.split("text", " ").alias("words")
    )
    seeded = hashed.withColumn("runs", shingles).withColumn(
        "seed", F.explode(F.lit(list(range(DEDUP_NUM_HASHES))))
    )
    minhash = F.array_min(
        F.transform("runs", lambda shingle: F.xxhash64(shingle, "seed"))
    ).alias("least")
    canonical_hash = (
        F.min("draw").over(Window.partitionBy("toxic", "least")).alias("earliest")
    )
    duplicates = (
        seeded.select("draw", "toxic", minhash)
        .select("draw", canonical_hash)
        .filter(F.col("draw") > F.col("earliest"))
    )
    return examples.join(
        F.broadcast(duplicates), F.xxhash64("text") == F.col("draw"), "left_anti"
    )


def _fit_lexicon(examples: DataFrame, scratch: ScratchTables) -> Lexicon:
    """Fit the lexicon. Terms need at least two toxic texts, since one can contain many words with the same prefix."""
    word = F.col("word")
    toxic_text_hash = F.when(F.col("toxic") == 1, F.xxhash64("text"))
    texts = examples.withColumns(
        {"clean": 1 - F.col("toxic"), "first": toxic_text_hash, "last": toxic_text_hash}
    )
    occurrences = texts.withColumn(
        "word", F.explode(F.array_distinct(F.split("text", " ")))
    ).filter(word != "")
    count_aggs = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    hash_range_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    word_stats = scratch.store(
        occurrences.groupBy("word").agg(*count_aggs, *hash_range_aggs)
    )
    clean_count, toxic_count, vocab_size = (
        total or 1 for total in word_stats.agg(*count_aggs, F.count("*")).first()
    )
    prior = math.log(EXPECTED_TERMS / max(vocab_size, 100 * EXPECTED_TERMS))
    shifts = np.log(
        np.array([1, ENRICHMENT])
        * (clean_count + toxic_count)
        / (clean_count + ENRICHMENT * toxic_count)
    )
    stems = [
        F.when(F.length(word) >= length, F.substring(word, 1, length))
        for length in STEM_LENGTHS
    ]
    terms = word_stats.withColumn(
        "term", F.explode(F.array(F.concat(word, F.lit(" ")), *stems))
    ).dropna(subset="term")
    log_odds = (
        prior + F.col("clean") * float(shifts[0]) + F.col("toxic") * float(shifts[1])
    )
    supported_terms = (
        terms.groupBy("term")
        .agg(*count_aggs, *hash_range_aggs)
        .filter(F.col("first") < F.col("last"))
    )
    candidate_terms = supported_terms.filter(log_odds >= MIN_LOG_ODDS).withColumn(
        "log_odds", log_odds
    )
    top_terms = (
        candidate_terms.orderBy(F.desc("log_odds"), "term")
        .limit(LEXICON_TERMS)
        .toArrow()
    )
    return Lexicon(
        top_terms["term"].combine_chunks(), top_terms["log_odds"].to_numpy(), shifts
    )


def _fit_calibration_curve(
    examples: DataFrame, lexicon: Lexicon, max_examples: int, l2_penalty: float = 0.02
) -> np.ndarray:
    """Fit a logistic regression on leave-one-out evidence, so each example is scored like unseen text."""

    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array, labels: pa.Array) -> pa.Array:
        feature_chunks = [
            _extract_features(
                split_words(texts[chunk]), lexicon, labels[chunk].to_numpy()
            )
            for chunk in iter_text_slices(texts)
        ]
        return pa.array(list(np.concatenate(feature_chunks)))

    features_df = examples.select(
        compute_features("text", "toxic").alias("features"),
        "toxic",
        F.xxhash64("text").alias("draw"),
    )
    sample = features_df.orderBy("draw").limit(max_examples).toArrow()
    inputs = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, 3)
    labels = sample["toxic"].to_numpy()
    coefficients = np.zeros(3)
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * probabilities * (
            1 - probabilities
        ) @ inputs + l2_penalty * np.eye(3)
        coefficients += (
            np.linalg.solve(
                hessian, inputs.T @ (labels - probabilities) - l2_penalty * coefficients
            )
            / 2
        )
    return coefficients
