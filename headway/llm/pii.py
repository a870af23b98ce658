"""Finding personal data by weak supervision, in Spark expressions only.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates how reliable
each is from how they agree, without any true label. The resulting soft labels train a logistic classifier that
also sees a span's kind, length and preceding word, and so reaches beyond the labelers.

Both fits cover all candidates, through counts of discrete cells. The number of cells depends on the labelers
and features but not on the corpus, so they can be collected.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.pii_labelers import (
    BASE_PATTERNS,
    FURTHER_PATTERNS,
    build_labelers,
    well_formed,
)
from headway.llm.spans import find_spans, aggregate_findings
from headway.sources.workspace import spool

THRESHOLD = 0.6
CONTEXT_CHARS = 24

# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20
ACCURACY_RANGE = (0.6, 0.99)

LENGTH_CLASSES = 4
WORD_BUCKETS = 61

_PATTERNS = BASE_PATTERNS | FURTHER_PATTERNS


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic span classifier with estimated labeler ``accuracies`` and ``weights`` for each feature value."""

    accuracies: dict[str, float]
    weights: list[list[float]]

    def probability(self) -> Column:
        """How likely a candidate with these ``features`` is to be personal data."""
        terms = (
            F.get(F.lit(weights), F.col("features")[idx])
            for idx, weights in enumerate(self.weights)
        )
        return _sigmoid(sum(terms))


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``doc_id`` and PII ``findings`` for each row. Findings are sorted by position and have ``start``,
    ``end``, ``kind``, ``base`` and ``probability``.

    Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are flagged ``base``
    and always reported, even if they overlap. Other candidates need a probability of at least ``threshold`` and
    must not be contained in a base finding.

    Texts are scanned in full; null or empty texts have no findings. Null ids are preserved, duplicate rows
    get the same findings, other columns are ignored and empty input produces empty output.
    """
    doc_index, candidates = extract_candidates_with_votes(docs)
    scored = candidates.withColumn(
        "probability", fit_span_classifier(candidates).probability()
    )
    running_window = Window.partitionBy("serial").orderBy("start")
    covered = (
        F.max(F.when(F.col("base"), F.col("end"))).over(running_window) >= F.col("end")
    ).eqNullSafe(True)
    accepted = scored.filter(
        F.col("base") | (F.col("probability") >= threshold)
    ).withColumn("covered", covered)
    return aggregate_findings(
        doc_index,
        accepted.filter(F.col("base") | ~F.col("covered")),
        "base",
        "probability",
    )


def extract_candidates_with_votes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the row index of ``docs`` and the candidate spans with their ``votes`` and ``features``."""
    doc_index, spans = find_spans(docs, _PATTERNS, context_chars=CONTEXT_CHARS)
    families = build_labelers()
    votes = F.struct(
        *(
            vote.alias(name)
            for family in families.values()
            for name, vote in family.items()
        )
    )
    kind_idx = F.array_position(F.lit(list(_PATTERNS)), F.col("kind")) - 1
    features = [
        F.signum(sum(F.col("votes")[name] for name in family)) + 1
        for family in families.values()
    ]
    features.append(
        kind_idx * LENGTH_CLASSES
        + F.least(F.floor(F.length("value") / 8), F.lit(LENGTH_CLASSES - 1))
    )
    features.append(
        F.pmod(
            F.hash(F.regexp_extract(F.lower("before"), r"(\p{L}+)\P{L}*\z", 1)),
            F.lit(WORD_BUCKETS),
        )
    )
    with_votes = spans.withColumns(
        {"votes": votes, "base": F.col("kind").isin(*BASE_PATTERNS) & well_formed()}
    )
    with_features = with_votes.withColumn(
        "features", F.array(*(feature.cast("int") for feature in features))
    )
    return doc_index, spool(with_features.drop("value", "before", "after"))


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Estimate labeler accuracies on ``candidates`` and train the classifier on the resulting soft labels."""
    labeler_names = candidates.schema["votes"].dataType.names
    pattern_counts = {
        tuple(votes): count
        for votes, count in candidates.groupBy("votes").count().collect()
    }
    accuracies = dict(
        zip(
            labeler_names,
            estimate_accuracies(pattern_counts, len(labeler_names)),
            strict=True,
        )
    )
    soft_label = _sigmoid(
        sum(
            F.col("votes")[name] * _logit(accuracy)
            for name, accuracy in accuracies.items()
        )
    )
    feature_stats = (
        candidates.groupBy("features").agg(F.count("*"), F.sum(soft_label)).collect()
    )
    cardinalities = [3] * len(build_labelers()) + [
        len(_PATTERNS) * LENGTH_CLASSES,
        WORD_BUCKETS,
    ]
    return SpanClassifier(
        accuracies, _fit_weights(sorted(feature_stats), cardinalities)
    )


def estimate_accuracies(
    pattern_counts: Mapping[tuple[int, ...], int], labeler_count: int
) -> list[float]:
    """Estimate each labeler's accuracy, excluding abstentions, from the candidate count per vote pattern.

    Labeler errors are assumed to be independent. The class prior is uniform, so that a large number of
    non-PII candidates of one kind does not lower the probabilities of other kinds.
    """
    accuracies, delta = [PRIOR_ACCURACY] * labeler_count, 1.0
    lower, upper = ACCURACY_RANGE
    while delta > 1e-5:
        n_correct, n_votes = [PRIOR_ACCURACY * PRIOR_VOTES] * labeler_count, [
            PRIOR_VOTES
        ] * labeler_count
        for votes, count in sorted(pattern_counts.items()):
            log_odds = sum(
                vote * _logit(accuracy)
                for vote, accuracy in zip(votes, accuracies, strict=True)
            )
            # Skip single-vote patterns: they carry no information about accuracy and only slow convergence.
            for labeler, vote in enumerate(votes if sum(map(abs, votes)) > 1 else ()):
                n_correct[labeler] += (
                    abs(vote) * count * _inverse_logit(vote * log_odds)
                )
                n_votes[labeler] += abs(vote) * count
        updated = [
            min(max(correct / total, lower), upper)
            for correct, total in zip(n_correct, n_votes, strict=True)
        ]
        accuracies, delta = updated, math.dist(updated, accuracies)
    return accuracies


def _fit_weights(
    feature_stats: Sequence[tuple], cardinalities: Sequence[int], epochs: int = 40
) -> list[list[float]]:
    """Fit logistic regression on (features, count, expected positives) rows by block coordinate descent.

    The L2 penalty on a feature's weights grows with its cardinality.
    """
    weights, scores = [[0.0] * cardinality for cardinality in cardinalities], [
        0.0
    ] * len(feature_stats)
    for _ in range(epochs):
        for feature_idx, coefs in enumerate(weights):
            gradients, hessians, penalty = Counter(), Counter(), len(coefs) / 30
            for (features, count, positives), score in zip(
                feature_stats, scores, strict=True
            ):
                probability = _inverse_logit(score)
                gradients[features[feature_idx]] += positives - count * probability
                hessians[features[feature_idx]] += (
                    count * probability * (1 - probability)
                )
            steps = [
                (gradients[i] - penalty * coef) / (hessians[i] + penalty)
                for i, coef in enumerate(coefs)
            ]
            steps = [min(max(step, -1.0), 1.0) for step in steps]
            coefs[:] = [coef + step for coef, step in zip(coefs, steps, strict=True)]
            scores = [
                score + steps[row[0][feature_idx]]
                for row, score in zip(feature_stats, scores, strict=True)
            ]
    return weights


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _inverse_logit(log_odds: float) -> float:
    return 0.5 + 0.5 * math.tanh(log_odds / 2)


def _sigmoid(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)
