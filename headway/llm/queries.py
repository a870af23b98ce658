"""Named queries that each run one corpus operator, with its production settings, on a directory of tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import pii_labelers, secret_scan
from headway.llm.corpus import in_fold, read_corpus_table, text_or_empty
from headway.llm.embedding_dedup import find_embedding_duplicates
from headway.llm.exact_dedup import find_exact_duplicates
from headway.llm.language_id import fit_language_id_model, identify_languages
from headway.llm.lm_scoring import fit_ngram_model, score_texts
from headway.llm.mixing import round_robin_weights, plan_mix
from headway.llm.near_dedup import ChosenPathConfig, find_near_duplicates
from headway.llm.packing import shuffle_chunks, pack_chunks
from headway.llm.pii import find_personal_data
from headway.llm.spans import format_spans
from headway.llm.tokenizing import tokenize_into_chunks
from headway.llm.toxicity import fit_toxicity_model, score_toxicity


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a network trained without the ``held_out`` third."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(3, 1)
    predictions = identify_languages(
        docs, fit_language_id_model(docs.filter(~held_out))
    )
    return _with_holdout_flag(predictions.drop("probabilities"), held_out)


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` third."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return _with_holdout_flag(score_toxicity(docs, model), held_out)


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained without the ``held_out`` tenth."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = in_fold(10, 0)
    return _with_holdout_flag(
        score_texts(docs, fit_ngram_model(docs.filter(~held_out))), held_out
    )


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's credentials: all base findings, plus others classified as live.

    Each document is treated as a repository and its source as the owner.
    """
    kinds = list(secret_scan.BASE_PATTERNS)
    results = secret_scan.scan_secrets(read_corpus_table(spark, sf_dir, "documents"))
    reported = F.filter(
        "findings", lambda span: span["base"] | (span["verdict"] == "live")
    )
    verdict_counts = [
        _count_findings(F.col("findings"), "verdict", verdict)
        for verdict in ("live", "example", "placeholder")
    ]
    return results.select(
        *_span_report_columns(
            reported, kinds, lambda span: [span["start"], _rank(span, kinds)]
        ),
        *verdict_counts,
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's retained copy, exact-duplicate group size and text SHA-256."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    return find_exact_duplicates(
        read_corpus_table(spark, sf_dir, "documents"), carry=[digest]
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix with round-robin source weights 5, 2, 1."""
    return plan_mix(
        read_corpus_table(spark, sf_dir, "documents"), round_robin_weights(5, 2, 1)
    ).report()


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = tokenize_into_chunks(read_corpus_table(spark, sf_dir, "documents"))
    return pack_chunks(
        shuffle_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's duplicate group and its number of same-label neighbours with cosine similarity >= 0.98."""
    return find_embedding_duplicates(read_corpus_table(spark, sf_dir, "embeddings"))


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.85 on three-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents"),
        ChosenPathConfig(shingle_words=3, threshold=0.85),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in every document: that of a base kind, and what the trained classifier adds."""
    kinds = list(pii_labelers.BASE_PATTERNS)
    results = find_personal_data(read_corpus_table(spark, sf_dir, "documents"))
    return results.select(
        *_span_report_columns(
            F.col("findings"), kinds, lambda span: [_rank(span, kinds), span["start"]]
        )
    )


def _span_report_columns(
    findings: Column, kinds: Sequence[str], order: Callable[[Column], list[Column]]
) -> list[Column]:
    base_findings = F.filter(findings, lambda span: span["base"])
    digest = F.sha2(format_spans(base_findings, order), 256).alias("base_sha256")
    counts = [_count_findings(base_findings, "kind", kind) for kind in kinds]
    return [
        F.col("doc_id"),
        *counts,
        digest,
        format_spans(findings, order).alias("spans"),
    ]


def _count_findings(findings: Column, field: str, value: str) -> Column:
    return (
        F.size(F.filter(findings, lambda span: span[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )


def _rank(span: Column, kinds: Sequence[str]) -> Column:
    """Return the 1-based position of a span's kind in ``kinds``; unlisted kinds rank last."""
    return F.array_position(F.array_append(F.lit(kinds), span["kind"]), span["kind"])


def _with_holdout_flag(rows: DataFrame, held_out: Column) -> DataFrame:
    return rows.select("doc_id", held_out.alias("held_out"), *rows.columns[1:])
