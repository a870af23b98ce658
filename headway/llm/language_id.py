"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, which are scored in batches. The network predicts language
probabilities for every byte, and document probabilities are the mean over the document's letter bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from headway.llm.byte_gru import (
    PAD_ID,
    VOCAB_SIZE,
    GruWeights,
    init_weights,
    predict_position_probabilities,
    train,
)
from headway.llm.corpus import configure_arrow_batch_size

UNDETERMINED = "und"
MIN_SCORE = 0.5

SAMPLE_DOCUMENTS = 8_000
EXCERPT_BYTES = 2_048
MAX_LANGUAGES = 256

HIDDEN_UNITS = 16
TRAINING_STEPS = 300
TRAINING_BATCH_SIZE = 48
TRAINING_WINDOW_BYTES = 64

WINDOW_BYTES = 128
# Windows per inference batch, sized so their hidden states fit in the CPU cache.
INFERENCE_BATCH_SIZE = 384

# Bytes included in pooling: ASCII letters and all bytes of non-ASCII characters.
_LETTER_BYTES = np.array(
    [
        128 <= code < PAD_ID or code < 128 and chr(code).isalpha()
        for code in range(VOCAB_SIZE)
    ]
)


@dataclass(frozen=True)
class LanguageIdModel:
    """A language classifier, holding the ``languages`` in class order and the GRU ``weights``."""

    languages: tuple[str, ...]
    weights: GruWeights

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, its ``score``, and the ``probabilities`` of all languages."""

        @F.arrow_udf("lang_pred string, score double, probabilities array<double>")
        def predict_batch(texts: pa.Array) -> pa.Array:
            pooled = np.concatenate(
                [
                    self._pool(texts[text_slice])
                    for text_slice in iter_text_slices(texts)
                ]
            )
            class_ids = np.where(
                pooled.any(axis=1), pooled.argmax(axis=1), len(self.languages)
            )
            labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
            scores = pc.if_else(pc.equal(labels, UNDETERMINED), 0.0, pooled.max(axis=1))
            probabilities = pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * pooled.shape[1], pooled.ravel()
            )
            return pa.StructArray.from_arrays(
                [labels, scores, probabilities], ["lang_pred", "score", "probabilities"]
            )

        return predict_batch(_bytes_if_has_letter(text))

    def segments(self, text: Column) -> Column:
        """Split ``text`` into byte spans by predicted language, as an array of ``start``, ``end`` and ``lang``."""

        @F.arrow_udf("array<struct<start: long, end: long, lang: string>>")
        def segment_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._segment(texts[text_slice])
                    for text_slice in iter_text_slices(texts)
                ]
            )

        return segment_batch(_bytes_if_has_letter(text))

    def _read(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Run inference in batches padded to a fixed size, so rounding does not depend on other texts in the batch."""
        for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
            batch_slice = slice(start, start + INFERENCE_BATCH_SIZE)
            padded_batch = np.resize(
                windows[batch_slice], (INFERENCE_BATCH_SIZE, WINDOW_BYTES)
            )
            yield batch_slice, predict_position_probabilities(
                self.weights, padded_batch.T
            )[..., : len(windows) - start]

    def _pool(self, texts: pa.Array) -> np.ndarray:
        windows, text_indices = _split_into_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_slice, probabilities in self._read(windows):
            probabilities *= _LETTER_BYTES[windows[batch_slice]].T.astype(
                np.float32, order="C"
            )[:, None]
            np.add.at(totals, text_indices[batch_slice], probabilities.sum(axis=0).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def _segment(self, texts: pa.Array) -> pa.Array:
        windows, _ = _split_into_windows(texts)
        labels = np.zeros_like(windows)
        for batch_slice, probabilities in self._read(windows):
            labels[batch_slice] = probabilities.argmax(axis=1).T
        labels = labels[windows != PAD_ID]
        lengths = pc.binary_length(texts).to_numpy()
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        run_starts = np.flatnonzero(run_start_mask(labels) | (positions == 0))
        ends = positions[run_starts] + np.diff(run_starts, append=len(labels))
        fields = [
            positions[run_starts],
            ends,
            pa.array(self.languages).take(labels[run_starts]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return pa.ListArray.from_arrays(
            np.searchsorted(run_starts, lengths_to_offsets(lengths)), spans
        )


def fit_language_id_model(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageIdModel:
    """Train a model to predict ``lang`` from ``text`` on a class-balanced sample of up to ``sample_documents`` excerpts.

    Rows with no language or no letters are skipped, and duplicate texts count once. Without training data,
    the model predicts ``und``. Training is deterministic given the rows and the ``seed``.
    """
    excerpts = _sample_excerpts(docs, sample_documents, seed)
    rng = np.random.default_rng(seed)
    languages = tuple(sorted(excerpts)) or (UNDETERMINED,)
    weights = init_weights(len(languages), HIDDEN_UNITS, rng)
    if len(languages) > 1:
        batches = _iter_training_batches(
            [excerpts[language] for language in languages], rng
        )
        train(weights, batches, np.linspace(0.06, 0.002, steps).tolist())
    return LanguageIdModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, ``score`` and a map of ``probabilities``.

    Predictions depend only on the text, which is never truncated. Null texts and texts without letters get ``und``
    with score 0. Ties resolve to the first language in code point order. Null ids are preserved, duplicate rows
    get the same prediction, other columns are ignored, and empty input produces empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    predictions = docs.select(
        "doc_id", model.predict(F.col("text")).alias("result")
    ).select("doc_id", "result.*")
    return predictions.withColumn(
        "probabilities",
        F.map_from_arrays(F.lit(list(model.languages)), "probabilities"),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. An untrained model cannot classify text, so unless
    ``languages`` is given, it drops only the rows without letters.
    """
    if model.languages == (UNDETERMINED,) and not languages:
        return docs.filter(_has_letter(F.col("text")))
    configure_arrow_batch_size(docs.sparkSession)
    allowed_languages = [
        language
        for language in languages or model.languages
        if language != UNDETERMINED
    ]
    scored_df = docs.select(
        F.struct("*").alias("row"), model.predict(F.col("text")).alias("result")
    )
    return scored_df.filter(
        F.col("result.lang_pred").isin(allowed_languages)
        & (F.col("result.score") >= min_score)
    ).select("row.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _bytes_if_has_letter(text: Column) -> Column:
    return F.when(_has_letter(text), text).otherwise("").cast("binary")


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into fixed-size byte windows, padding the last. Return the windows and their text indices."""
    lengths = pc.binary_length(texts).to_numpy()
    window_counts = -(-lengths // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    remaining_bytes = lengths[text_indices] - WINDOW_BYTES * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    windows = np.full((len(text_indices), WINDOW_BYTES), PAD_ID, np.int16)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = np.frombuffer(
        b"".join(texts.to_pylist()), np.uint8
    )
    return windows, text_indices


def _sample_excerpts(docs: DataFrame, limit: int, seed: int) -> dict[str, list[bytes]]:
    labeled_df = docs.filter(F.col("lang").isNotNull())
    counts = dict(labeled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {MAX_LANGUAGES} languages apart")
    if not counts:
        return {}
    fractions = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([limit / len(counts) / count for count in counts.values()]),
    )
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**52)) / 2**52
    )
    sampled_df = labeled_df.filter(uniform_hash < fractions[F.col("lang")]).filter(
        _has_letter(F.col("text"))
    )
    start = F.pmod(
        F.xxhash64("text"),
        F.greatest(F.octet_length("text") - EXCERPT_BYTES, F.lit(0)) + 1,
    ).cast("int")
    excerpt = F.substring(F.col("text").cast("binary"), start + 1, EXCERPT_BYTES).alias(
        "excerpt"
    )
    excerpts_df = (
        sampled_df.select("lang", excerpt)
        .distinct()
        .orderBy(F.xxhash64("excerpt"), "lang")
        .limit(limit)
    )
    excerpts: dict[str, list[bytes]] = {}
    for language, text in excerpts_df.collect():
        excerpts.setdefault(language, []).append(bytes(text))
    return excerpts


def _iter_training_batches(
    excerpts: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and labels. Some switch language midway so the network learns local labels."""
    while True:
        windows = np.full(
            (TRAINING_WINDOW_BYTES, TRAINING_BATCH_SIZE), PAD_ID, np.int16
        )
        labels = np.zeros_like(windows)
        for window_idx in range(TRAINING_BATCH_SIZE):
            offset = 0
            for end in (
                (rng.integers(TRAINING_WINDOW_BYTES), TRAINING_WINDOW_BYTES)
                if window_idx % 8 == 0
                else (TRAINING_WINDOW_BYTES,)
            ):
                label = rng.integers(len(excerpts))
                text = excerpts[label][rng.integers(len(excerpts[label]))]
                start = rng.integers(max(1, len(text) - TRAINING_WINDOW_BYTES // 2))
                chunk = np.frombuffer(text[start : start + end - offset], np.uint8)
                (
                    windows[offset : offset + len(chunk), window_idx],
                    labels[offset:, window_idx],
                ) = (chunk, label)
                offset += len(chunk)
        yield windows, labels
