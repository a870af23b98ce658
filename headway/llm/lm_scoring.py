"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Each text is tokenized into ASCII-lowercased words plus one end token, and tokens are identified by 64-bit hashes.
Every n-gram of every training text is counted. Counts are pre-aggregated before the shuffle, so frequent words
do not become hot keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import (
    SLICE_BYTES,
    TokenizedTexts,
    run_start_mask,
    concat_ranges,
    splitmix64,
    split_words,
    iter_text_slices,
)
from headway.llm.corpus import configure_arrow_batch_size
from headway.llm.log_bloom import (
    MAX_LEVEL,
    PARTIAL_COUNTS,
    LogBloomFilter,
    to_shard_addresses,
    build_filter,
    compute_partial_counts,
    probe,
    estimate_num_shards,
    dequantize_counts,
)
from headway.operators.merging import join_summary
from headway.sources.workspace import ScratchTables, spool

NGRAM_ORDER = 3

# Additive smoothing constant, applied to every word and to the unknown word.
PSEUDO_COUNT = 0.1

# A longer context gets a weight of at most INTERPOLATION_WEIGHT, and half of that at CONTEXT_PRIOR_COUNT occurrences.
INTERPOLATION_WEIGHT = 0.4
CONTEXT_PRIOR_COUNT = 4.0

MAX_BROADCAST_BYTES = 256 * 2**20

# Limit the text per batch so that its arrays fit in worker memory alongside the broadcast model.
SCORING_BATCH_BYTES = 2**20

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model with quantized counts in ``ngrams`` and the exact ``count`` per ``token`` in ``vocabulary``."""

    order: int
    ngrams: LogBloomFilter
    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int

    @property
    def mass(self) -> float:
        """The denominator of smoothed word probabilities."""
        return self.tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)

    @property
    def size(self) -> int:
        """The in-memory size of the filter and the vocabulary, in bytes."""
        return self.ngrams.size + 16 * self.distinct_tokens


def fit_ngram_model(docs: DataFrame, order: int = NGRAM_ORDER) -> NgramModel:
    """Count the n-grams of every ``text``. A null text is just the end token, and duplicate rows all count."""
    if order < 1:
        raise ValueError("The order of an n-gram model is at least 1")
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select("text")
    word_counts = texts.mapInArrow(
        lambda batches: map(_count_words, _tokenize_batches(batches)),
        "token long, count long",
    )
    vocabulary = spool(word_counts.groupBy("token").agg(F.sum("count").alias("count")))
    total_tokens, distinct_tokens = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    num_shards = estimate_num_shards(order * total_tokens)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _tokenize_batches(batches):
            yield compute_partial_counts(_valid_ngram_keys(words, order), num_shards)

    ngrams = build_filter(texts.mapInArrow(count_ngrams, PARTIAL_COUNTS), num_shards)
    return NgramModel(order, ngrams, vocabulary, total_tokens, distinct_tokens)


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return each text's log10 probability under the model as ``score``, and an exact unigram ``base_score``.

    The other columns are ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``perplexity``. The filter
    can overestimate counts, so ``score`` is suitable for ranking but its probabilities do not sum exactly to one.

    A model of up to ``max_broadcast_bytes`` is broadcast. For a larger one, the distinct n-grams of each block of
    texts are shuffled to the filter's shards. Both strategies probe the same bits and give the same result.

    Texts are never truncated, and a null or empty text is just the end token. An empty model gives scores of 0.
    Null ids are preserved, duplicate rows get equal scores, other columns are ignored and empty input returns no rows.
    """
    configure_arrow_batch_size(docs.sparkSession)
    score_fn = (
        _score_by_broadcast
        if model.size <= max_broadcast_bytes
        else _score_by_shard_lookup
    )
    scores = score_fn(docs.select(F.col("doc_id").cast("long"), "text"), model)
    return scores.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _score_by_broadcast(docs: DataFrame, model: NgramModel) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    order = model.order
    mass = model.mass
    vocabulary_bc = sc.broadcast(_collect_vocabulary(model))
    ngrams_bc = sc.broadcast(model.ngrams.gather())

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        for block in _iter_blocks(batches, SCORING_BATCH_BYTES):
            get_levels = partial(probe, *ngrams_bc.value)
            yield _score_batch(
                block["doc_id"],
                _tokenize(block["text"]),
                get_levels,
                vocabulary_bc.value,
                order,
                mass,
            )

    try:
        return spool(docs.mapInArrow(score_partition, _SCORES_SCHEMA))
    finally:
        vocabulary_bc.destroy()
        ngrams_bc.destroy()


def _collect_vocabulary(model: NgramModel) -> tuple[np.ndarray, np.ndarray]:
    """Collect the vocabulary to the driver in packed chunks, with at most one partition in flight at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"pairs": [np.column_stack(batch.columns).tobytes()]})
            for batch in batches
        )

    chunks = (
        model.vocabulary.select("token", "count")
        .mapInArrow(pack, "pairs binary")
        .toLocalIterator()
    )
    return _build_lookup_table(
        *np.frombuffer(b"".join(chunk.pairs for chunk in chunks), np.int64)
        .reshape(-1, 2)
        .T
    )


def _score_by_shard_lookup(docs: DataFrame, model: NgramModel) -> DataFrame:
    order = model.order
    mass = model.mass
    num_shards = model.ngrams.shards

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield pa.record_batch(
                {
                    "rows": pa.ListArray.from_arrays(
                        [0, len(block)], block.to_struct_array()
                    )
                }
            )

    def build_requests(
        blocks: Iterator[pa.RecordBatch],
        extract_keys: Callable[[TokenizedTexts], pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks:
            for block_id, rows in zip(batch["block"], batch["rows"], strict=True):
                requests = extract_keys(_tokenize(rows.values.field("text")))
                yield requests.append_column(
                    "block", pa.repeat(block_id, len(requests))
                )

    def group_ngrams_by_shard(words: TokenizedTexts) -> pa.RecordBatch:
        return compute_partial_counts(
            _valid_ngram_keys(words, order), num_shards
        ).drop_columns("counts")

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, texts = block["rows"][0].values.flatten()
        words = _tokenize(texts)
        addresses = np.sort(
            to_shard_addresses(_valid_ngram_keys(words, order), num_shards)
        )
        addresses, shard_levels = addresses[
            run_start_mask(addresses)
        ], responses.select(["shard", "levels"]).drop_null().sort_by("shard")
        levels = np.frombuffer(b"".join(shard_levels["levels"].to_pylist()), np.int8)
        vocabulary = _build_lookup_table(
            *(responses[name].drop_null().to_numpy() for name in ("token", "count"))
        )

        def get_levels(keys: np.ndarray) -> np.ndarray:
            return levels[
                np.searchsorted(addresses, to_shard_addresses(keys, num_shards))
            ]

        return pa.table(
            _score_batch(doc_ids, words, get_levels, vocabulary, order, mass)
        )

    packed_blocks = docs.mapInArrow(
        pack_blocks, "rows array<struct<doc_id: long, text: string>>"
    )
    with ScratchTables() as scratch:
        blocks = scratch.store(
            packed_blocks.withColumn("block", F.monotonically_increasing_id())
        )
        ngram_requests = blocks.mapInArrow(
            partial(build_requests, extract_keys=group_ngrams_by_shard),
            "shard long, keys binary, block long",
        )
        word_requests = blocks.mapInArrow(
            partial(build_requests, extract_keys=_count_words),
            "token long, count long, block long",
        )
        word_counts = join_summary(
            word_requests.drop("count"), model.vocabulary, ["token"]
        )
        responses = model.ngrams.answer(ngram_requests).unionByName(
            word_counts, allowMissingColumns=True
        )
        return spool(
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(score_block, _SCORES_SCHEMA)
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], max_bytes)
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into ASCII-lowercased words and append the end token (the empty string)."""
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    vocabulary_with_end = pa.concat_arrays(
        [vocabulary, pa.array([""], vocabulary.type)]
    )
    return TokenizedTexts(
        vocabulary_with_end,
        np.insert(codes, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    return (_tokenize(block["text"]) for block in _iter_blocks(batches))


def _count_words(words: TokenizedTexts) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "token": words.vocabulary_hashes().view(np.int64),
            "count": np.bincount(words.codes),
        }
    )


def _hash_ngrams(
    words: TokenizedTexts, hashes: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes indexed by length and end position, and a mask of those that lie within one text.

    The previous text's end token doubles as the start token, so it may be the first token of an n-gram.
    """
    keys = [hashes[words.codes]]
    for _ in range(1, order):
        keys.append(splitmix64(np.roll(keys[-1], 1)) + keys[0])
    lengths = np.diff(words.offsets)
    return (
        np.stack(keys),
        concat_ranges(np.zeros_like(lengths), lengths) >= np.arange(order)[:, None] - 1,
    )


def _valid_ngram_keys(words: TokenizedTexts, order: int) -> np.ndarray:
    keys, valid_mask = _hash_ngrams(words, words.vocabulary_hashes(), order)
    return keys[valid_mask]


def _build_lookup_table(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_order = np.argsort(keys.view(np.uint64))
    downcast_values = np.append(values[sort_order], 0).astype(
        np.min_scalar_type(values.max(initial=0))
    )
    return np.append(keys.view(np.uint64)[sort_order], ~np.uint64(0)), downcast_values


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Return each query key's value, or 0 if absent. Sorting the queries improves cache locality in large tables."""
    sort_order = np.argsort(query_keys)
    indices = np.empty(len(query_keys), np.int64)
    indices[sort_order] = np.searchsorted(keys, query_keys[sort_order])
    return np.where(keys[indices] == query_keys, values[indices], 0)


def _score_batch(
    doc_ids: pa.Array,
    words: TokenizedTexts,
    get_levels: Callable,
    vocabulary: tuple,
    order: int,
    mass: float,
) -> pa.RecordBatch:
    hashes = words.vocabulary_hashes()
    starts = words.offsets[:-1]
    counts = _look_up(*vocabulary, hashes)
    probabilities = _interpolate_probabilities(
        *_hash_ngrams(words, hashes, order), get_levels, mass
    )
    columns = {
        "doc_id": doc_ids,
        "n_tokens": np.diff(words.offsets),
        "n_known": np.add.reduceat((counts > 0)[words.codes], starts, dtype=np.int64),
        "base_score": np.add.reduceat(
            np.log10((counts + PSEUDO_COUNT) / mass)[words.codes], starts
        ),
        "score": np.add.reduceat(np.log10(probabilities), starts),
    }
    return pa.record_batch(columns)


def _interpolate_probabilities(
    keys: np.ndarray, valid_mask: np.ndarray, get_levels: Callable, mass: float
) -> np.ndarray:
    """Return the interpolated probability of each token.

    An n-gram cannot be more frequent than its prefix or suffix. This bound avoids most probes and false positives.
    """
    levels = np.full(keys.shape[1], MAX_LEVEL, np.int8)
    probabilities = None
    for ngrams, is_valid in zip(keys, valid_mask, strict=True):
        context_levels = np.roll(levels, 1) * is_valid
        levels = np.minimum(levels, context_levels)
        candidates = np.flatnonzero(levels)
        unique_keys, inverse = np.unique(ngrams[candidates], return_inverse=True)
        levels[candidates] = np.minimum(
            levels[candidates], get_levels(unique_keys)[inverse]
        )
        counts = dequantize_counts(levels)
        context_counts = dequantize_counts(context_levels)
        if probabilities is None:
            probabilities = np.minimum((counts + PSEUDO_COUNT) / mass, 1.0)
        else:
            probabilities += (
                INTERPOLATION_WEIGHT
                * (counts - context_counts * probabilities)
                / (context_counts + CONTEXT_PRIOR_COUNT)
            )
    return probabilities
