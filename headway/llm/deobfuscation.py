"""Text deobfuscation by noisy-channel decoding.

Handles homoglyph substitution (``h3ll0``), inserted separators (``h.e.l.l.o``, ``h e l l o``, ``hel lo``) and
repeated letters (``heeello``). The candidate corrections for each character form a lattice, and the Viterbi
algorithm finds the most likely path under the channel model and a character n-gram language model.

The output consists of lowercase words without punctuation.
"""

import math
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import (
    TokenizedTexts,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    expand_word_codes,
    iter_text_slices,
)

# Maps digits, symbols and Cyrillic homoglyphs to the letters they may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "#": "h",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "х": "x",
    "і": "i",
}

# Channel model: the probability that a character results from each type of edit.
SUBSTITUTION_PROB = 0.02
WORD_BREAK_PROB = 0.05
INSERTED_SEPARATOR_PROB = 0.02
SPACING_PROB = 0.9
SPLIT_WORD_PROB = 1e-3
DOUBLING_PROB = 1e-4
ELONGATION_PROB = 0.5

SENTENCE_PUNCTUATION = "\"'(),.:;?[]{}"
MIN_SPACED_LETTERS = 3

# Model alphabet: the word boundary, a to z, one symbol for all digits, and four buckets for other letters.
BOUNDARY, DIGIT, SYMBOLS = 0, 27, 32
NGRAM_ORDER = 4
NUM_CONTEXTS = SYMBOLS ** (NGRAM_ORDER - 1)

# Long runs without whitespace are split into consecutive chunks, and chunks are decoded in batches.
CHUNK_CHARS = 96
CHUNKS_PER_BATCH = 8_192


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a within-word character n-gram model on the ``text`` column, with Witten-Bell interpolation.

    Returns the log probability of each symbol given each context: ``SYMBOLS ** NGRAM_ORDER`` values for any corpus.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SYMBOLS**NGRAM_ORDER)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                totals += _count_ngrams(
                    split_words(pc.utf8_lower(batch["text"][text_slice]))
                )
        yield pa.record_batch(
            {"gram": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = docs.select(F.make_valid_utf8("text").alias("text")).mapInArrow(
        count_partition_ngrams, "gram long, count double"
    )
    observed = (
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.bincount(
        observed["gram"].to_numpy(), observed["count"].to_numpy(), SYMBOLS**NGRAM_ORDER
    ).reshape([SYMBOLS] * NGRAM_ORDER)
    probabilities = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        ngram_counts = counts.sum(axis=tuple(range(NGRAM_ORDER - order)))
        num_successors = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (ngram_counts + num_successors * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_successors
        )
    return np.log(probabilities).astype(np.float32).ravel()


def deobfuscate_words(texts: pa.Array, model: np.ndarray) -> TokenizedTexts:
    """Tokenize and deobfuscate ``texts``, decoding each distinct segment once."""
    words = split_words(pc.utf8_lower(texts))
    trimmed = pc.utf8_trim(words.vocabulary, SENTENCE_PUNCTUATION).dictionary_encode()
    words = TokenizedTexts(
        trimmed.dictionary, trimmed.indices.to_numpy()[words.codes], words.offsets
    )
    segments = _merge_into_segments(
        words,
        np.union1d(_find_spaced_letters(words), _find_word_continuations(words, model)),
    )
    decoded = split_words(_decode(segments.vocabulary, model))
    return TokenizedTexts(
        decoded.vocabulary, *expand_word_codes(segments, decoded.codes, decoded.offsets)
    )


def symbol_of(char: str) -> int:
    """Return the model's symbol id for a lowercase character."""
    if "a" <= char <= "z":
        return ord(char) - ord("a") + 1
    category = unicodedata.category(char)[0]
    return (
        DIGIT + 1 + ord(char) % 4
        if category in "LM"
        else DIGIT if category == "N" else BOUNDARY
    )


def get_char_candidates(
    char: str, run_length: int, is_spaced: bool
) -> list[tuple[str, float]]:
    """Return the candidate corrections for ``char`` with their channel probabilities.

    ``run_length`` is the length of the run of repeats that ``char`` continues, or 0 if it starts a run.
    ``is_spaced`` indicates that the same character also occurs two positions earlier or later.
    """
    substitutions = [(letter, SUBSTITUTION_PROB) for letter in HOMOGLYPHS.get(char, "")]
    if char == "\n":
        return [(char, 1.0)]
    if symbol_of(char) == BOUNDARY:
        separator_candidates = [
            (" ", WORD_BREAK_PROB),
            ("", SPACING_PROB if is_spaced else INSERTED_SEPARATOR_PROB),
        ]
        return (
            [("", ELONGATION_PROB)] if run_length else separator_candidates
        ) + substitutions
    return [(char, 1.0), *substitutions] + [
        ("", ELONGATION_PROB if run_length > 2 else DOUBLING_PROB)
    ] * bool(run_length)


def _to_code_points(segments: pa.Array) -> np.ndarray:
    """Concatenate segments into an array of code points, terminating each segment with a newline."""
    return np.frombuffer(
        "\n".join([*segments.to_numpy(zero_copy_only=False), ""]).encode("utf-32-le"),
        "<i4",
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Compute ``np.unique(values, return_inverse=True)`` for small non-negative integers, without sorting."""
    present = np.bincount(values) > 0
    return np.flatnonzero(present).tolist(), (np.cumsum(present) - 1)[values]


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol and its context as an n-gram id, truncating the context at the start of the word."""
    ngrams = symbols.copy()
    within_word = np.ones(len(symbols), bool)
    for distance in range(1, NGRAM_ORDER):
        preceding = np.roll(symbols, distance)
        within_word &= preceding != BOUNDARY
        ngrams += preceding * within_word * SYMBOLS**distance
    return ngrams


def _count_ngrams(words: TokenizedTexts) -> np.ndarray:
    code_points, inverse = _unique_with_inverse(_to_code_points(words.vocabulary))
    ngrams = _encode_ngrams(
        np.array([symbol_of(chr(code_point)) for code_point in code_points], np.int32)[
            inverse
        ]
    )
    weights = np.repeat(
        np.bincount(words.codes), pc.utf8_length(words.vocabulary).to_numpy() + 1
    )
    return np.bincount(ngrams, weights * (ngrams != 0), SYMBOLS**NGRAM_ORDER)


def _find_spaced_letters(words: TokenizedTexts) -> np.ndarray:
    """Return the indices of all but the first word in each run of ``MIN_SPACED_LETTERS`` or more one-character words."""
    single_char_indices = np.flatnonzero(
        (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.codes]
    )
    run_ids = (
        single_char_indices
        - np.arange(len(single_char_indices))
        + np.searchsorted(words.offsets, single_char_indices, side="right")
    )
    run_starts = np.flatnonzero(run_start_mask(run_ids))
    run_lengths = np.diff(run_starts, append=len(single_char_indices))
    long_enough = run_lengths >= MIN_SPACED_LETTERS
    return concat_ranges(
        single_char_indices[run_starts[long_enough]] + 1, run_lengths[long_enough] - 1
    )


def _find_word_continuations(words: TokenizedTexts, model: np.ndarray) -> np.ndarray:
    """Return the indices of words that are more likely to continue the previous word than to be separate words.

    A space only affects the probabilities of symbols whose context spans it, so only those symbols are scored.
    """
    if len(words.codes) < 2:
        return np.empty(0, np.int64)
    code_points, inverse = _unique_with_inverse(_to_code_points(words.vocabulary))
    symbols = np.array(
        [symbol_of(HOMOGLYPHS.get(char, char)[0]) for char in map(chr, code_points)],
        np.int32,
    )[inverse]
    offsets = lengths_to_offsets(pc.utf8_length(words.vocabulary).to_numpy() + 1)
    prefix_symbols = [
        symbols[np.minimum(offsets[:-1] + step, offsets[1:] - 1)]
        for step in range(NGRAM_ORDER - 1)
    ]
    suffix_contexts = _encode_ngrams(symbols)[offsets[1:] - 1] // SYMBOLS
    boundary = np.zeros_like(suffix_contexts)
    left = words.codes[:-1]
    right = words.codes[1:]
    split_scores = (
        _log_probability(suffix_contexts, [boundary], model)[left]
        + _log_probability(boundary, prefix_symbols, model)[right]
    )
    merged_scores = _log_probability(
        suffix_contexts[left], [symbol[right] for symbol in prefix_symbols], model
    )
    return np.setdiff1d(
        np.flatnonzero(merged_scores + math.log(SPLIT_WORD_PROB) > split_scores) + 1,
        words.offsets,
    )


def _log_probability(
    context: np.ndarray, symbols: list[np.ndarray], model: np.ndarray
) -> np.ndarray:
    """Return the log probability of each sequence of ``symbols`` given its initial ``context``."""
    total = np.zeros(len(context), np.float32)
    for symbol in symbols:
        ngram = context * SYMBOLS + symbol
        total += model[ngram] * (ngram != 0)
        context = ngram % NUM_CONTEXTS * (symbol != BOUNDARY)
    return total


def _merge_into_segments(
    words: TokenizedTexts, merge_indices: np.ndarray
) -> TokenizedTexts:
    """Join each word at the sorted ``merge_indices`` to the previous word, so the lattice includes the space."""
    run_starts = np.flatnonzero(
        run_start_mask(merge_indices - np.arange(len(merge_indices)))
    )
    starts = merge_indices[run_starts] - 1
    lengths = np.diff(run_starts, append=len(merge_indices)) + 1
    segment_words = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        words.vocabulary.take(words.codes[concat_ranges(starts, lengths)]),
    )
    codes = words.codes.copy()
    codes[starts] = len(words.vocabulary) + np.arange(len(starts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pc.binary_join(segment_words, " ")]
    )
    return TokenizedTexts(
        vocabulary,
        np.delete(codes, merge_indices),
        words.offsets - np.searchsorted(merge_indices, words.offsets),
    )


class _Lattice:
    """Candidate arcs for each position in a string. Positions with the same character and features share arcs."""

    def __init__(self, code_points: np.ndarray) -> None:
        is_run_start = run_start_mask(code_points)
        run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(code_points))
        capped_run_lengths = (
            np.repeat(np.minimum(run_lengths, 3), run_lengths) * ~is_run_start
        )
        alternates = (
            (code_points[:-2] == code_points[2:])
            & (code_points[1:-1] != code_points[2:])
            & (code_points[1:-1] != ord("\n"))
        )
        is_spaced = np.zeros(len(code_points), bool)
        is_spaced[:-2] = alternates
        is_spaced[2:] |= alternates
        packed_keys, self.kinds = _unique_with_inverse(
            8 * code_points + 4 * is_spaced + capped_run_lengths
        )
        candidates_per_key = [
            get_char_candidates(chr(key // 8), key % 4, bool(key & 4))
            for key in packed_keys
        ]
        arcs = [arc for candidates in candidates_per_key for arc in candidates]
        self.counts = np.array([len(candidates) for candidates in candidates_per_key])
        self.firsts = lengths_to_offsets(self.counts)[:-1]
        self.outputs = np.array([ord(output or "\0") for output, _ in arcs], "<i4")
        self.symbols = np.array([symbol_of(output or " ") for output, _ in arcs])
        self.costs = np.array(
            [math.log(probability) for _, probability in arcs], np.float32
        )


def _decode(segments: pa.Array, model: np.ndarray) -> pa.Array:
    if not len(segments):
        return segments
    lattice = _Lattice(_to_code_points(segments))
    lengths = pc.utf8_length(segments).to_numpy() + 1
    starts = np.flatnonzero(
        concat_ranges(np.zeros_like(lengths), lengths) % CHUNK_CHARS == 0
    )
    lengths = np.diff(starts, append=len(lattice.kinds))
    path = lattice.firsts[lattice.kinds]
    ambiguous_chunks = np.flatnonzero(
        np.maximum.reduceat(lattice.counts[lattice.kinds], starts) > 1
    )
    for batch_start in range(0, len(ambiguous_chunks), CHUNKS_PER_BATCH):
        chunks = ambiguous_chunks[batch_start : batch_start + CHUNKS_PER_BATCH]
        for positions, arcs in _viterbi(
            lattice, starts[chunks], lengths[chunks], model
        ):
            path[positions] = arcs
    outputs = lattice.outputs[path]
    return pa.array(
        outputs[outputs != 0].tobytes().decode("utf-32-le").split("\n")[:-1],
        segments.type,
    )


def _viterbi(
    lattice: _Lattice, starts: np.ndarray, lengths: np.ndarray, model: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions and arcs along the best paths, vectorized across chunks. Each state is an n-gram context."""
    chunk = np.arange(len(starts))
    context = np.zeros_like(chunk)
    score = np.zeros(len(chunk), np.float32)
    backpointers = []
    for step in range(lengths.max()):
        active_states = np.flatnonzero(lengths[chunk] > step)
        arc_group = lattice.kinds[starts[chunk[active_states]] + step]
        parent = np.repeat(active_states, lattice.counts[arc_group])
        arc = concat_ranges(lattice.firsts[arc_group], lattice.counts[arc_group])
        chunk = chunk[parent]
        context = context[parent]
        symbol = lattice.symbols[arc]
        ngram = context * SYMBOLS + symbol
        emits = (lattice.outputs[arc] != 0) & (ngram != 0)
        is_final = lengths[chunk] == step + 1
        score = score[parent] + lattice.costs[arc] + model[ngram] * emits
        context = (
            np.where(emits, ngram % NUM_CONTEXTS * (symbol != BOUNDARY), context)
            * ~is_final
        )
        best = _best_per_state(chunk * NUM_CONTEXTS + context, score)
        chunk = chunk[best]
        context = context[best]
        score = score[best]
        backpointers.append(
            (chunk, parent[best], arc[best], np.flatnonzero(is_final[best]))
        )
    path_states = np.empty(0, np.int64)
    for step, (chunk, parent, arc, final_states) in reversed(
        list(enumerate(backpointers))
    ):
        path_states = np.concatenate([path_states, final_states])
        yield starts[chunk[path_states]] + step, arc[path_states]
        path_states = parent[path_states]


def _best_per_state(states: np.ndarray, scores: np.ndarray) -> np.ndarray:
    order = np.argsort(states, kind="stable")
    is_run_start = run_start_mask(states[order])
    sorted_scores = scores[order]
    best_indices = order[
        sorted_scores
        == np.maximum.reduceat(sorted_scores, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    ]
    return best_indices[run_start_mask(states[best_indices])]
