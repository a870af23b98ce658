"""Tokenize documents into chunks of token ids that are no longer than a training sequence."""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headway.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    expand_word_codes,
    iter_text_slices,
)
from headway.llm.corpus import configure_arrow_batch_size, text_or_empty

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1

PIECE = "doc_id long, piece int, start long, length long, ids binary"

REMEMBERED_WORDS = 1_000_000

# Tokenizer call overhead exceeds the cost of a word, so words are encoded as one text and separated by offset.
WORDS_PER_CALL = 100


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split the ids into chunks of at most ``max_tokens`` tokens.

    A chunk has ``doc_id``, its index ``piece``, its ``start`` token offset in the document, its ``length`` and
    its ``ids`` as little-endian 32-bit integers. A null or empty text yields only the EOS token. Null ids are
    preserved, duplicate rows yield duplicate chunks, other columns are ignored and empty input produces empty output.

    The tokenizer is a ``tokenizers`` JSON file, read from the ``TOKENIZER_DIR`` directory by default. It is
    broadcast, so executors do not need a local copy.
    """
    texts, chunk_batches = prepare_chunker(docs, tokenizer_path, max_tokens, eos_id)
    return texts.mapInArrow(chunk_batches, PIECE)


def prepare_chunker(
    docs: DataFrame, tokenizer_path: str | None, max_tokens: int, eos_id: int
) -> tuple[DataFrame, Callable]:
    """Return the texts of ``docs`` and the ``mapInArrow`` function that chunks them as in `tokenize_into_chunks`."""
    configure_arrow_batch_size(docs.sparkSession)
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(path.read_text("utf-8"))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(Tokenizer.from_str(tokenizer_json.value))
            for text_slice in iter_text_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][text_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _build_chunk_batch(
                    batch["doc_id"][text_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    return (
        docs.select(
            F.col("doc_id").cast("long"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        ),
        chunk_batches,
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_lengths = np.minimum(
        max_tokens, doc_lengths[doc_indices] - chunk_indices * max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_tokens,
            "length": chunk_lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(chunk_lengths)),
        }
    )


class _Encoder:
    """Text encoder that caches token ids per distinct word if the tokenizer splits on whitespace and discards it."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        sample_text = " It's a\ttest,\n\nof  12\x0b3 .\x0c.\r\nblanks "
        self.by_word = np.array_equal(
            self._encode_each([sample_text])[0],
            self._encode_each(sample_text.split())[0],
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of the text boundaries."""
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        words = split_words(texts)
        # Look up the cached words in the smaller batch vocabulary to keep the hash table small.
        codes = pc.index_in(self.known, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[codes.drop_null().to_numpy()] = pc.indices_nonzero(
            codes.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.known) + np.arange(len(cache_misses))
        self._learn(words.vocabulary.take(cache_misses))
        return expand_word_codes(
            words._replace(codes=cache_indices[words.codes]),
            self.ids,
            lengths_to_offsets(self.lengths),
        )

    def _forget(self) -> None:
        self.known, self.ids, self.lengths = (
            pa.array([], pa.string()),
            np.empty(0, "<u4"),
            np.empty(0, np.int64),
        )

    def _learn(self, words: pa.Array) -> None:
        texts = words.to_numpy(zero_copy_only=False)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids = [self.ids]
        token_starts = [np.empty(0, np.int64)]
        for i in range(0, len(words), WORDS_PER_CALL):
            encoding = self.tokenizer.encode(
                " ".join(texts[i : i + WORDS_PER_CALL]), add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            token_starts.append(
                word_starts[i]
                + np.array([start for start, _ in encoding.offsets], np.int64)
            )
        lengths = np.bincount(
            np.searchsorted(
                word_starts[1:], np.concatenate(token_starts), side="right"
            ),
            minlength=len(words),
        )
        self.known = pa.concat_arrays([self.known, words.cast(pa.string())])
        self.ids, self.lengths = np.concatenate(ids), np.append(self.lengths, lengths)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )
