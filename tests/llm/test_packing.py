"""Test tokenization and packing against whole-text tokenization and a linear-scan best-fit reference."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headway.llm import queries, tokenizing
from headway.llm.corpus import read_corpus_table
from headway.llm.packing import (
    BinPacker,
    assemble_sequences,
    shuffle_chunks,
    pack_documents,
    pack_chunks,
)
from headway.llm.tokenizing import TOKENIZER_FILE, tokenize_into_chunks
from tests.comparing import assert_rows_equal, records
from tests.llm.samples import documents, make_edge_case_rows, generate_text


def compute_expected_chunks(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    chunks = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunk_ids = ids[start : start + capacity]
            chunks.append(
                (doc_id, start // capacity, start, len(chunk_ids), chunk_ids.tobytes())
            )
    return chunks


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bin_packer_matches_linear_scan_best_fit(lengths, max_open_bins):
    packer, free_spaces, bin_sizes = BinPacker(20, max_open_bins), [], {}
    for length in lengths:
        space = min((space for space in free_spaces if space >= length), default=20)
        if space < 20:
            free_spaces.remove(space)
        if space > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == max_open_bins :],
                space - length,
            ]
        bin_id, offset = packer.place(length)
        assert offset == 20 - space == bin_sizes.get(bin_id, 0)
        bin_sizes[bin_id] = offset + length


@pytest.mark.parametrize(
    ("name", "dealt"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_sequences_contain_each_token_exactly_once(spark, monkeypatch, name, dealt):
    monkeypatch.setattr(tokenizing, "WORDS_PER_CALL", 50)
    rows = make_edge_case_rows() + [
        (1, "It's  e\u0301 \u0301x ΟΔΟΣ a\x07b <|endoftext|>y 3.14\u2003z")
    ]
    rows += [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(2, 120)]
    args = documents(spark, rows), os.path.join(os.environ["TOKENIZER_DIR"], name), 128
    packed_df = (
        pack_chunks(shuffle_chunks(tokenize_into_chunks(*args), 500), 128, 8)
        if dealt
        else pack_documents(*args)
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        compute_expected_chunks(rows, name, 128),
    )
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    assert max(map(len, sequences.values())) == 4 * 128
    for chunk in records(packed_df):
        assert sequences[chunk["sequence_id"]][4 * chunk["offset"] :].startswith(
            chunk["ids"]
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_chunks(
            shuffle_chunks(tokenize_into_chunks(documents(spark, [])))
        ).collect()
        == []
    )


def test_sequence_packing_query_has_high_utilization(spark, sample_dir):
    packed_df = queries.sequence_packing(spark, sample_dir)
    chunks = compute_expected_chunks(
        read_corpus_table(spark, sample_dir, "documents").collect(),
        TOKENIZER_FILE,
        4096,
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk, zlib.crc32(ids)) for *chunk, ids in chunks],
    )
    num_sequences, num_tokens = packed_df.agg(
        F.count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert num_tokens / (4096 * num_sequences) > 0.98
