"""Pack document chunks into training sequences using bounded-space online best-fit bin packing."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.llm.tokenizing import END_ID, PIECE, SEQUENCE_TOKENS, prepare_chunker
from headway.sources.workspace import spool

MAX_OPEN_BINS = 512

# Each task ends with some partially filled bins, so give it enough chunks to keep their share small.
CHUNKS_PER_TASK = 50_000

_PLACEMENT_SCHEMA = "sequence_id long, offset long"


class BinPacker:
    """Best-fit packer with at most ``limit`` open bins. Bit ``n`` of ``bitset`` marks a bin with ``n`` free slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        if limit < 1:
            raise ValueError("Packing needs at least one open bin")
        self.capacity, self.limit = capacity, limit
        self.bitset = self.open = self.opened = 0
        self.by_space: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Return a chunk's bin id and offset. Use the best fit or open a new bin, evicting the fullest at the limit."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self.capacity}"
            )
        free_space = self._least_space(length)
        if free_space:
            bin_id = self._take(free_space)
        else:
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        if free_space > length:
            if self.open == self.limit:
                self._take(self._least_space(1))
            self._put(bin_id, free_space - length)
        return bin_id, self.capacity - free_space

    def _least_space(self, min_space: int) -> int:
        """Return the smallest free space of at least ``min_space`` in any open bin, or 0 if there is none."""
        candidate_bits = self.bitset >> min_space
        return (
            candidate_bits
            and min_space + (candidate_bits & -candidate_bits).bit_length() - 1
        )

    def _take(self, free_space: int) -> int:
        self.open -= 1
        if len(self.by_space[free_space]) == 1:
            self.bitset ^= 1 << free_space
        return self.by_space[free_space].pop()

    def _put(self, bin_id: int, free_space: int) -> None:
        self.open += 1
        self.bitset |= 1 << free_space
        self.by_space[free_space].append(bin_id)


def shuffle_chunks(
    chunks: DataFrame, chunks_per_task: int = CHUNKS_PER_TASK
) -> DataFrame:
    """Shuffle ``chunks`` randomly into evenly sized partitions, so their storage layout does not affect packing.

    The sort key is materialized first, so a retried task sees the same order.
    """
    shuffle_key = F.xxhash64(F.monotonically_increasing_id()).alias("arrival")
    materialized = spool(chunks.select(F.struct("*").alias("piece"), shuffle_key))
    repartitioned = materialized.repartition(
        materialized.count() // chunks_per_task + 1, "arrival"
    )
    return repartitioned.sortWithinPartitions("arrival").select("piece.*")


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset`` in that sequence, based on its ``length``.

    Each partition is packed in input order without a shuffle, so a mix keeps its order. That order must be
    deterministic across task retries, as it is for stored files and the output of `shuffle_chunks`.

    Every row is placed, including duplicates. Ties go to the most recently used bin. Other columns pass through
    unchanged, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows.
    """
    rows = chunks.drop("sequence_id", "offset")
    schema = StructType([*rows.schema, *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    return rows.mapInArrow(
        lambda batches: _assign_to_bins(batches, BinPacker(capacity, max_open_bins)),
        schema,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    max_open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Fuse `tokenize_into_chunks` and `pack_chunks` in one Python worker per task, sending tokens to the JVM once."""
    texts, chunker = prepare_chunker(docs, tokenizer_path, capacity, end_id)
    return texts.mapInArrow(
        lambda batches: _assign_to_bins(
            chunker(batches), BinPacker(capacity, max_open_bins)
        ),
        f"{PIECE}, {_PLACEMENT_SCHEMA}",
    )


def _assign_to_bins(
    batches: Iterator[pa.RecordBatch], packer: BinPacker
) -> Iterator[pa.RecordBatch]:
    base_sequence_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        bin_ids, offsets = np.array(
            [
                packer.place(length)
                for length in batch["length"].fill_null(0).to_pylist()
            ]
        ).T
        yield batch.append_column(
            "sequence_id", base_sequence_id + bin_ids
        ).append_column("offset", offsets)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )
