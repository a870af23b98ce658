"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All but the last return
the ``documents`` schema. Every stage drops extra columns regardless of name, processes text without truncation,
preserves nulls in columns it does not use, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from headway.llm.exact_dedup import drop_exact_duplicates
from headway.llm.language_id import fit_language_id_model, filter_by_language
from headway.llm.mixing import round_robin_weights, plan_mix
from headway.llm.near_dedup import drop_near_duplicates
from headway.llm.packing import pack_documents
from headway.sources.workspace import ScratchTables, spool


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly in one language, using a model trained on their ``lang`` labels.

    Texts that are null, empty or contain no letters are dropped; if no row is labeled, all others are kept.
    Unlabeled rows are scored like any other, duplicate rows get the same result, and the threshold is inclusive.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return filter_by_language(docs, fit_language_id_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Null text is treated as empty, and null ids sort lowest. Duplicate rows and tied ids collapse to one row.
    """
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Null, empty and blank texts are always kept. Other duplicate rows and tied ids collapse to one row, which has
    a null id only if every id in its cluster is null.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match the input word count, with round-robin source weights of 5, 2, 1.

    Rows are returned in mix order. A null source is assigned its weight last, and ties go to the earlier source.
    Null and empty texts are sampled in order and count as zero words. Duplicate rows are sampled equally often.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return plan_mix(docs, round_robin_weights(5, 2, 1)).apply(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document chunk into a sequence, returning it with its token ids and their checksum.

    Duplicate rows are packed separately, null or empty text yields only the end token, and text longer than a
    sequence is split into chunks. When sequences fit equally well, the most recently used one is chosen.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchTables() as scratch:
        for stage in upstream_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.free(previous_docs)
        return spool(final_stage(spark, docs, sf_dir))
