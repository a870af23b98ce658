"""Corpus table access and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.batches import SLICE_BYTES
from headway.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``tables_dir`` using its stored schema."""
    return spark.read.parquet(table_path(tables_dir, table_name))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the user has already configured a batch size.

    Both the JVM and Python keep batch-sized buffers. The setting is not restored, because results are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SLICE_BYTES)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
