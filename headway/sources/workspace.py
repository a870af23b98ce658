"""Fault-tolerant storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headway.session import use_default_settings, forced_settings
from headway.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Let adaptive query execution size the partitions of a cached result, since they affect the cost of every scan.
_CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# One task writes or joins a whole bucket, so the bucket count scales with data size, up to Spark's limit.
BUCKET_BYTES = 8 * 2**20

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    context = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="headway-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def new_paths(spark: SparkSession, *names: str) -> list[str]:
    """Return a unique path in the shared folder for each named table that a query writes."""
    workspace = f"{get_shared_folder(spark)}/work-{uuid.uuid4().hex}"
    return [f"{workspace}/{name}" for name in names]


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder under the shared folder."""
    return filesystem.staging_folder(spark, get_shared_folder(spark), "scratch")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder to truncate the lineage."""
    folder = get_shared_folder(rows.sparkSession)
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table, so that downstream joins are planned from its actual size.

    A checkpoint from `materialize` inherits a size estimate, which iterative self-joins would square on every pass.
    """
    (path,) = new_paths(rows.sparkSession, "spool")
    return _write_and_read_back(rows, path)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchTables(ExitStack):
    """Temporary Parquet tables that are deleted when the ``with`` block exits, or earlier by calling `free`."""

    def __init__(self) -> None:
        super().__init__()
        self._folders: dict[DataFrame, ExitStack] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new scratch folder and read them back."""
        cleanup_stack = self.enter_context(ExitStack())
        table = _write_and_read_back(
            rows,
            f"{cleanup_stack.enter_context(scratch_folder(rows.sparkSession))}/rows",
        )
        self._folders[table] = cleanup_stack
        return table

    def store_buckets(
        self, rows: DataFrame, key: str, estimated_bytes: int
    ) -> DataFrame:
        """Write ``rows`` to a bucketed table, sized for ``estimated_bytes``, that joins on ``key`` without a shuffle.

        There is one bucket per shuffle partition, so each bucket is one file if ``rows`` were last shuffled by ``key``.
        Spark keeps bucketing metadata only in its catalog, so the table stays registered until the block exits.
        """
        spark = rows.sparkSession
        name = f"headway_scratch_{uuid.uuid4().hex}"
        num_buckets = min(
            max(estimated_bytes // BUCKET_BYTES, spark.sparkContext.defaultParallelism),
            int(spark.conf.get(_MAX_BUCKETS_SETTING)),
        )
        folder = filesystem.qualify_path(
            spark, self.enter_context(scratch_folder(spark))
        )
        with forced_settings(
            spark,
            {
                _SHUFFLE_PARTITIONS_SETTING: str(num_buckets),
                _COALESCE_PARTITIONS_SETTING: "false",
            },
        ):
            writer = rows.write.bucketBy(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), key
            )
            writer.saveAsTable(name, "parquet", path=f"{folder}/rows")
        self.callback(spark.sql, f"DROP TABLE {name}")
        return spark.table(name)

    def free(self, *tables: DataFrame) -> None:
        """Delete the given ``tables``, ignoring any that `store` did not create."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).close()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    with use_default_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a report or coefficients, without starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
