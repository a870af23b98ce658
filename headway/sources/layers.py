"""Read Parquet tables in the lake and overwrite them in full or by partition."""

import secrets
from collections.abc import Callable, Sequence
from itertools import permutations

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.sources import filesystem
from headway.sources.workspace import cached, create_small_dataframe


def validate_paths(spark: SparkSession, **paths: str) -> None:
    """Raise ``ValueError`` for blank paths, and for overlapping paths where writing one would destroy another."""
    for name, path in paths.items():
        if not (path or "").strip():
            raise ValueError(f"No {name} path was given")
    qualified_paths = {
        name: filesystem.qualify_path(spark, path).rstrip("/") + "/"
        for name, path in paths.items()
    }
    for child, parent in permutations(qualified_paths, 2):
        if qualified_paths[child].startswith(qualified_paths[parent]):
            raise ValueError(
                f"The {child} path {paths[child]} overlaps the {parent} path {paths[parent]}"
            )


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns of a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def unique_attempt_options() -> dict[str, int]:
    """Return writer options that make an append commit only its own files.

    Hadoop commits every completed task under a job's attempt ID, which defaults to 0. After a crash,
    the next append would otherwise commit the failed job's files along with its own.
    """
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)}


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Write ``df`` to files with ``write_fn`` and return the number of rows written."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]


def send_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Like `write_and_count`, but for connectors that may run their own jobs and never report an observation."""
    with cached(df):
        write_fn(df.write)
        return df.count()


def partitioned_writer(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """Return a partitioned writer, rebalancing to avoid small files and split large partitions across tasks."""
    return df.hint("rebalance", *columns).write.partitionBy(*columns)


def replace_layer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at ``path`` and read it back."""
    writer = partitioned_writer(df, partition_by) if partition_by else df.write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return read_layer(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = partitioned_writer(df, [partition_column])
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
