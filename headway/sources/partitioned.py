"""Parquet tables with Hive-style ``name=value`` partitions, where write cost scales with the size of the change.

Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.functions.columns import build_range_filter
from headway.functions.times import (
    FIRST_SECOND,
    HOUR,
    LAST_SECOND,
    from_epoch,
    utc_date,
    utc_hour,
)
from headway.operators.merging import join_null_safe, apply_upsert
from headway.sources import filesystem
from headway.sources.layers import unique_attempt_options, read_layer
from headway.sources.workspace import cached, create_small_dataframe

DAY_PARTITION = "partition_day"
HOUR_PARTITION = "partition_hour"
UNDATED = "undated"

# A partition is compacted when its file count exceeds SPARE_FILES + size / BYTES_PER_FILE. This limits write
# amplification to BYTES_PER_FILE rewritten bytes per appended file, regardless of partition size.
SPARE_FILES = 32
BYTES_PER_FILE = 8 * 2**20

# Hash buckets per task for skew detection, enough to detect a row whose duplicates fill a quarter of a task.
SLOTS_PER_TASK = 4


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column name, its string expression, and an optional time column (``clock``) to sort files by."""

    column: str
    value: Column
    clock: str | None = None


def partition_by_day(date: Column) -> PartitionSpec:
    """Partition by date, with a separate partition for null dates."""
    return PartitionSpec(DAY_PARTITION, F.coalesce(date.cast("string"), F.lit(UNDATED)))


def partition_by_timestamp_day(time_column: str) -> PartitionSpec:
    """Partition by the UTC day of a timestamp or epoch-seconds column, sorting on it for Parquet data skipping."""
    return PartitionSpec(
        DAY_PARTITION,
        partition_by_day(utc_date(from_epoch(F.col(time_column).cast("double")))).value,
        time_column,
    )


def partition_by_hour(date: Column, hour: Column) -> PartitionSpec:
    """Partition by date and hour."""
    return PartitionSpec(
        HOUR_PARTITION,
        F.concat_ws("h", date.cast("string"), F.lpad(hour.cast("string"), 2, "0")),
    )


def partition_by_timestamp_hour(time_column: str) -> PartitionSpec:
    """Partition by the UTC date and hour of ``time_column``."""
    return partition_by_hour(utc_date(time_column), utc_hour(time_column))


def single_partition() -> PartitionSpec:
    """Use a single partition, for keys that can be updated at any later time."""
    return PartitionSpec("partition", F.lit("all"))


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at ``path`` with the given ``schema``, partitioned according to ``layout``."""

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionSpec

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of other partitions."""
        return self._stored(partitions).select(*self.schema.names)

    def stored_partitions(self) -> Iterator[str]:
        """Yield existing partition values. Raise on data outside the layout, which would be silently ignored."""
        prefix = f"{self.layout.column}="
        for name in filesystem.iter_child_names(self.spark, self.path):
            if name.startswith(prefix):
                yield name.removeprefix(prefix)
            elif not name.startswith(("_", ".")):
                raise ValueError(f"{self.path} is not laid out by {self.layout.column}")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [row[0] for row in rows.select(self.layout.value).distinct().collect()]

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. The input must not be read from this table."""
        self._write(rows, "overwrite")

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Replace existing rows that match ``changes`` on ``keys``, and insert rows with new keys."""
        self.recover()
        with cached(changes.select(*self.schema.names)) as rows:
            self._rewrite(apply_upsert(self.read(self.partitions_of(rows)), rows, keys))

    def recover(self) -> None:
        """Complete any interrupted rewrite. Writers call this first so that recovery never overwrites newer rows."""
        for name in filesystem.iter_child_names(self.spark, f"{self.path}/_staged"):
            staging_dir = f"{self.path}/_staged/{name}"
            markers_exist = [
                filesystem.exists(self.spark, f"{staging_dir}/{marker}")
                for marker in ("_COMPLETE", "_PUBLISHED")
            ]
            if markers_exist == [True, False]:
                self._publish(staging_dir)

    def _rewrite(self, rows: DataFrame) -> None:
        """Stage all ``rows`` for `recover` before publishing, since Spark's partition overwrite is not atomic."""
        with filesystem.staging_folder(
            self.spark, f"{self.path}/_staged", "rewrite"
        ) as staging_dir:
            rows.write.mode("append").parquet(staging_dir)
            filesystem.touch(self.spark, f"{staging_dir}/_COMPLETE")
            self._publish(staging_dir)

    def _publish(self, staging_dir: str) -> None:
        self.replace_partitions(self._read_folders([staging_dir]))
        filesystem.touch(self.spark, f"{staging_dir}/_PUBLISHED")

    def _stored_schema(self) -> StructType:
        return self.schema

    def _stored(self, partitions: Collection[str] | None) -> DataFrame:
        if partitions is None:
            return read_layer(self.spark, self.path, self._stored_schema())
        return self._read_folders(
            [self._folder(name) for name in self._existing(partitions)]
        )

    def _existing(self, partitions: Collection[str]) -> list[str]:
        candidates = [] if self._is_empty() else sorted(partitions)
        return [
            name
            for name in candidates
            if filesystem.exists(self.spark, self._folder(name))
        ]

    def _is_empty(self) -> bool:
        """Return whether the table has no partitions, listing and validating entries only up to the first one."""
        return next(self.stored_partitions(), None) is None

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.layout.column}={partition}"

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.spark, [], self._stored_schema())
        return (
            self.spark.read.schema(self._stored_schema())
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def _write(self, rows: DataFrame, mode: str) -> None:
        column = self.layout.column
        rebalanced_df = rows.select(
            *self._stored_schema().names, self.layout.value.alias(column)
        ).hint("rebalance", column)
        self._save(
            rebalanced_df.sortWithinPartitions(column, self.layout.clock or column),
            mode,
        )

    def _save(self, partitioned_df: DataFrame, mode: str) -> None:
        writer = partitioned_df.write.partitionBy(self.layout.column)
        writer.mode(mode).options(
            partitionOverwriteMode="dynamic", **unique_attempt_options()
        ).parquet(self.path)


class AppendTable(PartitionedTable):
    """An append-based table with small-file compaction. Each row stores its load ID in the ``load`` column."""

    def read_with_loads(self) -> DataFrame:
        """Read all rows, including the ``load`` column."""
        return self._stored(None)

    @contextmanager
    def next_load(self) -> Iterator[str]:
        """Yield a load ID that is reused across runs until the block succeeds."""
        marker_path = f"{self.path}/_UNFINISHED_LOAD"
        if not (load_id := filesystem.read_text(self.spark, marker_path)):
            filesystem.write_text(self.spark, marker_path, load_id := uuid.uuid4().hex)
        yield load_id
        filesystem.write_text(self.spark, marker_path, "")

    def compact(
        self,
        partitions: Collection[str],
        spare_files: int,
        active_load_id: str | None = None,
    ) -> list[str]:
        """Compact the ``partitions`` with more than ``spare_files`` excess files, and return their names."""
        self.recover()
        stats = {
            name: filesystem.get_folder_size(self.spark, self._folder(name))
            for name in self._existing(partitions)
        }
        to_compact = [
            name
            for name, (num_files, size) in stats.items()
            if num_files > spare_files + size / BYTES_PER_FILE
        ]
        for name in to_compact:
            self._rewrite(self._compacted(self._stored([name]), active_load_id))
        return to_compact

    def _compacted(self, rows: DataFrame, active_load_id: str | None) -> DataFrame:
        return rows

    def _stored_schema(self) -> StructType:
        return StructType(list(self.schema)).add("load", "string")

    def _load(
        self,
        rows: DataFrame,
        load_id: str,
        get_new_rows: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Append new rows and return the table's contents for the partitions and time ranges of ``rows``.

        ``get_new_rows`` receives the existing rows in those ranges and returns the rows to append.
        """
        self.recover()
        if self._is_empty():
            # The initial load may be a full backfill. There is nothing to compare it against, so skip caching.
            self._write(rows.withColumn("load", F.lit(load_id)), "append")
            return self._stored(None)
        with cached(rows):
            partitions, time_filter = self._surroundings(rows)
            self.compact(partitions, SPARE_FILES, load_id)
            self._write(
                get_new_rows(self._stored(partitions).filter(time_filter)).withColumn(
                    "load", F.lit(load_id)
                ),
                "append",
            )
        return self._stored(partitions).filter(time_filter)

    def _surroundings(self, rows: DataFrame) -> tuple[set[str], Column]:
        """Return the partitions of ``rows`` and a filter for the time range they cover within each hour."""
        if self.layout.clock is None:
            return set(self.partitions_of(rows)), F.lit(True)
        time_column = F.col(self.layout.clock)
        data_type = self.schema[self.layout.clock].dataType
        seconds = time_column.cast("double")
        hour = F.floor(
            F.greatest(
                F.least(seconds, F.lit(LAST_SECOND + 1)), F.lit(FIRST_SECOND - 1)
            )
            / HOUR
        )
        hourly_df = rows.groupBy(hour).agg(
            F.min(seconds) - 1e-3,
            F.max(seconds) + 1e-3,
            F.collect_set(self.layout.value),
        )
        time_ranges = hourly_df.collect()
        time_filter = build_range_filter(
            time_column,
            [row[:3] for row in time_ranges],
            lambda bound: F.lit(bound).cast(data_type),
        )
        return {name for row in time_ranges for name in row[3]}, time_filter


class LogTable(AppendTable):
    """A table that keeps every row of every load, including duplicates. No keys are required."""

    def put(self, rows: DataFrame, partition: str, load_id: str) -> None:
        """Append ``rows``, which must all belong to ``partition``. Retrying the latest load replaces its rows."""
        self.recover()
        load_df = rows.withColumn("load", F.lit(load_id))
        marker_path = f"{self.path}/_latest_loads/{partition}"
        if filesystem.read_text(self.spark, marker_path) == load_id:
            self._rewrite(
                self._stored([partition])
                .filter(F.col("load") != load_id)
                .unionByName(load_df)
            )
            return
        self.compact([partition], SPARE_FILES)
        filesystem.write_text(self.spark, marker_path, load_id)
        writer = load_df.withColumn(
            self.layout.column, self.layout.value
        ).write.partitionBy(self.layout.column)
        writer.mode("append").options(**unique_attempt_options()).parquet(self.path)


class InsertOnlyTable(AppendTable):
    """A table that inserts each key at most once."""

    def insert_unseen(
        self, rows: DataFrame, keys: Sequence[str], load_id: str, rescan: bool = False
    ) -> DataFrame:
        """Append one row for each new key. ``keys`` must be non-null, and rows that share a key must be identical.

        Rows written by a failed attempt count as existing, so any load can be safely retried. Returns
        the subset of ``rows`` inserted under ``load_id``, in this attempt or an earlier one.

        With ``rescan``, the initial load scans ``rows`` three times in order to shuffle once instead of twice.
        This is worthwhile for rows read directly from files, but not if they must be parsed again.
        """
        rows = rows.select(*self.schema.names)
        if rescan:
            self.recover()
            if self._is_empty():
                self._append_distinct(rows, load_id)
                return self.read()
        distinct_df = rows.distinct()

        def get_new_rows(existing_df: DataFrame) -> DataFrame:
            # Semi-join on the incoming keys first to avoid shuffling the table when the load can be broadcast.
            return distinct_df.join(
                existing_df.join(distinct_df, list(keys), "left_semi"),
                list(keys),
                "left_anti",
            )

        return (
            self._load(distinct_df, load_id, get_new_rows)
            .filter(F.col("load") == load_id)
            .drop("load")
        )

    def _append_distinct(self, rows: DataFrame, load_id: str) -> None:
        """Append distinct rows, using a single shuffle and sort for both deduplication and file layout.

        Range partitioning by time means each task writes to few partitions. A row hash splits skewed seconds.
        """
        column = self.layout.column
        time_column = self.layout.clock
        range_keys = (
            F.col(time_column).try_cast("long") if time_column else self.layout.value
        ), F.hash(*rows.columns)
        partitioned_df = (
            _deduplicate_hot_rows(rows)
            .repartitionByRange(*range_keys)
            .withColumn(column, self.layout.value)
        )
        dedup_window = Window.partitionBy(
            column, time_column or column, *range_keys, *rows.columns
        ).orderBy(column)
        distinct_df = partitioned_df.withColumn(
            "copy_number", F.row_number().over(dedup_window)
        ).filter(F.col("copy_number") == 1)
        self._save(
            distinct_df.select(*rows.columns, F.lit(load_id).alias("load"), column),
            "append",
        )


def _deduplicate_hot_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate the ``rows`` in oversized hash buckets, so that heavily repeated rows do not skew a task."""
    num_buckets = SLOTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.hash(*rows.columns), num_buckets)
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    mean_count = sum(bucket_counts.values()) / num_buckets
    is_skewed = bucket.isin(
        [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > 2 * mean_count
        ]
    )
    return rows.filter(~is_skewed).union(rows.filter(is_skewed).distinct())


@dataclass(frozen=True)
class MergeOnReadTable(AppendTable):
    """A table that implements upserts by appending changes and merging them at read time.

    ``resolve`` reduces changes to a minimal equivalent set, such as sums or the latest row for
    each key. ``keys`` uniquely identify the rows within a load.
    """

    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame]

    def current(self) -> DataFrame:
        """Return the current state of the table, with all changes merged."""
        return self.resolve(self.read())

    def add(self, changes: DataFrame, load_id: str) -> DataFrame:
        """Append ``changes`` and return the merged rows for the affected partitions and time ranges.

        Retrying the latest load is idempotent.
        """

        def get_new_rows(existing_df: DataFrame) -> DataFrame:
            return join_null_safe(
                changes,
                existing_df.filter(F.col("load") == load_id),
                self.keys,
                "left_anti",
            )

        return self.resolve(self._load(changes, load_id, get_new_rows).drop("load"))

    def _compacted(self, rows: DataFrame, active_load_id: str | None) -> DataFrame:
        """Merge all changes except those of the active load, which may be retried. Merge nothing if it is unknown."""
        if active_load_id is None:
            return rows
        is_active_load = F.col("load") == active_load_id
        resolved_df = self.resolve(
            rows.filter(~is_active_load).drop("load")
        ).withColumn("load", F.lit("resolved"))
        return rows.filter(is_active_load).unionByName(resolved_df)
