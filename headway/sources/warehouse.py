"""Warehouse tables backed by a Parquet folder, a Spark catalog, or a connector such as JDBC."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headway.functions.times import parse_date
from headway.operators.merging import apply_upsert
from headway.session import forced_settings
from headway.sources import filesystem
from headway.sources.layers import (
    unique_attempt_options,
    send_and_count,
    write_and_count,
)
from headway.sources.partitioned import (
    DAY_PARTITION,
    UNDATED,
    PartitionSpec,
    PartitionedTable,
    partition_by_day,
)
from headway.sources.tables import table_path
from headway.sources.workspace import ScratchTables, create_small_dataframe

_STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "static"}
_DYNAMIC_OVERWRITE_SETTINGS = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


def _partition_by_event_date() -> PartitionSpec:
    return partition_by_day(parse_date(F.col("event_date").cast("string")))


def _apply_partition_spec(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the DataFrame to write and its partition columns, partitioning by day if ``df`` has an ``event_date``."""
    if "event_date" not in df.columns:
        return df, []
    return df.withColumn(DAY_PARTITION, _partition_by_event_date().value).hint(
        "rebalance", DAY_PARTITION
    ), [DAY_PARTITION]


class Warehouse(ABC):
    """Warehouse interface used by the jobs. Writing to a missing table creates it."""

    @abstractmethod
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read all rows of ``table``."""

    @abstractmethod
    def write(self, df: DataFrame, table: str, mode: str) -> int:
        """Write ``df`` with the given Spark save ``mode`` and return the number of rows written."""

    @abstractmethod
    def create_if_missing(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> None:
        """Create an empty ``table`` if it does not exist."""

    def append(self, df: DataFrame, table: str) -> int:
        """Append ``df`` to ``table`` and return the number of rows written."""
        return self.write(df, table, "append")

    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite ``table`` with ``df``."""
        self.write(df, table, "overwrite")

    def upsert(self, changes: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Upsert ``changes`` on ``keys``. Spark's writers cannot update in place, so this rewrites the table."""
        with ScratchTables() as scratch:
            self.replace(
                scratch.store(
                    apply_upsert(self.read(changes.sparkSession, table), changes, keys)
                ),
                table,
            )


@dataclass(frozen=True)
class FolderWarehouse(Warehouse):
    """Parquet tables under ``root``. Tables with an ``event_date`` column are partitioned and upserted by day."""

    root: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.option("recursiveFileLookup", "true").parquet(
            table_path(self.root, table)
        )

    def create_if_missing(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> None:
        self._by_day(spark, table, schema).recover()
        if not self._exists(spark, table):
            self.append(create_small_dataframe(spark, [], schema), table)

    def write(self, df: DataFrame, table: str, mode: str) -> int:
        spark = df.sparkSession
        path = table_path(self.root, table)
        if mode == "append":
            if self._exists(spark, table):
                self._check_columns(df, table)
            self._by_day(spark, table, df.schema).recover()
        output_df, partition_cols = _apply_partition_spec(df)
        options = _STATIC_OVERWRITE_OPTIONS | unique_attempt_options()
        count = write_and_count(
            output_df,
            lambda writer: writer.save(
                path, "parquet", mode, partition_cols, **options
            ),
        )
        if not self._exists(spark, table):
            # An empty write creates no partitions, so write an empty file to preserve the schema.
            create_small_dataframe(spark, [], df.schema).write.parquet(
                f"{path}/{DAY_PARTITION}={UNDATED}"
            )
        return count

    def upsert(self, changes: DataFrame, table: str, keys: Sequence[str]) -> None:
        self._check_columns(changes, table)
        if "event_date" in keys:
            self._by_day(changes.sparkSession, table, changes.schema).upsert(
                changes, keys
            )
        else:
            super().upsert(changes, table, keys)

    def _by_day(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> PartitionedTable:
        return PartitionedTable(
            spark, table_path(self.root, table), schema, _partition_by_event_date()
        )

    def _exists(self, spark: SparkSession, table: str) -> bool:
        return filesystem.glob_exists(spark, f"{table_path(self.root, table)}/[^_.]*")

    def _check_columns(self, df: DataFrame, table: str) -> None:
        existing_dtypes = self.read(df.sparkSession, table).dtypes
        if dict(existing_dtypes) != dict(df.dtypes):
            raise ValueError(
                f"Table {table} has the columns {existing_dtypes}, not {df.dtypes}"
            )


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse):
    """Tables in a Spark catalog ``namespace``. New tables use the same partitioning as `FolderWarehouse`."""

    namespace: str

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.table(self._name(table)).drop(DAY_PARTITION)

    def create_if_missing(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> None:
        if not self._columns(spark, table):
            self.append(create_small_dataframe(spark, [], schema), table)

    def write(self, df: DataFrame, table: str, mode: str) -> int:
        columns = self._columns(df.sparkSession, table)
        output_df, partition_cols = (
            _apply_partition_spec(df)
            if not columns or DAY_PARTITION in columns
            else (df, [])
        )
        return write_and_count(
            output_df,
            lambda writer: writer.saveAsTable(
                self._name(table), None, mode, partition_cols or None
            ),
        )

    def upsert(self, changes: DataFrame, table: str, keys: Sequence[str]) -> None:
        spark = changes.sparkSession
        existing_df = spark.read.table(self._name(table))
        if "event_date" not in keys or DAY_PARTITION not in existing_df.columns:
            super().upsert(changes, table, keys)
            return
        affected_days = changes.agg(
            F.collect_set(_partition_by_event_date().value)
        ).first()[0]
        affected_df = existing_df.filter(F.col(DAY_PARTITION).isin(affected_days)).drop(
            DAY_PARTITION
        )
        with ScratchTables() as scratch, forced_settings(
            spark, _DYNAMIC_OVERWRITE_SETTINGS
        ):
            merged_df, _ = _apply_partition_spec(
                scratch.store(apply_upsert(affected_df, changes, keys))
            )
            merged_df.select(*existing_df.columns).write.insertInto(
                self._name(table), overwrite=True
            )

    def _name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def _columns(self, spark: SparkSession, table: str) -> list[str]:
        return (
            spark.read.table(self._name(table)).columns
            if spark.catalog.tableExists(self._name(table))
            else []
        )


@dataclass(frozen=True)
class ConnectorWarehouse(Warehouse):
    """Tables accessed through a Spark data source, such as ``jdbc``, ``snowflake`` or ``bigquery``."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.options(**self.table_options(table)).load(format=self.format)

    def create_if_missing(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> None:
        self.write(create_small_dataframe(spark, [], schema), table, "ignore")

    def write(self, df: DataFrame, table: str, mode: str) -> int:
        options = self.table_options(table)
        return send_and_count(
            df,
            lambda writer: writer.options(**options).save(
                format=self.format, mode=mode
            ),
        )

    def table_options(self, table: str) -> dict[str, str]:
        """Merge the shared options with any ``table/option`` overrides and the connector's table name option."""
        shared_options = {
            key: value for key, value in self.options.items() if "/" not in key
        }
        overrides = {
            key.partition("/")[2]: value
            for key, value in self.options.items()
            if key.startswith(f"{table}/")
        }
        return {
            **shared_options,
            **overrides,
            "table" if self.format == "bigquery" else "dbtable": table,
        }


def open_warehouse(address: Warehouse | str) -> Warehouse:
    """Open a warehouse from ``catalog:NAMESPACE``, a ``jdbc:`` URL, ``connector:FORMAT?option=value`` or a folder path.

    Spark options may follow a JDBC URL after ``#``, such as ``gold/partitionColumn=id`` for parallel reads.
    """
    if isinstance(address, Warehouse):
        return address
    if not (address or "").strip():
        raise ValueError("No warehouse was given")
    scheme, _, rest = address.partition(":")
    if scheme == "catalog":
        return CatalogWarehouse(rest)
    if scheme == "jdbc":
        url, _, options = address.partition("#")
        return ConnectorWarehouse("jdbc", {"url": url, **dict(parse_qsl(options))})
    if scheme == "connector":
        format_name, _, query = rest.partition("?")
        return ConnectorWarehouse(format_name, dict(parse_qsl(query)))
    return FolderWarehouse(address)
