"""Read and write the tables of a catalog database by their unqualified names."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from logging import getLogger
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from lapwright.functions.text import quoted
from lapwright.operators.rows import create_literal_df
from lapwright.session import move_materialized_partition, get_shared_dir
from lapwright.sources import files

log = getLogger(__name__)


@dataclass(frozen=True)
class WriteResult:
    """The number of rows and columns written to a table."""

    table: str
    rows: int
    columns: int


class Namespace:
    """A catalog database, created if it does not exist. Reopening it preserves existing tables.

    `name` may be qualified with a catalog. Each table is a directory under `location`, which defaults to
    the database's warehouse directory, so a session without a metastore can rediscover the tables.
    New merge tables are range-partitioned, with `sessions_per_part` consecutive session keys per range.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        table_format: str = "parquet",
        sessions_per_part: int = 256,
    ) -> None:
        self.spark = spark
        self.name = name
        self.table_format = table_format
        self.sessions_per_part = sessions_per_part
        self._identifier = ".".join(quoted(part) for part in name.split("."))
        location_clause = (
            f"LOCATION {_sql_string_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._identifier} {location_clause}")
        self.location = unquote(
            spark.catalog.getDatabase(self._identifier).locationUri
        ).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Create an empty, uniquely named namespace in the cluster's shared directory."""
        name = f"lapwright_{uuid.uuid4().hex}"
        return cls(spark, name, f"{get_shared_dir(spark)}/{name}")

    def path(self, name: str) -> str:
        """Return the directory of a table, model or streaming checkpoint."""
        return f"{self.location}/{name}"

    def qualified(self, table: str) -> str:
        """Return a table's qualified name, quoted for use in SQL."""
        return f"{self._identifier}.{quoted(table)}"

    def has(self, table: str) -> bool:
        """Return whether the table's directory exists."""
        return files.exists(self.spark, self.path(table))

    def is_complete(self, table: str) -> bool:
        """Return whether the table has a `_SUCCESS` marker, meaning its last overwrite completed."""
        return files.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def table(self, table: str) -> DataFrame:
        """Read a table. If its last overwrite was interrupted, raise an error rather than return an empty table."""
        catalog = self.spark.catalog
        name = self.qualified(table)
        if not catalog.tableExists(name) and self.is_complete(table):
            catalog.createTable(
                name,
                self.path(table),
                self.table_format,
                partitionOverwriteMode="dynamic",
            )
            if any(column.isPartition for column in catalog.listColumns(name)):
                catalog.recoverPartitions(name)
        return self.spark.table(name)

    def table_or_empty(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with `schema` if it was never written."""
        return (
            self.table(table)
            if self.has(table)
            else create_literal_df(self.spark, [], schema)
        )

    def preview(self, table: str, num_rows: int = 5) -> DataFrame:
        """Return up to `num_rows` arbitrary rows from a table."""
        return self.table(table).limit(num_rows)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> WriteResult:
        """Overwrite a table's data and schema."""
        return self._save(table, df, partition_by, "overwrite")

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> WriteResult:
        """Append rows to an existing table."""
        return self._save(
            table, df.to(self.table(table).schema), partition_by, "append"
        )

    def store(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(table, df, partition_by)
        return self.table(table)

    def adopt(
        self, table: str, materialized_df: DataFrame, split_by: str, value: str
    ) -> None:
        """Overwrite a table with the `value` partition of a `materialize` result.

        For a new Parquet table, the files are moved into place if possible. Otherwise the rows are copied.
        Do not read that partition through `materialized_df` afterwards.
        """
        catalog = self.spark.catalog
        name = self.qualified(table)
        path = self.path(table)
        partition_df = materialized_df.filter(col(split_by) == value).drop(split_by)
        is_new_parquet = self.table_format == "parquet" and not catalog.tableExists(
            name
        )
        if is_new_parquet and move_materialized_partition(
            materialized_df, split_by, value, path
        ):
            files.touch(self.spark, f"{path}/_SUCCESS")
            catalog.createTable(name, path, self.table_format, partition_df.schema)
        else:
            self.replace(table, partition_df)

    def declare(
        self, table: str, schema: StructType, partition_col: str, partition_type: str
    ) -> None:
        """Create a table with the given schema and partition column if it does not exist."""
        if files.find_file_suffix(self.spark, self.path(table), "part-") is not None:
            raise ValueError(
                f"{self.name}.{table} exists and is not partitioned by {partition_col}"
            )
        name = self.qualified(table)
        if self.spark.catalog.tableExists(name):
            return
        has_files = self.has(table)
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}, {partition_col} {partition_type}) USING {self.table_format} "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_col}) "
            f"LOCATION {_sql_string_literal(self.path(table))}"
        )
        if has_files:
            self.spark.catalog.recoverPartitions(name)
        files.touch(self.spark, f"{self.path(table)}/_SUCCESS")

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, in a table created by `declare`."""
        name = self.qualified(table)
        df.select(*map(quoted, self.spark.table(name).columns)).write.insertInto(
            name, overwrite=True
        )
        self.spark.catalog.refreshTable(name)

    def empty_partition(self, table: str, partition_col: str, value: str) -> None:
        """Truncate one partition of a table created by `declare`."""
        name = self.qualified(table)
        nulls = ", ".join(
            "NULL"
            for column in self.spark.table(name).columns
            if column != partition_col
        )
        target = f"{name} PARTITION ({partition_col} = {_sql_string_literal(value)})"
        self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")

    def _save(
        self, table: str, df: DataFrame, partition_by: Sequence[str], mode: str
    ) -> WriteResult:
        """Write rows and count them in the same pass."""
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.saveAsTable(
            self.qualified(table),
            format=self.table_format,
            mode=mode,
            partitionBy=list(partition_by) or None,
            path=self.path(table),
            partitionOverwriteMode="static",
            overwriteSchema=True,
        )
        # Not every cluster's output committer is configured to write the _SUCCESS marker.
        files.touch(self.spark, f"{self.path(table)}/_SUCCESS")
        self.spark.catalog.refreshTable(self.qualified(table))
        result = WriteResult(table, observation.get["rows"], len(df.columns))
        log.info(
            "%s.%s: wrote %d rows of %d columns",
            self.name,
            table,
            result.rows,
            result.columns,
        )
        return result


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
