"""Tables that are updated in batches and can recover from an interruption at any point."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    shiftright,
    split,
    when,
)
from pyspark.sql.types import StructType

from lapwright.operators.joins import lookup_join
from lapwright.operators.rows import all_not_null
from lapwright.session import materialize_with_metrics
from lapwright.sources import files
from lapwright.sources.namespace import Namespace

_CAR_BLOCK_BITS = 8


class BatchTable:
    """An append-only table partitioned by batch ID, so that replaying a batch is idempotent."""

    def __init__(self, namespace: Namespace, name: str, schema: StructType) -> None:
        self._namespace, self._name = namespace, name
        namespace.declare(name, schema, "batch_id", "BIGINT")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return self._namespace.table(self._name).drop("batch_id")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch, overwriting any earlier write with the same `batch_id`."""
        self._namespace.replace_partitions(
            self._name, df.withColumn("batch_id", lit(batch_id))
        )


def car_block() -> Column:
    """Bucket cars by driver number. A typical grid fits in one bucket, while a very large one spans several."""
    return shiftright("driver_number", _CAR_BLOCK_BITS)


class _Change(NamedTuple):
    number: int
    change_id: int | None


class MergeTable:
    """A table range-partitioned by session key, so that a merge rewrites only the affected partitions.

    Keys are assigned chronologically, so new sessions create new partitions and history is not rewritten as it grows.
    `split_by` subdivides the ranges. The range width is taken from the namespace when the table is first opened.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType,
        *split_by: Column,
        key: str = "session_key",
    ) -> None:
        self._namespace = namespace
        self._name = name
        self._schema = schema.toNullable()
        self._spark = namespace.spark
        self._journal = namespace.path(f"_merges/{name}")
        namespace.declare(name, schema, "part", "STRING")
        range_width = int(
            files.find_file_suffix(self._spark, self._journal, "width-")
            or namespace.sessions_per_part
        )
        files.touch(self._spark, f"{self._journal}/width-{range_width}")
        self._part = concat_ws(
            "_", lit("range"), expr(f"coalesce({key} DIV {range_width}, 0)"), *split_by
        )
        self._publish_staged()

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self._namespace.table(self._name)
        return (
            df if partitions is None else df.filter(col("part").isin(*partitions))
        ).drop("part")

    def read_ranges(self, partitions: Sequence[str]) -> DataFrame:
        """Read the full key ranges that the given partitions belong to."""
        range_ids = {partition.split("_")[1] for partition in partitions}
        return (
            self._namespace.table(self._name)
            .filter(split("part", "_")[1].isin(*range_ids))
            .drop("part")
        )

    def parts_of(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        set_aside: Callable[[DataFrame], None] | None = None,
    ) -> list[str]:
        """Return the names of the partitions that the rows of `df` belong to.

        Rows with a null in `keys` are excluded. `set_aside` must write them, as partitions are collected in that pass.
        """
        # If no key is nullable, Spark would optimize away the scan in that write and observe no rows.
        if not any(df.schema[key].nullable for key in keys):
            return [row[0] for row in df.select(self._part).distinct().collect()]
        observation = Observation()
        tagged_df = df.withColumn("part", when(all_not_null(keys), self._part))
        set_aside(
            tagged_df.observe(observation, collect_set("part").alias("parts"))
            .filter("part IS NULL")
            .drop("part")
        )
        return observation.get["parts"]

    def prepare(
        self, changes: DataFrame, split_by: str | None = None
    ) -> tuple[DataFrame, list[str]]:
        """Materialize changes that are expensive to compute, and collect the affected partitions in the same pass."""
        materialized_df, metrics = materialize_with_metrics(
            changes, split_by, parts=collect_set(self._part)
        )
        return materialized_df, metrics["parts"]

    def last_change_id(self) -> int | None:
        """Return the `change_id` of the latest non-empty merge."""
        return self._last_change().change_id

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions that the rows of `df` belong to. Rerun to recover from an interruption."""
        self._write(self._clustered(df))

    def synchronize(self, df: DataFrame) -> None:
        """Make the table match `df` exactly, rewriting only partitions that differ. Rerun to recover from an interruption."""
        source_df, source_partitions = self.prepare(df.to(self._schema))
        combined_df = source_df.withColumn("surplus", lit(-1)).unionByName(
            self.read().withColumn("surplus", lit(1))
        )
        diff_df = combined_df.groupBy(*self._schema.names).agg(
            F.sum("surplus").alias("surplus")
        )
        stale_partitions = self.parts_of(diff_df.filter("surplus != 0"))
        self.overwrite(source_df.filter(self._part.isin(*stale_partitions)))
        for partition in set(stale_partitions) - set(source_partitions):
            self._namespace.empty_partition(self._name, "part", partition)

    def merge(
        self,
        partitions: Sequence[str],
        update_fn: Callable[[DataFrame], DataFrame],
        change_id: int | None = None,
        *,
        repeatable: bool = False,
    ) -> None:
        """Overwrite `partitions` with `update_fn(existing rows)`, unless an equal or higher `change_id` was already merged.

        The result is staged before any existing file is modified. If the job is interrupted while publishing it,
        the next use of the table completes the write, so no row is lost or applied twice.
        A merge cannot empty a partition: one for which `update_fn` returns no rows is left unchanged.

        Set `repeatable` if the change is idempotent. If such a change only creates new partitions, no existing row is
        at risk, so it is written without staging or recording its `change_id`. Rerun it to recover from an interruption.
        """
        last_change = self._publish_staged()
        if not partitions or (
            None not in (change_id, last_change.change_id)
            and change_id <= last_change.change_id
        ):
            return
        existing_df = self.read(partitions)
        if repeatable and not existing_df.inputFiles():
            self.overwrite(update_fn(existing_df))
            return
        staging_dir = self._staging(last_change.number + 1)
        self._clustered(update_fn(existing_df)).write.parquet(
            staging_dir, mode="overwrite"
        )
        files.touch(
            self._spark,
            f"{staging_dir}/_change/id-{last_change.number + 1}_{'' if change_id is None else change_id}",
        )
        self._publish_staged()

    def upsert(
        self, df: DataFrame, keys: Sequence[str], change_id: int | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows with matching keys. A key must not move between partitions."""
        updates_df, partitions = self.prepare(df)
        updated_keys = updates_df.select(*keys).distinct()

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return lookup_join(
                existing_df, updated_keys, keys, "left_anti", nulls_match=True
            ).unionByName(updates_df.to(self._schema))

        self.merge(partitions, apply_updates, change_id)

    def _staging(self, version: int) -> str:
        """Return the staging directory. Two alternate, so the last change's marker survives while the next is staged."""
        return f"{self._journal}/staged-{version % 2}"

    def _last_change(self) -> _Change:
        markers = (
            files.find_file_suffix(self._spark, f"{self._staging(slot)}/_change", "id-")
            for slot in (0, 1)
        )
        marker_fields = [marker.split("_") for marker in markers if marker]
        return max(
            [
                _Change(0, None),
                *(
                    _Change(int(version), int(id_) if id_ else None)
                    for version, id_ in marker_fields
                ),
            ]
        )

    def _publish_staged(self) -> _Change:
        last_change = self._last_change()
        staging_dir = self._staging(last_change.number)
        if last_change.number and not files.exists(
            self._spark, f"{staging_dir}/_change/applied"
        ):
            self._write(self._spark.read.schema(self._schema).parquet(staging_dir))
            files.touch(self._spark, f"{staging_dir}/_change/applied")
        return last_change

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition to avoid small files. Rebalancing splits a large partition across tasks."""
        return (
            df.to(self._schema)
            .withColumn("part", self._part)
            .hint("rebalance", "part")
            .drop("part")
        )

    def _write(self, df: DataFrame) -> None:
        self._namespace.replace_partitions(
            self._name, df.withColumn("part", self._part)
        )
