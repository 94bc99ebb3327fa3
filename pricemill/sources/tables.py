"""Parquet tables with atomic, manifest-based commits.

Overwriting Parquet in place deletes the old files before the new ones are committed, so a failure
mid-write loses data. Instead, Spark always writes to a new folder. A small manifest, published
afterwards, lists the folders that now make up the table::

    bars/data/5f0c.../trade_month=2025-01-01/
    bars/data/5f0c.../trade_month=2025-02-01/     no longer referenced
    bars/data/9e41.../trade_month=2025-02-01/
    bars/manifests/000000002.json

Writes never delete existing data, so a DataFrame keeps reading the snapshot it was created from.
"""

import datetime
import io
import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructField, StructType

from pricemill.functions.dates import date_literal, month_start
from pricemill.operators.joins import fits_broadcast
from pricemill.operators.merging import find_changed_keys, find_new_rows, upsert
from pricemill.session import create_empty_df
from pricemill.sources.folders import Folder, Location

MONTH_COLUMN = "trade_month"
# Manifest key for data that is not partitioned by month.
UNPARTITIONED = "all"


class Manifest(NamedTuple):
    """A table snapshot. ``parts`` maps each partition (a month's first day or ``UNPARTITIONED``) to its folders.

    All writes after version ``revised_in`` have only added rows. ``inputs`` holds the versions of the
    upstream tables that this table is known to reflect.
    """

    version: int
    parts: dict[str, list[str]]
    revised_in: int = 0
    inputs: dict[str, int] | None = None


@dataclass(frozen=True)
class Table:
    """A versioned table, empty until first written and partitioned by the month of ``date_column`` if set.

    Only one writer at a time is supported. The merge methods evaluate their input DataFrame more than
    once, so materialize it first if it is expensive to compute.
    """

    spark: SparkSession
    folder: Folder
    schema: StructType
    key: Sequence[str] = ()
    date_column: str | None = None
    own_writes: set[str] = field(default_factory=set, compare=False)

    def manifest(self, version: int | None = None) -> Manifest:
        """Load the manifest for ``version``, or the latest. Each write that changes the table bumps the version."""
        manifest_dir = self.folder / "manifests"
        if version is None:
            file_names = (
                entry.base_name
                for entry in manifest_dir.entries()
                if entry.extension == "json"
            )
            version = int(max(file_names, default="0").removesuffix(".json"))
        if not version:
            return Manifest(0, {})
        with manifest_dir.open(f"{version:09d}.json") as file:
            return Manifest(**json.load(file))

    def is_empty(self) -> bool:
        """Check whether the table has no data folders, without running a Spark job."""
        return not self.manifest().parts

    def read(self) -> DataFrame:
        """Read the current snapshot. Filtering on a single date prunes the scan to that month's partition."""
        current = self.manifest()
        return self._read(current, current.parts)

    def read_last_month(self) -> DataFrame:
        """Read the latest month partition, plus any unpartitioned data."""
        current = self.manifest()
        latest_month = max(current.parts.keys() - {UNPARTITIONED}, default=None)
        return self._read(current, current.parts.keys() & {latest_month, UNPARTITIONED})

    def read_between(
        self, start_date: datetime.date, end_date: datetime.date
    ) -> DataFrame:
        """Read the month partitions covering ``start_date`` through ``end_date``, plus any unpartitioned data."""
        current = self.manifest()
        start = start_date.replace(day=1).isoformat()
        end = end_date.isoformat()
        return self._read(
            current,
            [
                partition
                for partition in current.parts
                if partition == UNPARTITIONED or start <= partition <= end
            ],
        )

    def read_months_of(self, df: DataFrame, as_of: Manifest | None = None) -> DataFrame:
        """Read the partitions that could contain the keys in ``df``, from the ``as_of`` or current snapshot."""
        snapshot = as_of or self.manifest()
        month_partitions = snapshot.parts.keys() - {UNPARTITIONED}
        return self._read(
            snapshot,
            (
                snapshot.parts.keys() & self._parts_of(df)
                if month_partitions
                else snapshot.parts
            ),
        )

    def read_written_since(self, version: int) -> DataFrame:
        """Read the folders added after ``version``: all inserted or updated rows, and possibly unchanged ones."""
        old_folders = {
            name
            for folders in self.manifest(version).parts.values()
            for name in folders
        }
        current = self.manifest()
        added = {
            partition: [name for name in folders if name not in old_folders]
            for partition, folders in current.parts.items()
        }
        return self._read(current._replace(parts=added), added)

    def adopt(self, location: Location) -> None:
        """Register existing Parquet files as the table, unmodified. The first write copies them into month partitions."""
        current = self.manifest()
        partitions = {UNPARTITIONED: [Folder.at(self.spark, location).uri]}
        self._publish(
            current,
            Manifest(current.version, partitions, revised_in=current.version + 1),
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for duplicate keys."""
        self._commit(self.manifest(), df)

    def append_if_unchanged(self, df: DataFrame, as_of: Manifest) -> None:
        """Append rows found to be missing from the ``as_of`` snapshot. Raises if the table has changed since."""
        self._commit(as_of, df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        current = self.manifest()
        self._commit(
            current, df, current.parts, revised_in=current.version + 1, inputs=None
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows of ``df`` whose key is not in the table yet. Expects one row per key."""
        current = self.manifest()
        self._commit(
            current, find_new_rows(self.read_months_of(df, current), df, self.key)
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        prepartitioned: bool = False,
    ) -> None:
        """Rewrite only the partitions affected by ``df`` with the result of ``merge_fn(existing_df, df)``.

        Set ``prepartitioned`` if ``merge_fn`` returns data already partitioned by month, to avoid another shuffle.
        """
        current = self.manifest()
        if partitions := self._parts_of(df):
            affected_partitions = current.parts.keys() & partitions
            merged_df = merge_fn(
                self._read(current, affected_partitions), df.select(self.schema.names)
            )
            self._commit(
                current,
                merged_df,
                affected_partitions,
                prepartitioned,
                revised_in=current.version + 1,
            )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing existing rows that have the same key. Expects one row per key."""
        # With too many keys to broadcast, a join would shuffle the existing rows and the write would do so again.
        prepartitioned = (
            bool(self.date_column)
            and not self.is_empty()
            and not fits_broadcast(df.select(*self.key))
        )
        month = month_start(self.date_column) if prepartitioned else None
        self.merge(
            df,
            lambda existing_df, incoming_df: upsert(
                existing_df, incoming_df, self.key, month
            ),
            prepartitioned,
        )

    def without_unchanged_months(self, df: DataFrame) -> DataFrame:
        """Filter a previously upserted ``df`` to the months that another upsert would change.

        If the latest date has changes, ``df`` is treated as new and returned as is, without comparing other dates.
        It is also returned as is while the table holds adopted files, which the next write must partition anyway.
        """
        if (
            not self.date_column
            or self.is_empty()
            or UNPARTITIONED in self.manifest().parts
        ):
            return df
        max_date = df.agg(F.max(self.date_column)).first()[0]
        if max_date is None:
            return df
        is_max_date = col(self.date_column) == date_literal(max_date)
        existing_df = self.read_between(max_date, max_date).filter(is_max_date)
        if not find_changed_keys(
            existing_df, df.filter(is_max_date), self.key
        ).isEmpty():
            return df
        changed_partitions = self._parts_of(
            find_changed_keys(self.read_months_of(df), df, self.key)
        )
        return df.filter(
            month_start(self.date_column).cast("string").isin(changed_partitions)
        )

    def record_inputs(self, versions: dict[str, int] | None) -> None:
        """Record the upstream table versions this table reflects, so later runs can skip already processed data."""
        current = self.manifest()
        if versions != current.inputs:
            self._publish(current, current._replace(inputs=versions))

    def compact(self) -> None:
        """Compact partitions that appends have spread over several folders, and partition adopted data by month."""
        current = self.manifest()
        fragmented_partitions = [
            partition
            for partition, folders in current.parts.items()
            if len(folders) > 1
        ]
        if fragmented_partitions or self.date_column and UNPARTITIONED in current.parts:
            self._commit(
                current,
                self._read(current, fragmented_partitions),
                fragmented_partitions,
            )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or incomplete writes, which are safe to delete once no job uses the table."""
        return [(self.folder / name).uri for name in self._unused()]

    def reclaim(self) -> None:
        """Delete unreferenced folders written by this instance. This may invalidate DataFrames read earlier.

        Folders written by previous runs are kept, because there is no way to tell whether they still have readers.
        """
        # Deleting all partitions of a write leaves its parent folder unreferenced too, so repeat.
        while stale_folders := [
            name for name in self._unused() if name.startswith(tuple(self.own_writes))
        ]:
            for name in stale_folders:
                self.folder.filesystem.delete_dir((self.folder / name).path)

    def _unused(self) -> list[str]:
        referenced = {
            name for folders in self.manifest().parts.values() for name in folders
        }
        write_dirs = [
            f"data/{entry.base_name}" for entry in (self.folder / "data").entries()
        ]
        return sorted(
            {
                name
                for write_dir in write_dirs
                for name in self._month_folders(write_dir).values() or [write_dir]
            }
            - referenced
        )

    def _read(self, manifest: Manifest, partitions: Collection[str]) -> DataFrame:
        folder_names = [
            name
            for partition in sorted(partitions)
            for name in manifest.parts[partition]
        ]
        if not folder_names:
            return create_empty_df(self.spark, self.schema)
        uris = [
            (self.folder / name).uri if name.startswith("data/") else name
            for name in folder_names
        ]
        if UNPARTITIONED in partitions:
            return self.spark.read.schema(self.schema).parquet(*uris)
        reader = self.spark.read.schema(
            StructType([*self.schema, StructField(MONTH_COLUMN, DateType())])
        )
        df = reader.options(
            basePath=(self.folder / "data").uri, ignoreInvalidPartitionPaths=True
        ).parquet(*uris)
        # This predicate is always true, but lets Spark propagate a date equality filter for partition pruning.
        return df.filter(
            col(MONTH_COLUMN).eqNullSafe(month_start(self.date_column))
        ).drop(MONTH_COLUMN)

    def _parts_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that could contain the keys in ``df``, or an empty set if ``df`` is empty."""
        if not self.date_column:
            return set() if df.isEmpty() else {UNPARTITIONED}
        # Safe to collect: at most twelve values per calendar year, regardless of row count.
        months = df.select(month_start(self.date_column)).distinct().collect()
        return {
            partition
            for (month,) in months
            for partition in (month.isoformat(), UNPARTITIONED)
        }

    def _commit(
        self,
        base: Manifest,
        df: DataFrame,
        replaced_partitions: Collection[str] = (),
        prepartitioned: bool = False,
        **manifest_updates: object,
    ) -> None:
        df = df.select(self.schema.names).to(self.schema)
        partitions = {
            partition: folders
            for partition, folders in base.parts.items()
            if partition not in replaced_partitions
        }
        if self.date_column and partitions.pop(UNPARTITIONED, None):
            df = df.union(self._read(base, [UNPARTITIONED]))
        if prepartitioned:
            df = df.withColumn(MONTH_COLUMN, month_start(self.date_column))
        for partition, folder in self._write(df).items():
            partitions[partition] = [*partitions.get(partition, []), folder]
        if partitions != base.parts:
            self._publish(base, base._replace(parts=partitions, **manifest_updates))

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new folder, which is deleted if it has no rows. Returns the folder of each partition."""
        write_dir = f"data/{uuid.uuid4().hex}"
        target = self.folder / write_dir
        self.own_writes.add(write_dir)
        if self.date_column:
            write_by_month(df, self.date_column, self.key, target)
            partition_folders = self._month_folders(write_dir)
        else:
            df.hint("rebalance").write.parquet(target.uri)
            partition_folders = {UNPARTITIONED: write_dir} if _has_rows(target) else {}
        if not partition_folders:
            target.filesystem.delete_dir(target.path)
        return partition_folders

    def _month_folders(self, write_dir: str) -> dict[str, str]:
        names = (entry.base_name for entry in (self.folder / write_dir).entries())
        return {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{MONTH_COLUMN}=")
        }

    def _publish(self, base: Manifest, updated: Manifest) -> None:
        if self.manifest().version != base.version:
            raise RuntimeError(
                f"another job changed {self.folder.uri} in the meantime; run this one again"
            )
        manifest = updated._replace(version=base.version + 1)
        manifest_dir = self.folder / "manifests"
        manifest_dir.create()
        manifest_dir.publish(
            f"{manifest.version:09d}.json",
            io.BytesIO(json.dumps(manifest._asdict()).encode()),
        )


def write_by_month(
    df: DataFrame, date_column: str, sort_cols: Sequence[str], target: Folder
) -> None:
    """Append ``df`` to ``target`` by month. If it has ``MONTH_COLUMN``, it is assumed to be partitioned by it already."""
    if MONTH_COLUMN not in df.columns:
        # Rebalancing coalesces small months into one task and splits large ones across many.
        df = df.withColumn(MONTH_COLUMN, month_start(date_column)).hint(
            "rebalance", col(MONTH_COLUMN)
        )
    df.sortWithinPartitions(MONTH_COLUMN, *sort_cols).write.parquet(
        target.uri, mode="append", partitionBy=MONTH_COLUMN
    )


def _has_rows(folder: Folder) -> bool:
    parquet_paths = (
        entry.path for entry in folder.entries() if entry.extension == "parquet"
    )
    return any(
        pq.read_metadata(path, filesystem=folder.filesystem).num_rows
        for path in parquet_paths
    )
