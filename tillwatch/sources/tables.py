"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, so a job that fails in between
loses them. Here every write goes to a new folder, and a small version file, written last, lists the folders
that now make up the table. Nothing is deleted, so concurrent readers are unaffected. A table supports one
writer at a time.

Upserts are merge-on-read: they write only their own rows, as *changes*. Reads apply the changes, and
compaction merges them into the base files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from tillwatch.operators.constraints import conform_to_schema
from tillwatch.operators.joins import choose_join_strategy
from tillwatch.runtime import create_small_dataframe
from tillwatch.schemas import TableSpec
from tillwatch.sources.folders import Folder

_PARTITION_COLUMN = "part"
_UNPARTITIONED = "all"

# For each key, keep the highest version, breaking ties by latest commit. A null version supersedes all earlier commits.
_APPLY_CHANGES_SQL = """
SELECT {columns} FROM {{rows}} LEFT ANTI JOIN {{changes}} USING ({key})
UNION ALL
SELECT {columns} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _commit >= _reset DESC, {version} DESC, _commit DESC) _rank
    FROM (
        SELECT *, max(if({version} IS NULL, _commit, 0)) OVER (PARTITION BY {key}) _reset
        FROM (
            SELECT {columns}, 0 _commit, false _removed FROM {{rows}} LEFT SEMI JOIN {{changes}} USING ({key})
            UNION ALL
            SELECT {columns}, _commit, _removed FROM {{changes}}
        )
    )
) WHERE _rank = 1 AND NOT _removed
"""

# Maps each partition name to its data folders.
_PartitionFolders = dict[str, list[str]]


@dataclass(frozen=True)
class _Version:
    number: int
    partition_by: Sequence[str]
    folders: _PartitionFolders = field(default_factory=dict)
    changes: _PartitionFolders = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    def partition(self) -> Column:
        name = concat_ws(
            "_", *[expr(expression).cast("string") for expression in self.partition_by]
        )
        return when(name != "", name).otherwise(_UNPARTITIONED).alias(_PARTITION_COLUMN)


def _generate_folder_name() -> str:
    return f"data-{uuid.uuid4().hex}"


def _format_version_filename(number: int) -> str:
    return f"{number:012d}.json"


def _merge_partition_folders(
    existing: _PartitionFolders,
    dropped: Collection[str] = (),
    added: Mapping[str, str] | None = None,
) -> _PartitionFolders:
    retained = {
        name: folders for name, folders in existing.items() if name not in dropped
    }
    return retained | {
        name: [*retained.get(name, []), folder]
        for name, folder in (added or {}).items()
    }


class Table:
    """A versioned table stored at ``<root>/<spec.name>``. A partition is named by its values, joined with ``_``.

    If ``namespace`` is set, every write also points the catalog view ``<namespace>.<name>`` at the new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self.namespace = namespace

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._current().number > 0

    def create(self) -> None:
        """Create an empty table if it does not exist. Partitioning is fixed at creation."""
        current = self._current()
        if current.number == 0:
            self._commit(current, {}, {})
        else:
            self._register(current)

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata that jobs committed with their writes, such as applied batch IDs."""
        return self._current().progress

    def partitions(self) -> set[str]:
        """Return the names of the partitions that contain data."""
        current = self._current()
        return {*current.folders, *current.changes}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        return {
            row[0]
            for row in df.select(self._current().partition()).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later writes do not change the result."""
        current = self._current()
        base_paths, change_paths = (
            self._paths(folders, partitions)
            for folders in (current.folders, current.changes)
        )
        base_df = (
            self._scan(base_paths, self.spec.ddl)
            if base_paths
            else create_small_dataframe(self.spark, [], self.spec.ddl)
        )
        if not change_paths:
            return base_df
        changes_df = self._scan(
            change_paths, f"{self.spec.ddl}, _commit int, _removed boolean"
        )
        return self.spark.sql(self._apply_changes(), rows=base_df, changes=changes_df)

    def lookup(self, column: str, value: Any) -> DataFrame:
        """Return the rows where ``column`` equals ``value``, using partition pruning.

        ``column`` must be the source column of the first partition expression.
        """
        value_df = self.spark.range(1, numPartitions=1).select(lit(value).alias(column))
        partition_value = value_df.select(
            expr(self._current().partition_by[0]).cast("string")
        ).first()[0]
        partitions = [
            name for name in self.partitions() if name.split("_")[0] == partition_value
        ]
        return self.read(partitions).filter(col(column) == lit(value))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        progress: Mapping[str, Any] | None = None,
        in_place: DataFrame | None = None,
    ) -> None:
        """Overwrite the table, or only the given partitions, with ``df`` and record ``progress``.

        Rows that belong to other partitions are appended to those partitions. Rows that are already laid out by
        partition can be passed as ``in_place`` to write them in the same commit without a shuffle.
        """
        current = self._current()
        dropped = (
            {*current.folders, *current.changes} if partitions is None else partitions
        )
        folders = _merge_partition_folders(
            current.folders,
            dropped,
            self._write(conform_to_schema(df, self.spec), current, in_place),
        )
        self._commit(
            current,
            folders,
            _merge_partition_folders(current.changes, dropped),
            progress,
        )

    def exchange(
        self, keys_df: DataFrame, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Atomically delete the keys in ``keys_df`` from the given partitions and insert ``df`` into the table.

        The retained rows are already laid out by partition. They are shuffled only if there are too many keys to
        broadcast or the table has uncompacted changes.
        """
        current = self._current()
        strategy = choose_join_strategy(keys_df)
        df = conform_to_schema(df, self.spec)
        retained_df = self.read(partitions).join(
            keys_df.hint(strategy), list(self.spec.key), "left_anti"
        )
        if strategy != "broadcast" or current.changes:
            self.replace(retained_df.unionByName(df), partitions)
        else:
            self.replace(df, partitions, in_place=retained_df)

    def put(self, partition: str, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``. All rows go to one folder, so no shuffle is needed."""
        current = self._current()
        folders = current.folders | {
            partition: [self._write_flat(conform_to_schema(df, self.spec))]
        }
        self._commit(
            current, folders, _merge_partition_folders(current.changes, [partition])
        )

    def append(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Append ``df`` without reading or rewriting existing rows."""
        self.replace(df, partitions=(), progress=progress)

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert ``df`` by the table's key and delete the keys in ``removed``, without reading existing rows.

        Keys must be unique and must determine the partition. If the table has a ``version`` column, a row does
        not replace one with a higher version; this check is skipped if either version is null.
        """
        current = self._current()
        if not current.folders and not current.changes:
            self.replace(df, progress=progress)
            return
        changes_df = conform_to_schema(df, self.spec).withColumn("_removed", lit(False))
        if removed is not None:
            changes_df = changes_df.union(
                conform_to_schema(removed, self.spec).withColumn("_removed", lit(True))
            )
        added = self._write(
            changes_df.withColumn("_commit", lit(current.number + 1)), current
        )
        self._commit(
            current,
            current.folders,
            _merge_partition_folders(current.changes, added=added),
            progress,
        )

    def revise(
        self,
        before_df: DataFrame,
        after_df: DataFrame,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the existing rows in ``before_df`` with ``after_df``, writing only the diff."""
        self.upsert(
            conform_to_schema(after_df, self.spec).subtract(
                conform_to_schema(before_df, self.spec)
            ),
            before_df.join(after_df, list(self.spec.key), "left_anti"),
            progress,
        )

    def compact(self) -> None:
        """Rewrite the partitions that have changes, or that appends have spread over several folders."""
        current = self._current()
        if fragmented := {
            *current.changes,
            *(name for name, folders in current.folders.items() if len(folders) > 1),
        }:
            self.replace(self.read(fragmented).hint("rebalance"), fragmented)

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the current version. They may be deleted while no job is running."""
        current = self._current()
        referenced = {
            path.split("/")[0]
            for folders in (current.folders, current.changes)
            for path in self._paths(folders)
        }
        names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("data-") and name not in referenced
        ]

    @staticmethod
    def _paths(
        folders: _PartitionFolders, partitions: Collection[str] | None = None
    ) -> list[str]:
        return [
            path
            for name in sorted(folders if partitions is None else partitions)
            for path in folders.get(name, [])
        ]

    def _scan(self, paths: Sequence[str], ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(
            *[f"{self.path}/{path}" for path in paths]
        )

    def _apply_changes(self) -> str:
        version = self.spec.version or "int(NULL)"
        columns = ", ".join(self.spec.columns)
        key = ", ".join(self.spec.key)
        return _APPLY_CHANGES_SQL.format(columns=columns, key=key, version=version)

    def _register(self, version: _Version) -> None:
        def format_parquet_source(folders: _PartitionFolders) -> str:
            return f"parquet.`{self.path}/{{{','.join(self._paths(folders))}}}`"

        if self.namespace:
            null_columns = ", ".join(
                f"CAST(NULL AS {column.type}) {column.name}"
                for column in self.spec.fields
            )
            base_source = (
                format_parquet_source(version.folders)
                if version.folders
                else f"(SELECT {null_columns} WHERE false)"
            )
            query = self._apply_changes() if version.changes else "SELECT * FROM {rows}"
            definition = query.format(
                rows=base_source, changes=format_parquet_source(version.changes)
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.namespace}.{self.spec.name} AS {definition}"
            )

    def _write_flat(self, df: DataFrame) -> str:
        folder = _generate_folder_name()
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _write(
        self, df: DataFrame, current: _Version, in_place: DataFrame | None = None
    ) -> dict[str, str]:
        if not current.partition_by:
            return {
                _UNPARTITIONED: self._write_flat(
                    df if in_place is None else df.unionByName(in_place)
                )
            }
        folder = _generate_folder_name()
        path = f"{self.path}/{folder}"
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        rebalanced_df = df.select("*", current.partition()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        if in_place is not None:
            rebalanced_df = rebalanced_df.unionByName(
                in_place.select("*", current.partition())
            )
        sorted_df = rebalanced_df.sortWithinPartitions(
            _PARTITION_COLUMN, *(self.spec.sort_by or self.spec.key)
        )
        sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        prefix = f"{_PARTITION_COLUMN}="
        partition_folders = [
            name for name in Folder(self.spark, path).names() if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{folder}/{name}" for name in partition_folders
        }

    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions")

    def _current(self) -> _Version:
        # Version numbers are contiguous, so an exponential search finds the latest without listing the folder.
        versions, number, step = self._versions(), 0, 1
        while step:
            if versions.has(_format_version_filename(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number == 0:
            return _Version(0, self.spec.partition_by)
        return _Version(**json.loads(versions.read(_format_version_filename(number))))

    def _commit(
        self,
        current: _Version,
        folders: _PartitionFolders,
        changes: _PartitionFolders,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        merged_progress = {**current.progress, **(progress or {})}
        version = _Version(
            current.number + 1, current.partition_by, folders, changes, merged_progress
        )
        self._versions().publish(
            _format_version_filename(version.number), json.dumps(asdict(version))
        )
        self._register(version)
