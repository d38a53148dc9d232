"""Publishes result tables as plain directories in which any Parquet or CSV reader sees each current row once::

    <root>/<table>/...               published tables
    <root>/_staging/<random>/        files that are still being written
    <root>/_promoting/               fully written files that are being moved into the tables
    <root>/_loads/<label>/<time>/    the record of a completed load, including the files it ``superseded``

Each move is atomic and affects only the rows that the load replaces or adds, so all other rows stay readable if a job
is interrupted. The next writer completes any pending moves; reads never move files. Published files are never deleted.
The root must support atomic renames (HDFS, or an object store with a hierarchical namespace) and have only one writer
at a time.
"""

import json
import time
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from catalogwatch.errors import Refused
from catalogwatch.operators.joins import lookup
from catalogwatch.sources.filesystem import FileSystem
from catalogwatch.sources.published import (
    LAYOUT_FILE,
    PATH_COLUMN,
    PublishedTable,
    Table,
)
from catalogwatch.sources.staging import stage_rows, stage_upsert
from catalogwatch.sources.workspace import (
    materialize,
    new_scratch_path,
    choose_task_count,
    temporary_tables,
)

# An action ("retire", "replace" or "add") and the file or directory it applies to, relative to the root.
Move = tuple[str, str]


class Store:
    """A directory of published tables. New bucketed tables use ``n_buckets``, by default the cluster's task count."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._n_buckets = n_buckets or choose_task_count(spark)

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return self._current_folder(name) is not None

    def table(self, name: str) -> PublishedTable:
        table_dir = self._current_folder(name)
        if table_dir is None:
            raise Refused(f"no table {name} has been published in {self.root}")
        return PublishedTable(self.spark, table_dir)

    def read(self, name: str, skip_damaged: bool = False) -> DataFrame:
        """Read a table. The result is valid until the table's next load.

        ``skip_damaged`` ignores corrupt files, so callers that set it must check for missing rows.
        """
        return self.table(name).scan(skip_damaged).drop(PATH_COLUMN)

    def near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a table pruned to the rows that may join with ``keys_df``; see :meth:`PublishedTable.near`."""
        return self.table(name).near(keys_df).drop(PATH_COLUMN)

    def has_loaded(self, label: str) -> bool:
        return bool(self._files.names_in(self.folder(f"_loads/{label}")))

    def labels(self) -> list[str]:
        """Return the labels of all completed loads, oldest first."""
        return [dirname(load) for load in self._loads()]

    def superseded(self) -> list[str]:
        """List superseded and orphaned staging directories, which are safe to delete while no job is running."""
        orphaned_dirs = [
            f"_staging/{name}" for name in self._files.names_in(self.folder("_staging"))
        ]
        candidate_dirs = map(
            self.folder,
            [*(f"_loads/{load}/superseded" for load in self._loads()), *orphaned_dirs],
        )
        return list(filter(self._files.exists, candidate_dirs))

    @temporary_tables()
    def publish(
        self,
        tables: Mapping[Table, DataFrame],
        label: str,
        replacing: Mapping[Table, DataFrame] | None = None,
    ) -> None:
        """Stage the tables in parallel, then promote them in the given order.

        ``replacing`` optionally gives the keys to replace in a table when they cannot be inferred from its new rows.
        """
        self.finish_promotion()
        staging_dir = self.folder(f"_staging/{uuid.uuid4().hex}")
        load_dir = f"_loads/{label}/{time.time_ns()}"
        try:
            with ThreadPoolExecutor(len(tables)) as pool:
                futures = [
                    pool.submit(
                        inheritable_thread_target(self.spark)(self._stage),
                        *change,
                        f"{staging_dir}/tables",
                    )
                    for change in self._with_replaced_keys(tables, replacing or {})
                ]
            moves = [move for future in futures for move in future.result()]
            replaced_paths = (path for action, path in moves if action == "replace")
            self._files.duplicate(
                {
                    self.folder(path): f"{staging_dir}/superseded/{path}"
                    for path in replaced_paths
                }
            )
            self._files.write_text(
                f"{staging_dir}/moves.json", json.dumps([load_dir, moves])
            )
        except Exception:
            self._files.remove(staging_dir)
            raise
        self._files.rename(staging_dir, self.folder("_promoting"))
        self.finish_promotion()
        self._files.remove(self.folder(f"{load_dir}/tables"))

    def finish_promotion(self) -> None:
        """Apply any pending moves, including those left by an interrupted job.

        Jobs call this before reading from a store they will write to.
        """
        fs = self._files
        promoting_dir = self.folder("_promoting")
        if not fs.exists(promoting_dir):
            return
        load_dir, moves = json.loads(fs.read_text(f"{promoting_dir}/moves.json"))
        for action, path in moves:
            staged = f"{promoting_dir}/tables/{path}"
            target = self.folder(path)
            backup = f"{promoting_dir}/superseded/{path}"
            if action == "retire" and not fs.exists(backup):
                fs.rename(target, backup)
            elif action == "replace" and fs.exists(staged):
                fs.replace(staged, target, backup)
            elif action == "add" and fs.exists(staged):
                fs.rename(staged, target)
        fs.rename(promoting_dir, self.folder(load_dir))

    def _current_folder(self, name: str) -> str | None:
        """Return the directory that holds the table's current data, or ``None`` if the table does not exist.

        A full overwrite moves the old table out first. If the job is interrupted then, that version is still current.
        """
        candidate_dirs = map(self.folder, (name, f"_promoting/superseded/{name}"))
        return next(
            (
                path
                for path in candidate_dirs
                if self._files.exists(f"{path}/{LAYOUT_FILE}")
            ),
            None,
        )

    def _loads(self) -> list[str]:
        return sorted(
            self._files.visible_below(self.folder("_loads"), 2),
            key=lambda load: load.rpartition("/")[2],
        )

    def _with_replaced_keys(
        self, tables: Mapping[Table, DataFrame], replacing: Mapping[Table, DataFrame]
    ) -> Iterator[tuple[Table, DataFrame, DataFrame | None]]:
        dfs_by_name = {
            table.name: table.merge(df) if table.merge else df
            for table, df in tables.items()
        }
        upsert_tables = [
            table
            for table in tables
            if table.key and not table.whole and self.has(table.name)
        ]
        for name in {
            table.listed_in or table.name
            for table in upsert_tables
            if table not in replacing
        }:
            dfs_by_name[name] = materialize(dfs_by_name[name], name, self.spark)

        @cache
        def find_existing_keys(name: str, key: tuple[str, ...]) -> DataFrame:
            incoming_df = dfs_by_name[name].select(*key)
            return materialize(
                lookup(incoming_df, self.near(name, incoming_df), key, "left_semi"),
                "replaced-keys",
            )

        for table in tables:
            keys_df = replacing.get(table) if table in upsert_tables else None
            if table in upsert_tables and keys_df is None:
                keys_df = (
                    find_existing_keys(table.listed_in, table.key)
                    if table.listed_in
                    else dfs_by_name[table.name]
                )
            yield table, dfs_by_name[table.name], (
                None if keys_df is None else keys_df.select(*table.key)
            )

    def _stage(
        self, table: Table, df: DataFrame, keys_df: DataFrame | None, staging_dir: str
    ) -> list[Move]:
        fs = self._files
        name = table.name
        output_dir = f"{staging_dir}/{table.name}"
        if fs.exists(self.folder(name)) and not self.has(name):
            raise Refused(
                f"{self.folder(name)} exists, and is not a table of this store"
            )
        if table.whole or not self.has(name):
            stage_rows(table, df, output_dir, self._n_buckets)
            fs.write_text(
                f"{output_dir}/{LAYOUT_FILE}", table.layout(df.schema, self._n_buckets)
            )
            return (
                [("retire", name), ("add", name)] if self.has(name) else [("add", name)]
            )

        target, superseded_files = self.table(name), []
        if set(df.columns) != set(target.schema.names):
            raise Refused(
                f"{self.folder(name)} has other columns; give each job a store of its own"
            )
        df = target.with_stored_types(df)
        if keys_df is None:
            stage_rows(table, df, output_dir, target.n_buckets)
        else:
            superseded_files = stage_upsert(
                table, df, target.with_stored_types(keys_df), target, output_dir
            )
        emptied_files = {
            f"{name}/{path}"
            for path in superseded_files
            if not fs.exists(f"{output_dir}/{path}")
        }
        retired = self._as_folders(
            {path for path in emptied_files if fs.exists(self.folder(path))}
        )
        # Remove old rows before adding new ones so that readers never see duplicate keys.
        write_moves = self._arrivals(
            staging_dir, name, len(table.partition_by) + 1, retired
        )
        return [
            *(("retire", path) for path in sorted(retired)),
            *sorted(write_moves, key=lambda move: move[0] == "add"),
        ]

    def _as_folders(self, paths: set[str]) -> set[str]:
        """Collapse paths that cover all of a partition's files into its directory, so it can be moved atomically."""
        full_partitions = set()
        for directory in set(map(dirname, paths)):
            dir_files = {
                f"{directory}/{name}"
                for name in self._files.visible_below(self.folder(directory))
            }
            if "/" in directory and dir_files <= paths:
                full_partitions.add(directory)
        return full_partitions | {
            path for path in paths if dirname(path) not in full_partitions
        }

    def _arrivals(
        self, staging_dir: str, path: str, depth: int, retired: set[str]
    ) -> Iterator[Move]:
        if path in retired or not self._files.exists(self.folder(path)):
            yield "add", path
        elif not depth:
            yield "replace", path
        else:
            for name in self._files.visible_below(f"{staging_dir}/{path}"):
                yield from self._arrivals(
                    staging_dir, f"{path}/{name}", depth - 1, retired
                )


def create_scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store in the shared scratch directory, for results that need not outlive the application."""
    return Store(spark, new_scratch_path(spark, purpose))
