"""A versioned store of Parquet tables with atomic multi-table commits.

Spark writes one table at a time, but most jobs here change several. Tables are therefore written
to new folders, and a small version manifest, created last, lists the folders that readers should
use. A run that fails before that leaves the previous version intact. Nothing is overwritten or
deleted::

    <root>/loans.parquet                  a plain table, used until a version includes "loans"
    <root>/loans/commit=v2-5f1c0e/...     rows written for version 2
    <root>/_versions/00000002.json        the manifest: each table's folders and progress markers
    <root>/loan_details/                  an export: a plain folder for other tools
    <root>/_exports/                      archived previous exports
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lendframe.operators.joins import union_all
from lendframe.operators.layout import estimate_task_count
from lendframe.schema import FEED_SPECS, RECORD_SPECS
from lendframe.session import map_concurrently
from lendframe.sources.files import HadoopFileSystem, write_parquet
from lendframe.sources.scratch import create_temp_folder
from lendframe.sources.tables import read_table
from lendframe.sources.writes import Append, Change, Changes, PartialRewrite, Write
from lendframe.spec import TableProvider

logger = logging.getLogger(__name__)

# Key in ``Store.marks`` for the highest serial ids issued so far.
ISSUED_IDS_TABLE = "issued_ids"

_TABLE_SPECS = {**RECORD_SPECS, **FEED_SPECS}
# Hidden partition column that separates a table's replaceable rows from its history.
_LIVE = "live"
# Appending to a table or partition with this many folders compacts the newest into the new commit.
_COMPACTION_THRESHOLD = 8
# Fraction of a large folder to sample for affected rows before falling back to a full scan.
_FIRST_TRY = 0.01


class Store:
    """A snapshot of the tables under ``root`` at one version. ``store[name]`` reads a table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int | None = None,
        log: str = "_versions",
        base: Store | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._log = log
        self._files = HadoopFileSystem(spark, self.root)
        self._frames: dict[str, DataFrame] = {}
        self.version = self._latest_version() if version is None else version
        manifest = {
            "tables": base._tables if base else {},
            "marks": base.marks if base else {},
        }
        if self.version:
            manifest = json.loads(
                self._files.read_text(self._version_file(self.version))
            )
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]
        self.marks: dict[str, Any] = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        """Return whether the table is published in this version."""
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames.setdefault(name, self._read(name))
        return self._frames[name]

    def folders(self, name: str) -> list[str]:
        """Return the paths of the Parquet folders that make up a published table."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._tables[name]["folders"]
        ]

    def publish(
        self,
        changes: Changes,
        marks: Mapping[str, Any] | None = None,
        reset: bool = False,
    ) -> Store:
        """Write the changed tables and commit them atomically as the next version.

        Other tables and markers carry over unless ``reset`` is set. ``marks`` records progress in
        the same commit as the data, so a restarted job can tell what has completed. Raises
        FileExistsError if another writer has published since this version was opened.
        """
        commit_dir = f"commit=v{self.version + 1}-{uuid4().hex[:12]}"
        table_entries = map_concurrently(
            self.spark,
            lambda name: (name, self._write(name, changes[name], commit_dir)),
            changes,
        )
        return self._commit(dict(table_entries), marks, reset)

    def draft(self, name: str) -> Store:
        """Open a private version log in which a long job can checkpoint and resume its stages.

        The draft branches from this version, is scoped to it, and is invisible to readers until
        it is published with :meth:`adopt`.
        """
        return Store(
            self.spark, self.root, log=f"_drafts/{self.version:08d}-{name}", base=self
        )

    def adopt(self, draft: Store, marks: Mapping[str, Any] | None = None) -> Store:
        """Publish all the tables of a draft as the next version, without rewriting their data."""
        return self._commit(draft._tables, marks)

    def part(self, name: str, row_filter: Callable[[DataFrame], DataFrame]) -> Write:
        """Return a write that fully rewrites each folder with a row matching ``row_filter``.

        One match is enough, so a large folder is fully scanned only if its sample has no match.
        """

        def find_matching_folders(dfs: list[DataFrame]) -> set[int]:
            if not dfs:
                return set()
            return set(
                row_filter(union_all(dfs)).selectExpr("collect_set(_folder)").first()[0]
            )

        stored_folders = self._tables[name]["folders"]
        small_dfs = {}
        large_dfs = {}
        for i, folder in enumerate(stored_folders):
            folder_df = self._read_folders(name, [folder]).withColumn("_folder", lit(i))
            (large_dfs if estimate_task_count(folder_df) > 1 else small_dfs)[
                i
            ] = folder_df
        matched = find_matching_folders(
            [
                *small_dfs.values(),
                *(df.sample(_FIRST_TRY, 0) for df in large_dfs.values()),
            ]
        )
        matched |= find_matching_folders(
            [df for i, df in large_dfs.items() if i not in matched]
        )
        affected_folders = [stored_folders[i] for i in sorted(matched)]
        rewrite_df = self._read_folders(name, affected_folders)
        return self._like_stored(
            name, rewrite_df, keep_stored=True, dropping=affected_folders
        )

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Replace ``<root>/<name>`` with a plain folder containing only the output of ``write_fn``.

        The output is staged and moved into place once complete, and the previous export is
        archived. A failure between the two moves leaves no export, never a mix of old and new
        files, until the job is rerun.
        """
        export_path = f"{self.root}/{name}"
        archive_path = f"{self.root}/_exports/{name}-{uuid4().hex[:12]}"
        write_fn(f"{archive_path}-draft")
        if self._files.exists(export_path):
            self._files.move(export_path, archive_path)
        self._files.move(f"{archive_path}-draft", export_path)
        return export_path

    def compact(self, *names: str) -> Store:
        """Rewrite tables that repeated appends have fragmented into many small folders."""
        return self.publish(
            {name: self._like_stored(name, self[name]) for name in names}
        )

    def unused_folders(self) -> list[str]:
        """List cleanup candidates: folders used only by other versions, drafts or failed runs."""
        unused = []
        for name, table in self._tables.items():
            referenced = {folder.split("/")[0] for folder in table["folders"]}
            commits = self._files.subfolders(f"{self.root}/{name}")
            unused += [
                f"{self.root}/{name}/{commit}"
                for commit in commits
                if commit not in referenced
            ]
        if self._files.exists(exports_dir := f"{self.root}/_exports"):
            unused += [
                f"{exports_dir}/{folder}"
                for folder in self._files.subfolders(exports_dir)
            ]
        return unused

    def _read(self, name: str) -> DataFrame:
        """Read a table with its published or declared schema, never an inferred one."""
        if name in self:
            return self._read_folders(name, self._tables[name]["folders"])
        if name in _TABLE_SPECS:
            return read_table(self.spark, self.root, _TABLE_SPECS[name])
        raise KeyError(f"{self.root} has no table {name}")

    def _read_folders(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        base_path = f"{self.root}/{name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(*schema.names)

    def _commit(
        self,
        tables: Mapping[str, Any],
        marks: Mapping[str, Any] | None,
        reset: bool = False,
    ) -> Store:
        version = self.version + 1
        manifest = {
            "tables": {**({} if reset else self._tables), **tables},
            "marks": {**({} if reset else self.marks), **(marks or {})},
        }
        self._files.create_text(
            self._version_file(version), json.dumps(manifest, indent=1)
        )
        logger.info(
            "published %s in %s", ", ".join(tables), self._version_file(version)
        )
        return Store(self.spark, self.root, version, self._log)

    def _write(self, name: str, change: Change, commit_dir: str) -> dict[str, Any]:
        """Write one table's new files and return its manifest entry."""
        write = self._as_write(name, change)
        df, retained_folders = write.rows, []
        partition_by = _LIVE if write.split_by else write.partition_by
        if write.keep_stored and name in self:
            replaced_suffixes = (
                *write.dropping,
                *(f"/{partition_by}={value}" for value in write.replacing),
            )
            retained_folders = [
                path
                for path in self._tables[name]["folders"]
                if not path.endswith(replaced_suffixes)
            ]
            if folders_to_compact := self._worth_merging(name, retained_folders):
                df = df.unionByName(self._read_folders(name, folders_to_compact))
                retained_folders = [
                    path for path in retained_folders if path not in folders_to_compact
                ]
        if write.split_by:
            df = df.selectExpr("*", f"({write.split_by}) IS TRUE AS {_LIVE}")
        target_path = f"{self.root}/{name}/{commit_dir}"
        write_parquet(df, target_path, partition_by)

        new_folders = [commit_dir]
        if partition_by:
            new_folders = [
                f"{commit_dir}/{partition}"
                for partition in self._files.subfolders(target_path)
            ]
        return {
            "folders": retained_folders + new_folders,
            "partition_by": write.partition_by,
            "split_by": write.split_by,
            "schema": write.rows.schema.jsonValue(),
        }

    def _worth_merging(self, name: str, folders: Sequence[str]) -> list[str]:
        """Select the folders to compact in each partition that has reached the threshold.

        Compaction starts at the first folder that is no larger than all newer folders combined.
        Sizes then decrease geometrically from oldest to newest, so both the number of folders per
        partition and the number of times a row is rewritten are logarithmic.
        """
        folders_by_partition = defaultdict(list)
        folders_to_compact = []
        for folder in folders:
            folders_by_partition[folder.partition("/")[2]].append(folder)
        for candidates in (
            group
            for group in folders_by_partition.values()
            if len(group) >= _COMPACTION_THRESHOLD
        ):
            sizes = [
                self._files.size(f"{self.root}/{name}/{folder}")
                for folder in candidates
            ]
            start_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            folders_to_compact += candidates[next(start_indices, len(candidates)) :]
        return folders_to_compact

    def _as_write(self, name: str, change: Change) -> Write:
        """Convert a change to a minimal write, incremental if its base table is in this store."""
        if isinstance(change, Write):
            return change
        if isinstance(change, DataFrame):
            return Write(change)
        is_base_stored = name in self and change.stored is self[name]
        if isinstance(change, PartialRewrite):
            rewrite = (
                self.part(name, change.touched)
                if is_base_stored
                else Write(change.stored)
            )
            return replace(rewrite, rows=change.applied_to(rewrite.rows))
        added_df = change.added.selectExpr(*change.stored.columns)
        if isinstance(change, Append):
            if is_base_stored:
                return self._like_stored(name, added_df, keep_stored=True)
            return Write(change.rows)
        if is_base_stored and self._tables[name]["split_by"] == change.where:
            return self._like_stored(
                name, added_df, keep_stored=True, replacing=["true"]
            )
        return Write(change.rows, split_by=change.where)

    def _like_stored(self, name: str, df: DataFrame, **options: Any) -> Write:
        table = self._tables[name]
        return Write(df, table["partition_by"], split_by=table["split_by"], **options)

    def _version_file(self, version: int) -> str:
        return f"{self.root}/{self._log}/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, as streams create too many to list."""
        latest, step = 0, 1
        while step:
            if self._files.exists(self._version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


@dataclass(frozen=True)
class OverlayTables:
    """A table provider that looks up tables in ``newer`` and falls back to ``older``."""

    newer: Store | Mapping[str, DataFrame]
    older: TableProvider

    def __getitem__(self, name: str) -> DataFrame:
        return self.newer[name] if name in self.newer else self.older[name]


def open_store(spark: SparkSession, root: str, version: int | None = None) -> Store:
    """Open the store under ``root`` at the given version, or at the latest by default."""
    return Store(spark, root, version)


def resolve_output_store(source: Store, output_dir: str | None) -> Store:
    """Return the store that a job reading ``source`` publishes to.

    If ``output_dir`` is the source's root, the source is updated in place. If it is None, the job
    is a dry run whose output goes to a temporary folder under ``spark.checkpoint.dir`` that lasts
    until the application ends.
    """
    root = str(output_dir or create_temp_folder(source.spark, "output")).rstrip("/")
    return source if root == source.root else open_store(source.spark, root)
