"""A file-based table store with atomic multi-table commits.

Overwriting a Parquet folder in place is not atomic: a failed job leaves a corrupt table, and a job cannot
read the data it is overwriting. Instead, every write goes to a new folder under `_versions`, and a small JSON
manifest, written last, maps each table partition to its folders. Nothing is deleted, so a failed job leaves the
previous tables intact and is safe to rerun. Concurrent writers are not supported.

On commit, a table written as a full overwrite is moved to `<root>/<table>`, where any Parquet reader sees exactly
that version. The previous version moves back under `_versions`. Drafts are not moved until they are published.

A partition may have a merge-on-read patch: rows that override the base rows with the same keys.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebook.filesystem import SharedPath
from closebook.scaling.frames import is_large, union_all
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize, create_scratch_folder
from closebook.scaling.screens import prefilter_for_join, split_match_candidates

# A table column, or a low-cardinality expression that is stored only in partition folder names.
Partitioning = str | Column | None
# Maps each partition folder name to the versions holding its rows. An unpartitioned table has the single key "".
Parts = dict[str, list[str]]

_CURRENT = "_current"
_PUBLISHED = "_published"
_VERSIONS = "_versions"
_DERIVED_PARTITION = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Tiered compaction: this many same-generation versions of a partition are merged into one of the next generation.
_COMPACTION_THRESHOLD = 8
# Partitions are rewritten once their patches would exceed this fraction of their base row count.
_PATCH_SHARE = 1 / 3
_LAYERS = ("parts", "patches")
# Number of partitions a task writes concurrently before it falls back to sorting its remaining rows.
MAX_OPEN_FILES = 48
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class UpsertResult(NamedTuple):
    """The rows for the affected keys `before` and `after` an upsert."""

    before: DataFrame
    after: DataFrame


def list_partitions(df: DataFrame, partition_by: str | Column) -> list:
    """Return the distinct partition values in `df`."""
    return [row[0] for row in df.select(partition_by).distinct().collect()]


class TableStore:
    """The latest committed snapshot of the tables under `root`, or the latest published one if `published` is set.

    `notes` holds small JSON metadata values that are committed with the tables, such as job progress.
    """

    def __init__(self, spark: SparkSession, root: str, published: bool = False):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self._in_transaction = self._drafting = False
        self._commits: dict[str, int] = {}
        self._listed: dict[str, tuple[dict, DataFrame]] = {}
        self._placed: dict[str, str | None] = {}
        log_name = _PUBLISHED if published else _CURRENT
        commit_id = self._last_commit(log_name)
        manifest = (
            json.loads(self._manifest(log_name, commit_id).read_text())
            if commit_id
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, str | int] = manifest.get("notes", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically, or roll back on error. Nested blocks join the outer transaction.

        Committing moves fully overwritten tables, so `read` them again to use them after the block.
        """
        if self._in_transaction:
            yield
            return
        # Complete any moves left pending by a job that failed right after committing.
        self._place_tables()
        snapshot = dict(self._tables), dict(self.notes)
        self._in_transaction = True
        try:
            yield
            self._commit(_CURRENT)
        except BaseException:
            self._tables, self.notes = snapshot
            raise
        finally:
            self._in_transaction = False
        self._place_tables()

    @contextmanager
    def draft(self) -> Iterator[None]:
        """Open a transaction whose tables are not moved to `<root>/<table>` until they are published."""
        self._drafting = True
        try:
            with self.transaction():
                yield
        finally:
            self._drafting = False

    def publish(self) -> None:
        """Publish the current snapshot and move draft tables to `<root>/<table>`. No data is copied."""
        with self.transaction():
            self._tables = {
                table: {**entry, "draft": False}
                for table, entry in self._tables.items()
            }
            self._commit(_PUBLISHED)

    def versions(self, table: str) -> list[str]:
        """Return the IDs of the versions that make up the table. They change whenever the table does."""
        layers = (self._entry(table).get(layer, {}) for layer in _LAYERS)
        return sorted(
            {
                version
                for parts in layers
                for versions in parts.values()
                for version in versions
            }
        )

    def paths(self, table: str) -> list[str]:
        """Return the table's data folders for external readers. Patches must be compacted first."""
        if self._entry(table).get("patches"):
            raise ValueError(
                f"{table} has corrections that a plain reader would miss; compact it first"
            )
        return self._locate(table, self._entry(table)["parts"])[1]

    def read(self, table: str, partitions: Collection | None = None) -> DataFrame:
        """Read the table with the schema it was written with.

        For incrementally written tables, `partitions` prunes the read; other partitions' files are never listed.
        """
        if partitions is not None:
            return self._patched(
                table, *(self._parts(table, partitions, layer) for layer in _LAYERS)
            )
        entry = self._entry(table)
        if table not in self._listed or self._listed[table][0] is not entry:
            self._listed[table] = entry, self._patched(
                table, entry["parts"], entry.get("patches", {})
            )
        return self._listed[table][1]

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
        **options,
    ) -> DataFrame:
        """Overwrite the entire table and return it as read from storage. See `append` for `rebalance`."""
        layout = {
            **_build_layout(df, partition_by),
            "format": file_format,
            "options": options,
            "whole": True,
        }
        self._save(
            table,
            df,
            {**layout, "draft": self._drafting},
            partition_by,
            kept={},
            rebalance=rebalance,
        )
        return self.read(table)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Partitioning = None,
        order_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Append rows, creating the table if needed, and return only those rows as read from storage.

        The partition column and `order_by` are fixed at table creation. Small folders are compacted in that sort
        order as they accumulate, so their count grows logarithmically. With `rebalance=False`, each task writes its
        rows directly, which avoids a shuffle and a sort but produces more files.
        """
        layout = self._tables.get(table) or {
            **_build_layout(df, partition_by),
            "order_by": list(order_by),
        }
        with self.transaction():
            new_parts = self._save(
                table, df, layout, partition_by, self._parts(table), rebalance=rebalance
            )
            self._merge_small_folders(table)
        return self._read(table, new_parts)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | Column,
        partitions: Collection,
    ) -> DataFrame:
        """Overwrite `partitions` with `df`, creating the table if needed, and return the written rows."""
        kept, patches = (
            self._other_parts(table, partitions, layer) for layer in _LAYERS
        )
        layout = {
            **self._tables.get(table, {}),
            **_build_layout(df, partition_by),
            "patches": patches,
        }
        return self._read(table, self._save(table, df, layout, partition_by, kept))

    def upsert(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        partition_by: str | Column,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        keep: str = "true",
        patch: bool = False,
    ) -> UpsertResult:
        """Upsert `changes` on `keys`, reading and rewriting only the affected partitions.

        A key must always map to the same partition. The replacement rows are `changes`, or the result of applying
        `merge_fn` to the union of `changes` and the matching stored rows. A replacement that fails the `keep`
        predicate deletes its key. `changes` is evaluated more than once, so materialize it first if it is expensive.

        With `patch`, small updates to large partitions rewrite only their patches (merge-on-read). Patches cannot
        delete keys, and the table must afterwards be modified only by upserts on the same keys.
        """
        affected = list_partitions(changes, partition_by)
        changed_keys = changes.select(*keys).distinct()
        use_patch = (
            patch
            and keep == "true"
            and table in self
            and self._worth_patching(table, affected, changes)
        )
        if use_patch:
            base, existing = self._layers(table, affected)
            unpatched = lookup_join(
                prefilter_for_join(base, changes, keys),
                existing.select(*keys),
                keys,
                "left_anti",
            )
            before = materialize(
                lookup_join(
                    union_all(unpatched, existing), changed_keys, keys, "left_semi"
                )
            )
        else:
            existing = self.read(table, affected) if table in self else changes.limit(0)
            before = lookup_join(existing, changed_keys, keys, "left_semi")
        replacements = merge_fn(before.unionByName(changes)) if merge_fn else changes
        merged = lookup_join(existing, changed_keys, keys, "left_anti").unionByName(
            replacements.filter(keep)
        )
        if use_patch:
            layout = {**self._entry(table), "keys": list(keys)}
            kept = self._other_parts(table, affected, "patches")
            written = self._read(
                table,
                self._save(table, merged, layout, partition_by, kept, layer="patches"),
            )
        else:
            written = self.replace_partitions(table, merged, partition_by, affected)
        return UpsertResult(
            before, lookup_join(written, changed_keys, keys, "left_semi")
        )

    def compact(self, table: str) -> DataFrame:
        """Compact a table into a few evenly sized files, applying any patches."""
        entry = self._entry(table)
        generation = max(map(_compaction_generation, self.versions(table)), default=0)
        if entry.get("patches"):
            df = _apply_patches(
                *(self._scan(table, entry[layer]).drop("load") for layer in _LAYERS),
                entry["keys"],
            )
            self._save(table, df, {**entry, "patches": {}}, None, {}, generation + 1)
        else:
            self._rewrite(table, entry["parts"], generation)
        return self.read(table)

    def unused_folders(self, table: str) -> list[str]:
        """Return the table's folders that neither the current nor the published snapshot references.

        These are orphaned by overwrites and failed jobs, and are safe to delete while no job is running.
        """
        stores = (
            TableStore(self.spark, str(self.root), published)
            for published in (False, True)
        )
        used = {
            _version_folder(version)
            for store in stores
            if table in store
            for version in store.versions(table)
        }
        versions_dir = self._shelf(table)
        return [
            f"{versions_dir}/{name}"
            for name in sorted(set(versions_dir.names()) - used)
        ]

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise FileNotFoundError(f"there is no table {table} in {self.root}")
        return self._tables[table]

    def _parts(
        self, table: str, partitions: Collection | None = None, layer: str = "parts"
    ) -> Parts:
        entry = self._tables.get(table, {"whole": False, "parts": {}})
        if entry["whole"]:
            raise ValueError(
                f"{table} was written whole and can only be read or replaced whole"
            )
        parts = entry.get(layer, {})
        if partitions is None:
            return parts
        requested = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return {
            name: versions
            for name, versions in parts.items()
            if unquote(name.partition("=")[2]) in requested
        }

    def _other_parts(self, table: str, partitions: Collection, layer: str) -> Parts:
        excluded = self._parts(table, partitions, layer)
        return {
            name: versions
            for name, versions in self._parts(table, None, layer).items()
            if name not in excluded
        }

    def _layers(self, table: str, partitions: Collection) -> list[DataFrame]:
        """Return the base rows and the patch rows of the given partitions."""
        return [
            self._read(table, self._parts(table, partitions, layer))
            for layer in _LAYERS
        ]

    def _worth_patching(
        self, table: str, partitions: Collection, changes: DataFrame
    ) -> bool:
        base, patches = self._layers(table, partitions)
        return (
            is_large(base)
            and union_all(patches, changes).count() <= _PATCH_SHARE * base.count()
        )

    def _patched(self, table: str, parts: Parts, patches: Parts) -> DataFrame:
        base = self._read(table, parts)
        return (
            _apply_patches(base, self._read(table, patches), self._entry(table)["keys"])
            if patches
            else base
        )

    def _save(
        self,
        table: str,
        df: DataFrame,
        layout: dict,
        partition_by: Partitioning,
        kept: Parts,
        generation: int = 0,
        layer: str = "parts",
        rebalance: bool = True,
    ) -> Parts:
        """Write `df` as a new version, commit it alongside the `kept` parts, and return the new version's parts."""
        version = f"g{generation}-{uuid.uuid4().hex}"
        part_cols = layout["partition_by"]
        folder = self._shelf(table) / _version_folder(version)
        if isinstance(partition_by, Column):
            df = df.withColumn(_DERIVED_PARTITION, partition_by)
        if rebalance and (part_cols or generation):
            # Produce a few evenly sized files per partition, even when the partitions are skewed.
            df = df.hint("rebalance", *part_cols)
        if not rebalance:
            _enable_concurrent_writers(df.sparkSession)
        elif layout["order_by"]:
            df = df.sortWithinPartitions(*part_cols, *layout["order_by"])
        with self.transaction():
            df.write.format(layout["format"]).options(**layout["options"]).partitionBy(
                *part_cols
            ).save(str(folder))
            if layout["whole"]:
                (folder / _version_marker(version)).create_text("")
            names = (
                [name for name in folder.names() if "=" in name]
                if part_cols and not layout["whole"]
                else [""]
            )
            self._tables[table] = {
                **layout,
                layer: kept | {name: [*kept.get(name, []), version] for name in names},
            }
        return dict.fromkeys(names, [version])

    def _merge_small_folders(self, table: str) -> None:
        for generation in count():
            tier = {
                name: [
                    version
                    for version in versions
                    if _compaction_generation(version) == generation
                ]
                for name, versions in self._parts(table).items()
            }
            to_compact = {
                name: versions
                for name, versions in tier.items()
                if len(versions) >= _COMPACTION_THRESHOLD
            }
            if not to_compact:
                return
            self._rewrite(table, to_compact, generation)

    def _rewrite(self, table: str, parts: Parts, generation: int) -> None:
        entry = self._entry(table)
        kept = {
            name: [
                version for version in versions if version not in parts.get(name, [])
            ]
            for name, versions in entry["parts"].items()
        }
        if parts:
            self._save(
                table,
                self._scan(table, parts).drop("load"),
                entry,
                None,
                kept,
                generation + 1,
            )

    def _shelf(self, table: str) -> SharedPath:
        return self.root / _VERSIONS / table

    def _locate(self, table: str, parts: Parts) -> tuple[str, list[str]]:
        """Return the base path for partition discovery and the data paths of `parts`."""
        if (
            self._entry(table)["whole"]
            and (self.root / table / _version_marker(parts[""][0])).exists()
        ):
            return str(self.root / table), [str(self.root / table)]
        base_path = str(self._shelf(table))
        paths = [
            f"{base_path}/{_version_folder(version)}/{name}"
            for name, versions in parts.items()
            for version in versions
        ]
        return base_path, [path.removesuffix("/") for path in paths]

    def _scan(self, table: str, parts: Parts) -> DataFrame:
        entry, (base_path, paths) = self._entry(table), self._locate(table, parts)
        return self.spark.read.load(
            paths,
            entry["format"],
            StructType.fromJson(entry["schema"]),
            basePath=base_path,
        )

    def _read(self, table: str, parts: Parts) -> DataFrame:
        fields = self._entry(table)["schema"]["fields"]
        return self._scan(table, parts).selectExpr(
            *(f"`{field['name']}`" for field in fields)
        )

    def _place_tables(self) -> None:
        """Move each fully overwritten table's committed version to `<root>/<table>`, archiving the previous one."""
        for table, entry in self._tables.items():
            version = entry["parts"][""][0] if entry["whole"] else None
            if entry["draft"] or self._placed.get(table) == version:
                continue
            table_dir = self.root / table
            versions_dir = self._shelf(table)
            if not (table_dir / _version_marker(version)).exists():
                for name in table_dir.names():
                    if name.startswith(_version_marker("")):
                        table_dir.move_to(
                            versions_dir
                            / _version_folder(name.removeprefix(_version_marker("")))
                        )
                (versions_dir / _version_folder(version)).move_to(table_dir)
                self._listed.pop(table, None)
            self._placed[table] = version

    def _manifest(self, log_name: str, commit_id: int) -> SharedPath:
        return self.root / f"{log_name}/{commit_id:010d}.json"

    def _last_commit(self, log_name: str) -> int:
        if log_name not in self._commits:
            names = (self.root / log_name).names()
            self._commits[log_name] = max(
                (int(name[:-5]) for name in names if name.endswith(".json")), default=0
            )
        return self._commits[log_name]

    def _commit(self, log_name: str) -> None:
        commit_id = self._last_commit(log_name) + 1
        self._manifest(log_name, commit_id).create_text(
            json.dumps({"tables": self._tables, "notes": self.notes})
        )
        self._commits[log_name] = commit_id


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output writers so partitioned writes can skip the sort, unless already configured.

    The setting is never restored, as that would break any write another thread has since planned with it.
    """
    if spark.conf.get(_MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)


def _apply_patches(
    base: DataFrame, patches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the union of `patches` and the `base` rows whose keys have no patch."""
    candidates, unmatched = split_match_candidates(base, patches, keys)
    return union_all(
        unmatched,
        lookup_join(candidates, patches.select(*keys), keys, "left_anti"),
        patches,
    )


def _build_layout(df: DataFrame, partition_by: Partitioning) -> dict:
    part_col = _DERIVED_PARTITION if isinstance(partition_by, Column) else partition_by
    return {
        "schema": df.schema.jsonValue(),
        "format": "parquet",
        "options": {},
        "partition_by": [part_col] if part_col else [],
        "order_by": [],
        "whole": False,
        "draft": False,
    }


def _version_folder(version: str) -> str:
    return f"load={version}"


def _version_marker(version: str) -> str:
    """Return the name of the empty marker file that tracks a folder's version across moves. Readers ignore it."""
    return f"_version_{version}"


def _compaction_generation(version: str) -> int:
    """Return the number of times the version's rows have been compacted."""
    return int(version.partition("-")[0].removeprefix("g"))


def open_store(spark: SparkSession, folder: str | None = None) -> TableStore:
    """Open the store in `folder`, defaulting to a temporary store scoped to the Spark application."""
    return TableStore(spark, folder or create_scratch_folder(spark))
