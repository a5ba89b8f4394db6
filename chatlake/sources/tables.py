"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones are durable. Instead, a job writes
new files alongside the old ones and then commits a manifest listing the table's current data paths::

    <table>/data/write=<id>/bucket_id=2026-07/part-....parquet
    <table>/_versions/0000000003.json

A job that fails before committing leaves the table unchanged, and progress metadata (``notes``) is
committed in the same manifest as the data it describes. Nothing is ever deleted: each version lists the
files and directories it ``retired`` so that the owner can clean them up. A table supports one writer at a
time. Outputs that are always fully overwritten do not need versioning; see :mod:`chatlake.sources.results`.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from chatlake.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    UnreadableInputError,
)
from chatlake.functions.ids import id_ticks
from chatlake.sources.files import Folder

WRITE_MODES = ("default", "optimized")

_VERSIONS_DIR = "_versions"
# The directory name Spark uses for null or empty partition values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout, stored in every manifest.

    Writers may omit ``optional`` columns, which are filled with null. If a key has multiple row
    versions, the one with the greatest ``latest_by`` is current.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    newest_first: bool = False
    ttl_seconds: int | None = None
    optional: tuple[str, ...] = ()
    latest_by: tuple[str, ...] = ()

    def to_record(self) -> dict:
        """Serialize the layout to a JSON-compatible dict."""
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_record(cls, record: Mapping) -> "Layout":
        """Deserialize a layout produced by :meth:`to_record`."""
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in record.items()
        }
        return cls(**values | {"schema": StructType.fromJson(record["schema"])})


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a :class:`Table` rather than plain files."""
    return Folder(spark, path).exists(_VERSIONS_DIR)


def _contains_plain_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains plain Parquet data that a new empty table would hide."""
    return any(
        name.endswith(".parquet") or "=" in name
        for name in Folder(spark, path).children()
    )


class Table:
    """A table snapshot, pinned to the latest version when this instance was opened or last committed.

    If ``layout`` is given, a missing table starts empty and an existing table must match it. The
    ``optimized`` write mode range-partitions by key, so a small room fits in one file and a hot room
    spans many. ``default`` skips the shuffle, so each task writes to every partition it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        write_mode: str = "optimized",
    ):
        if write_mode not in WRITE_MODES:
            raise ValueError(
                f"write mode must be one of {WRITE_MODES}, not {write_mode!r}"
            )
        self.spark = spark
        self.path = str(path)
        self.write_mode = write_mode
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/{_VERSIONS_DIR}")
        self.version = self._latest_version()
        if self.version == 0 and _contains_plain_parquet(spark, path):
            raise UnreadableInputError(
                f"{path} holds plain Parquet files; import them into a table first"
            )
        if self.version == 0 and layout is None:
            raise UnreadableInputError(f"no table has been written to {path}")
        manifest = self._record(self.version) if self.version else {}
        self.layout = Layout.from_record(manifest["layout"]) if manifest else layout
        self.paths: list[str] = manifest.get("paths", [])
        self.notes: dict = manifest.get("notes", {})
        if layout:
            self._require(layout)

    def read(self) -> DataFrame:
        """Read all rows in the current snapshot. Later commits do not affect the result."""
        return self._current(self.paths)

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given data paths, such as those returned by :meth:`stage`."""
        return self._scan(paths).select(*self.layout.schema.names)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the table partitions that ``rows`` belong to."""
        return self._current(self._paths_of(rows))

    def stage(self, rows: DataFrame, shuffle: bool = True) -> list[str]:
        """Write rows and return their paths, which are invisible to readers until published."""
        return self._write(self._arranged(self._checked(rows), shuffle))

    def partition_of(self, path: str) -> tuple[str, ...]:
        """Parse a data path's partition values as strings. Null and empty values both become ``""``."""
        partition_dirs = path.split("/")[1 : 1 + len(self.layout.partition_by)]
        values = (unquote(directory.partition("=")[2]) for directory in partition_dirs)
        return tuple(
            "" if value == _HIVE_DEFAULT_PARTITION else value for value in values
        )

    def publish(
        self, added: Sequence[str] = (), retired: Iterable[str] = (), **notes
    ) -> None:
        """Commit a new version that includes ``added`` paths, drops ``retired`` ones and updates ``notes``."""
        retired = set(retired)
        affected_dirs = {dirname(path) for path in retired}
        paths = []
        for path in self.paths:
            # Once a directory has retired files, the manifest lists its remaining files individually.
            files = self._data.children(path) if path in affected_dirs else []
            paths += [f"{path}/{file}" for file in files] or [path]
        paths = [path for path in paths if path not in retired] + list(added)
        notes = self.notes | notes
        manifest = {
            "layout": self.layout.to_record(),
            "paths": paths,
            "retired": sorted(retired),
            "notes": notes,
        }
        if not self._versions.publish(
            f"{self.version + 1:010d}.json", json.dumps(manifest).encode()
        ):
            raise ConcurrentWriteError(
                f"{self.path} changed while this job was running"
            )
        self.version, self.paths, self.notes = (
            self.version + 1,
            paths,
            manifest["notes"],
        )

    def append(self, rows: DataFrame, **notes) -> None:
        """Append rows to the table."""
        self.publish(self.stage(rows), **notes)

    def append_versions(self, rows: DataFrame, **notes) -> None:
        """Upsert using merge-on-read, without reading or rewriting existing data.

        Readers get the latest version of each key, or distinct rows if there is no key. Other kinds
        of write, such as ``replace(read())``, compact the table by dropping superseded versions.
        """
        self.append(rows, has_versions=True, **notes)

    def append_missing(self, rows: DataFrame, **notes) -> None:
        """Append the distinct rows that are not already in the table."""
        self.append(
            self._checked(rows).subtract(self.read_partitions_of(rows)), **notes
        )

    def receive(self, rows: DataFrame, leaving: "Table") -> None:
        """Idempotently append rows that are being moved from the source table ``leaving``.

        If the job stops before removing them from the source, a retry replaces this attempt's rows.
        """
        source_version = f"{leaving.path}@{leaving.version}"
        stale_paths = (
            self.notes["received"] if self.notes.get("origin") == source_version else []
        )
        staged_paths = self.stage(rows)
        self.publish(
            staged_paths, stale_paths, origin=source_version, received=staged_paths
        )

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.publish(self.stage(rows), self.paths, has_versions=False, **notes)

    def upsert(self, rows: DataFrame, **options) -> None:
        """:meth:`stage` the rows and pass them to :meth:`upsert_staged`."""
        self.upsert_staged(self.stage(rows), **options)

    def upsert_staged(
        self,
        staged: list[str],
        on: Sequence[str] = (),
        also_remove: DataFrame | None = None,
        within: Column | str = "true",
        **notes,
    ) -> None:
        """Upsert staged rows, matching existing rows by ``on`` (the table key by default).

        Existing rows that match ``also_remove`` are deleted too. Only rows satisfying the ``within``
        predicate are searched, and only files containing a match are rewritten.
        """
        on = list(on or self.layout.key)
        keys_df = self.read_paths(staged).select(*on)
        if also_remove is not None:
            keys_df = keys_df.union(also_remove.select(*on))
        paths = self.paths
        if set(self.layout.partition_by) <= set(on):
            paths = (
                self._paths_in(map(self.partition_of, staged))
                if also_remove is None
                else self._paths_of(keys_df)
            )
        if also_remove is not None or on != list(self.layout.key):
            keys_df = keys_df.distinct()
        matched_files = self._files_with(
            paths, lambda df: df.filter(within).join(keys_df, on, "left_semi")
        )
        rewritten = (
            self.stage(self._current(matched_files).join(keys_df, on, "left_anti"))
            if matched_files
            else []
        )
        self.publish(staged + rewritten, matched_files, has_versions=False, **notes)

    def merge(self, rows: DataFrame, on: Sequence[str], **notes) -> None:
        """Upsert rows within their partitions. ``rows`` should be cheap to recompute.

        New and retained rows are written together, so editing a room does not add a file. The shuffle
        that lays out the files also co-locates the versions of each key, so rows are shuffled only once.
        """
        keys_df, on = rows.select(*on), list(on)
        matched_files = self._files_with(
            self._paths_of(rows), lambda df: df.join(keys_df, on, "left_semi")
        )
        existing_df = self._current(matched_files)
        new_df = self._checked(rows)
        combined_df = existing_df.withColumn("_new", F.lit(False)).unionByName(
            new_df.withColumn("_new", F.lit(True))
        )
        self.publish(
            self._write(self._arranged(combined_df, replacing=on)),
            matched_files,
            has_versions=False,
            **notes,
        )

    def remove_where(self, condition: Column, **notes) -> list[str]:
        """Delete rows matching ``condition`` and return the retired paths, which still contain them."""
        matched_files = self._files_with(self.paths, lambda df: df.filter(condition))
        retained_df = self._current(matched_files).filter(~condition.eqNullSafe(True))
        rewritten = (
            self.stage(retained_df, shuffle=self._has_versions())
            if matched_files
            else []
        )
        self.publish(rewritten, matched_files, has_versions=False, **notes)
        return [f"{self._data.path}/{path}" for path in matched_files]

    def _has_versions(self) -> bool:
        return self.notes.get("has_versions", False)

    def _current(self, paths: Sequence[str]) -> DataFrame:
        df = self.read_paths(paths)
        if not self._has_versions():
            return df
        if not self.layout.key:
            return df.distinct()
        dedup_window = Window.partitionBy(*self.layout.key).orderBy(
            *map(F.desc, self.layout.latest_by)
        )
        return (
            df.withColumn("_age", F.row_number().over(dedup_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _latest_version(self) -> int:
        return max(
            (int(name.split(".")[0]) for name in self._versions.children()), default=0
        )

    def _record(self, version: int) -> dict:
        return json.loads(self._versions.read_text(f"{version:010d}.json"))

    def _require(self, layout: Layout) -> None:
        for attribute in ("schema", "key", "partition_by"):
            actual = getattr(self.layout, attribute)
            expected = getattr(layout, attribute)
            if actual != expected:
                raise SchemaMismatchError(
                    f"{self.path} has {attribute} {actual}, expected {expected}"
                )

    def _checked(self, rows: DataFrame) -> DataFrame:
        input_types = dict(rows.dtypes)
        for field in self.layout.schema:
            if field.name in self.layout.optional and field.name not in input_types:
                rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
            elif input_types.get(field.name) != field.dataType.simpleString():
                actual_type = input_types.get(field.name, "no such column")
                raise SchemaMismatchError(
                    f"{self.path} needs {field.simpleString()}, got {actual_type}"
                )
        return rows.select(*self.layout.schema.names)

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        df.write.partitionBy(*self.layout.partition_by).parquet(
            f"{self._data.path}/{write_dir}"
        )
        paths = [write_dir]
        for _ in self.layout.partition_by:
            paths = [
                f"{path}/{child}"
                for path in paths
                for child in self._data.children(path)
            ]
        return paths

    def _arranged(
        self, rows: DataFrame, shuffle: bool = True, replacing: Sequence[str] = ()
    ) -> DataFrame:
        """Sort rows for writing. Rows flagged ``_new`` replace existing rows with the same ``replacing`` key."""
        layout = self.layout
        sort_cols = [*layout.partition_by, *layout.key]
        if layout.newest_first:
            # Precompute the ticks because Spark re-evaluates sort expressions for every comparison.
            rows = rows.withColumn("_ticks", id_ticks())
            sort_cols = [
                *layout.partition_by,
                "room_id",
                F.desc("_ticks"),
                F.desc("message_id"),
            ]
        if shuffle and sort_cols and self.write_mode == "optimized":
            rows = rows.repartitionByRange(*sort_cols)
        if replacing:
            # Ticks derive from the ID. Including them shows Spark that keys are co-located, avoiding a shuffle.
            tick_cols = (
                ["_ticks"] if layout.newest_first and "message_id" in replacing else []
            )
            has_new = F.max("_new").over(Window.partitionBy(*replacing, *tick_cols))
            has_null = F.array_contains(F.array(*map(F.isnull, replacing)), True)
            rows = (
                rows.withColumn("_stays", F.col("_new") | ~has_new | has_null)
                .filter("_stays")
                .drop("_new", "_stays")
            )
        return (
            rows.sortWithinPartitions(*sort_cols).drop("_ticks") if sort_cols else rows
        )

    def _paths_of(self, rows: DataFrame) -> list[str]:
        partition_cols = self.layout.partition_by
        keys_may_span_partitions = self._has_versions() and not set(
            partition_cols
        ) <= set(self.layout.key)
        if not self.paths or not partition_cols or keys_may_span_partitions:
            return self.paths
        partitions_df = rows.select(
            *(F.col(name).cast("string") for name in partition_cols)
        )
        return self._paths_in(map(tuple, partitions_df.distinct().collect()))

    def _paths_in(self, partitions: Iterable[tuple[str, ...]]) -> list[str]:
        target_partitions = set(partitions)
        return [
            path for path in self.paths if self.partition_of(path) in target_partitions
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = self.layout.schema
        if not paths:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols).filter("false")
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        columns = {"_file": F.col("_metadata.file_path")}
        for name in self.layout.partition_by:
            if schema[name].dataType == StringType():
                columns[name] = F.coalesce(name, F.lit(""))
        return reader.parquet(
            *(f"{self._data.path}/{path}" for path in paths)
        ).withColumns(columns)

    def _files_with(
        self, paths: Sequence[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the files containing rows selected by ``filter_fn``. Only file paths are collected."""
        if self._has_versions():
            return self.paths
        if not paths:
            return []
        depth = len(self.layout.partition_by) + 2
        files = filter_fn(self._scan(paths)).select("_file").distinct().collect()
        return sorted("/".join(unquote(uri).split("/")[-depth:]) for (uri,) in files)
