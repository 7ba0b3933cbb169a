"""Read a folder of tables.

A *plain* folder holds one `<table>.parquet` file or directory per table. A *published* folder is a
job's output: Parquet directories plus a manifest, `_versions/<n>.json`, listing which of them make
up each table in version n. Both load the same way, so any job's output can be another job's source.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.operators.changes import (
    apply_patch,
    conform_to_schema,
    latest_changes,
    union_all,
)
from orderflow.schema import SCHEMAS, check_schema
from orderflow.sources.files import Folder

# Every write goes to its own directory, `<table>/write-<unique>`. That name must not look like a
# partition, or a plain Parquet read of `<table>` would merge all its versions.
WRITE_PREFIX = "write-"


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: the union of `parts`, with the change feed in `patches` applied."""

    parts: list[str] = field(default_factory=list)
    schema: dict | None = None
    partition_by: str | None = None
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    appends: int = 0

    def with_paths(self, transform: Callable[[str], str]) -> "Layout":
        """Return a copy of this layout with `transform` applied to every path."""
        parts = [*map(transform, self.parts)]
        patches = [*map(transform, self.patches)]
        return replace(self, parts=parts, patches=patches)


@dataclass
class Tables:
    """A snapshot of a set of tables at one version, plus the small `state` published with it."""

    spark: SparkSession
    folder: Folder
    version: int
    layouts: dict[str, Layout]
    state: dict[str, Any]
    verify: bool = False
    verified: dict[str, StructType] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.layouts

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"no table {name} in {self.folder.uri}")
        layout = self.layouts[name]
        schema = self.schema(name)
        rows = self._scan(layout.parts, schema, layout.partition_by)
        if not layout.patches:
            return rows
        patches = self._patches(name)
        net_changes = (
            latest_changes(patches, layout.key) if len(layout.patches) > 1 else patches
        )
        return apply_patch(rows, net_changes, layout.key, touched=patches)

    def _patches(self, name: str) -> DataFrame:
        schema = (
            StructType(list(self.schema(name)))
            .add("op", "string")
            .add("change_id", "long")
        )
        return self._scan(self.layouts[name].patches, schema)

    def only(self, *names: str) -> "Tables":
        """Return this snapshot restricted to the named tables."""
        layouts = {name: self.layouts[name] for name in names if name in self}
        return Tables(**{**vars(self), "layouts": layouts})

    def schema(self, name: str) -> StructType:
        """Return the schema used to read the table."""
        layout = self.layouts[name]
        if layout.schema:
            return StructType.fromJson(layout.schema)
        if not self.verify:
            return SCHEMAS[name]
        if name not in self.verified:
            file_schema = self.spark.read.parquet(*layout.parts).schema
            check_schema(name, file_schema)
            self.verified[name] = file_schema
        return self.verified[name]

    def has_files(self, name: str) -> bool:
        """Return whether the table has been written to."""
        return name in self and bool(self.layouts[name].parts)

    def _scan(
        self, paths: list[str], schema: StructType, partition_by: str | None = None
    ) -> DataFrame:
        if not paths:
            return conform_to_schema(self.spark.range(1).select(), schema).limit(0)
        if not partition_by:
            return self.spark.read.schema(schema).parquet(*paths)
        # Using each write's directory as the base path enables partition discovery and pruning.
        paths_by_base = groupby(
            sorted(paths), lambda path: re.sub(f"/{partition_by}=[^/]*$", "", path)
        )
        scans = [
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*group_paths)
            for base_path, group_paths in paths_by_base
        ]
        return conform_to_schema(union_all(scans), schema)


def version_file_name(version: int) -> str:
    """Return the relative path of the manifest whose creation publishes `version`."""
    return f"_versions/{version:010d}.json"


def latest_version(folder: Folder) -> int:
    """Return the latest published version, or 0 if there is none.

    Versions are consecutive, so an exponential search avoids listing the directory.
    """
    upper_bound = 1
    while folder.has(version_file_name(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda n: not folder.has(version_file_name(n))
    )


def load_published(
    spark: SparkSession, path: str, version: int | None = None, verify: bool = False
) -> Tables:
    """Load a published version (the latest by default), or an empty snapshot if there is none."""
    folder = Folder(spark, path)
    version = version or latest_version(folder)
    if not version:
        return Tables(spark, folder, 0, {}, {}, verify)
    manifest = json.loads(folder.read(version_file_name(version)))
    layouts = {
        name: Layout(**layout).with_paths(folder.resolve)
        for name, layout in manifest["tables"].items()
    }
    return Tables(spark, folder, version, layouts, manifest["state"], verify)


def load_tables(
    spark: SparkSession, path: str, *, version: int | None = None, verify: bool = False
) -> Tables:
    """Lazily load the tables of a plain or published folder with their declared schemas.

    With `verify`, the file schema is validated first: a missing or mistyped column raises
    `SchemaError` and extra columns are preserved. Jobs that write a table back use this option.
    """
    tables = load_published(spark, path, version, verify)
    if not tables.version:
        tables.layouts = {
            name: Layout([f"{tables.folder.uri}/{name}.parquet"])
            for name in SCHEMAS
            if tables.folder.has(f"{name}.parquet")
        }
    if not tables.layouts:
        raise FileNotFoundError(f"no tables in {path}")
    return tables
