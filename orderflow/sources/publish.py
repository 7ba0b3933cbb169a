"""Atomic multi-table writes.

Rows are always written to new directories; nothing is overwritten or deleted. All writes become
visible together when the version manifest is created, so an interrupted job leaves the previous
version current and is safe to rerun. A folder supports only one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderflow.operators.changes import (
    as_upserts,
    conform_to_schema,
    is_delete,
    latest_changes,
)
from orderflow.operators.skew import is_small_input
from orderflow.session import run_in_parallel, scratch_folder
from orderflow.sources.tables import (
    WRITE_PREFIX,
    Layout,
    Tables,
    load_published,
    version_file_name,
)

# Number of appended directories or patches that triggers a merge.
MERGE_AFTER = 16

# A patched table is rewritten only once its patches reach this fraction of its size.
REWRITE_AT_SHARE = 0.1

WRITERS_PER_PARTITION = 8


class StagedVersion(Tables):
    """The next, unpublished version of the folder `path`, readable while it is being built.

    It starts from `base` if given, otherwise from the folder's latest version. Tables that are not
    rewritten keep referencing their existing files. Without a `path`, the version is written to
    a new scratch folder.
    """

    def __init__(
        self, spark: SparkSession, path: str | None, base: Tables | None = None
    ):
        current = load_published(spark, path or scratch_folder(spark, "output"))
        base = base or current
        layouts = dict(base.layouts)
        state = copy.deepcopy(base.state)
        version = current.version + 1
        super().__init__(
            spark, current.folder, version, layouts, state, base.verify, base.verified
        )

    def new_directory(self, name: str) -> str:
        """Return a unique path for one write of the table or artifact `name`."""
        return f"{self.folder.uri}/{name}/{WRITE_PREFIX}v{self.version}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> str:
        path = self.new_directory(name)
        rows = _repartition_for_write(rows, partition_by) if partition_by else rows
        rows.write.parquet(path, partitionBy=partition_by)
        return path

    def declare(
        self, name: str, schema: StructType | str, partition_by: str | None = None
    ) -> None:
        """Create an empty table."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.layouts[name] = Layout(
            schema=schema.jsonValue(), partition_by=partition_by
        )

    def adopt(
        self, name: str, tables: Tables, columns: Sequence[str] | None = None
    ) -> None:
        """Shallow-clone a table from `tables`, optionally only `columns`; no files are copied."""
        fields = [
            field
            for field in tables.schema(name)
            if not columns or field.name in columns
        ]
        self.layouts[name] = replace(
            tables.layouts[name], schema=StructType(fields).jsonValue()
        )

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return them as stored."""
        path = self._write(name, rows, partition_by)
        self.layouts[name] = Layout([path], rows.schema.jsonValue(), partition_by)
        return self[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently."""
        run_in_parallel(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def replace_partition(
        self, name: str, rows: DataFrame, column: str, value: object
    ) -> None:
        """Replace the `column=value` partition with `rows`; other partitions keep their files."""
        other_partitions = [
            partition
            for part in self.layouts.get(name, Layout()).parts
            for partition in self._partitions(part, column)
            if _basename(partition) != f"{column}={value}"
        ]
        parts = [*other_partitions, self._write(name, rows, column)]
        self.layouts[name] = Layout(parts, rows.schema.jsonValue(), column)

    def _partitions(self, part: str, column: str) -> list[str]:
        prefix = f"{column}="
        return (
            [part]
            if _basename(part).startswith(prefix)
            else self.folder.children(part, prefix)
        )

    def split(
        self, name: str, rows: DataFrame, column: str, value: str, rest: str
    ) -> None:
        """Write rows where `column` equals `value` to `name` and all others to `rest`, in one pass.

        Only the `rest` table retains `column`.
        """
        path = self.new_directory(name)
        rows.write.parquet(path, partitionBy=column)
        partitions = self._partitions(path, column)
        matching = [
            part for part in partitions if _basename(part) == f"{column}={value}"
        ]
        remaining = [part for part in partitions if part not in matching]
        self.layouts[name] = Layout(matching, rows.drop(column).schema.jsonValue())
        self.layouts[rest] = Layout(remaining, rows.schema.jsonValue(), column)

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append `rows` and return only those rows, as stored. A patched table is compacted first."""
        if name not in self:
            self.declare(name, rows.schema, partition_by)
        else:
            rows = conform_to_schema(rows, self.schema(name))
        if self.layouts[name].patches:
            self.compact(name)
        layout = replace(self.layouts[name], schema=rows.schema.jsonValue())
        path = self._write(name, rows, layout.partition_by)
        updated_layout = replace(
            layout, parts=[*layout.parts, path], appends=layout.appends + 1
        )
        self.layouts[name] = self._with_appends_merged(name, updated_layout)
        return self._scan([path], rows.schema, layout.partition_by)

    def _with_appends_merged(self, name: str, layout: Layout) -> Layout:
        """Apply tiered compaction to the newest directories, so n appends leave O(log n) of them."""
        appends, merge_count = layout.appends, 1
        while appends % MERGE_AFTER == 0:
            appends //= MERGE_AFTER
            merge_count += MERGE_AFTER - 1
        if merge_count == 1:
            return layout
        rows = self._scan(
            layout.parts[-merge_count:], self.schema(name), layout.partition_by
        )
        merged_path = self._write(f"{name}_merged", rows, layout.partition_by)
        return replace(layout, parts=[*layout.parts[:-merge_count], merged_path])

    def compact(self, name: str) -> None:
        """Rewrite a table into a single directory in this folder, sorted by its key if known."""
        layout = self.layouts[name]
        rows = self[name].orderBy(*layout.key) if layout.key else self[name]
        self.replace(name, rows, layout.partition_by)

    def patch(self, name: str, changes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert and delete by key, at a cost proportional to the changes rather than the table.

        `changes` holds `op` and the table's columns, with at most one row per key. Patches are
        merged on read until enough accumulate to make compaction worthwhile.
        Returns the changes as stored; deletes against an empty table are dropped.
        """
        layout = self.layouts[name]
        schema = self.schema(name)
        if not layout.parts:
            return as_upserts(
                self.replace(
                    name, conform_to_schema(changes.filter(~is_delete()), schema)
                )
            )
        layout = replace(layout, schema=schema.jsonValue(), key=list(key))
        stored = self._add_patch(name, layout, changes)
        patches = self.layouts[name].patches
        if len(patches) < MERGE_AFTER:
            return stored
        if self.folder.size(patches) >= REWRITE_AT_SHARE * self.folder.size(
            layout.parts
        ):
            self.compact(name)
        else:
            net_changes = latest_changes(self._patches(name), key).orderBy(*key)
            self._add_patch(name, replace(layout, patches=[]), net_changes)
        return stored

    def _add_patch(self, name: str, layout: Layout, changes: DataFrame) -> DataFrame:
        patch_index = F.lit(len(layout.patches)).cast("long").alias("change_id")
        rows = conform_to_schema(changes, self.schema(name), "op", patch_index)
        path = self._write(f"{name}_patches", rows)
        self.layouts[name] = replace(layout, patches=[*layout.patches, path])
        return self._scan([path], rows.schema).drop("change_id")

    def publish(self) -> Tables:
        """Atomically commit this version's tables and state, making them visible to readers."""
        tables = {
            name: asdict(layout.with_paths(self.folder.shorten))
            for name, layout in sorted(self.layouts.items())
        }
        manifest = json.dumps({"tables": tables, "state": self.state})
        self.folder.create(version_file_name(self.version), manifest)
        return self.only(*self.layouts)


def _repartition_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance by the partition column to avoid one small file per task in each partition.

    Large tables use several writers per partition, and Spark splits any that are still too large.
    """
    if is_small_input(rows):
        return rows.hint("rebalance", partition_by)
    salted = rows.withColumn(
        "_writer", F.pmod(F.xxhash64("*"), F.lit(WRITERS_PER_PARTITION))
    )
    return salted.hint("rebalance", partition_by, "_writer").drop("_writer")


def _basename(path: str) -> str:
    return path.rsplit("/", 1)[1]


def write_tables(
    tables: Mapping[str, DataFrame], path: str | None, base: Tables | None = None
) -> Tables:
    """Publish `tables` as a folder's next version, along with the unchanged tables of `base`."""
    draft = StagedVersion(next(iter(tables.values())).sparkSession, path, base)
    draft.replace_all(tables)
    return draft.publish()


def write_table(
    name: str, rows: DataFrame, path: str | None, partition_by: str | None = None
) -> DataFrame:
    """Publish one table and return it as stored."""
    draft = StagedVersion(rows.sparkSession, path)
    stored = draft.replace(name, rows, partition_by)
    draft.publish()
    return stored
