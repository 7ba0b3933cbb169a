"""Find reclaimable storage left by old versions of a published folder."""

import re

from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.tables import WRITE_PREFIX, load_published

_WRITE_DIR_PATTERN = re.compile(rf".*/{WRITE_PREFIX}v(?P<version>\d+)-\w+")


def list_unused_directories(
    spark: SparkSession, source: str, *, keep: int = 2
) -> DataFrame:
    """List directories in a published folder that its latest `keep` versions do not reference.

    Nothing is deleted. Before deleting these directories, note that folders derived from this one
    may still reference them.
    """
    if keep < 1:
        raise ValueError("keep at least the newest version")
    latest, referenced_dirs = load_published(spark, source), set()
    folder = latest.folder
    for version in range(max(latest.version - keep, 0) + 1, latest.version + 1):
        tables = load_published(spark, source, version)
        paths = [
            path
            for layout in tables.layouts.values()
            for path in layout.parts + layout.patches
        ]
        paths += map(folder.resolve, tables.state.get("models", {}).values())
        referenced_dirs |= {
            match[0] for match in map(_WRITE_DIR_PATTERN.match, paths) if match
        }

    existing_paths = [
        path
        for table_dir in folder.children(folder.uri)
        for path in folder.children(table_dir)
    ]
    unused_dirs = [
        (match[0],)
        for match in map(_WRITE_DIR_PATTERN.fullmatch, existing_paths)
        if match
        and match[0] not in referenced_dirs
        and int(match["version"]) <= latest.version
    ]
    return spark.createDataFrame(unused_dirs, "directory string")
