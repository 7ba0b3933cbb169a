"""Tests for table loading, version publishing and scratch directories."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderflow.plans.upkeep.housekeeping import list_unused_directories
from orderflow.schema import SchemaError
from orderflow.session import scratch_folder
from orderflow.sources import publish
from orderflow.sources.publish import StagedVersion, write_tables
from orderflow.sources.tables import load_published, load_tables
from tests.support.tables import collect_sorted_rows


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda df: df.drop("list_price"), "list_price is missing"),
        (lambda df: df.withColumn("product_id", F.lit("1")), "product_id is string"),
    ],
)
def test_schema_validation_rejects_missing_or_mistyped_column(
    spark, tiny, output, spoil, complaint
):
    spoil(load_tables(spark, tiny)["products"]).write.parquet(
        f"{output}/products.parquet"
    )
    with pytest.raises(SchemaError, match=complaint):
        load_tables(spark, output, verify=True)["products"]


def test_loading_directory_without_tables_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_tables(spark, str(tmp_path))


def test_publish_is_atomic_and_preserves_older_versions(spark, tmp_path):
    output = str(tmp_path / "a folder, with spaces")
    write_tables({"a": spark.range(1), "b": spark.range(1)}, output)
    original_mtimes = get_file_mtimes(output)
    staged = StagedVersion(spark, output)
    staged.replace("a", spark.range(2))
    staged.append("b", spark.range(2))
    assert [load_tables(spark, output)[name].count() for name in "ab"] == [1, 1]

    staged.publish()
    assert [load_tables(spark, output)[name].count() for name in "ab"] == [2, 3]
    assert [load_tables(spark, output, version=1)[name].count() for name in "ab"] == [
        1,
        1,
    ]
    assert original_mtimes.items() <= get_file_mtimes(output).items()


def test_published_directory_is_relocatable(spark, tmp_path, output):
    write_tables({"a": spark.range(3)}, output)
    copied_df = load_tables(spark, str(shutil.copytree(output, tmp_path / "copy")))["a"]
    assert copied_df.count() == 3
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_load_published_finds_latest_version(spark, output):
    for version in range(1, 12):
        StagedVersion(spark, output).publish()
        assert load_published(spark, output).version == version


def test_second_concurrent_writer_is_rejected(spark, output):
    first_writer = StagedVersion(spark, output)
    second_writer = StagedVersion(spark, output)
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


@pytest.mark.parametrize("partition_by", [None, "side"])
def test_appends_are_compacted_without_losing_rows(
    spark, output, monkeypatch, partition_by
):
    monkeypatch.setattr(publish, "MERGE_AFTER", 2)
    staged = StagedVersion(spark, output)
    for n in range(7):
        staged.append(
            "t",
            spark.range(n, n + 1, 1, 1).withColumn("side", F.lit(n % 2)),
            partition_by,
        )
    assert collect_sorted_rows(staged["t"]) == [(n, n % 2) for n in range(7)]
    assert len(staged.layouts["t"].parts) == 3


@pytest.mark.parametrize(("share", "rewrites"), [(0, 1), (1000, 0)])
def test_patches_apply_in_order_before_and_after_compaction(
    spark, output, monkeypatch, share, rewrites
):
    monkeypatch.setattr(publish, "MERGE_AFTER", 3)
    monkeypatch.setattr(publish, "REWRITE_AT_SHARE", share)
    staged, expected = StagedVersion(spark, output), {}
    staged.declare("t", "id long, v string")
    for key, value in [
        (1, "a"),
        (None, "b"),
        (1, None),
        (1, "c"),
        (None, "d"),
        (2, "e"),
    ]:
        op = "insert" if value else "delete"
        change_df = (
            spark.range(1)
            .select(F.lit(key), F.lit(value), F.lit(op))
            .toDF("id", "v", "op")
        )
        staged.patch("t", change_df, ["id"])
        expected = {k: v for k, v in {**expected, key: value}.items() if v}
        assert sorted(collect_sorted_rows(staged["t"]), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(staged.layouts["t"].patches) == 1 + rewrites
    assert len(list(Path(output, "t").iterdir())) == 1 + rewrites


def test_only_superseded_and_abandoned_directories_are_unused(spark, output):
    first_version = write_tables({"a": spark.range(1), "b": spark.range(1)}, output)
    abandoned = StagedVersion(spark, output)
    abandoned.replace("a", spark.range(2))
    write_tables({"a": spark.range(3)}, output)
    StagedVersion(spark, output).replace("in_progress", spark.range(4))

    def get_unused_paths(keep):
        return {
            path
            for (path,) in collect_sorted_rows(
                list_unused_directories(spark, output, keep=keep)
            )
        }

    assert get_unused_paths(keep=2) == set(abandoned.layouts["a"].parts)
    assert get_unused_paths(keep=1) == {
        *abandoned.layouts["a"].parts,
        *first_version.layouts["a"].parts,
    }


def test_partition_filters_are_pushed_down(spark, output):
    stored_df = StagedVersion(spark, output).replace(
        "t", spark.range(9).withColumn("p", F.expr("id % 3")), "p"
    )
    filtered_df = stored_df.filter("p = 1")
    assert collect_sorted_rows(filtered_df, "id") == [(1,), (4,), (7,)]
    assert (
        "PartitionFilters: [isnotnull(p"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def make_fake_session(master, shared_dir):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": shared_dir}
    )


def test_scratch_folder_uses_configured_checkpoint_dir():
    assert scratch_folder(make_fake_session("yarn", "hdfs://shared/"), "x").startswith(
        "hdfs://shared/o"
    )


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir():
    local_session = make_fake_session("local[2]", None)
    first, second = (Path(scratch_folder(local_session, "x")) for _ in range(2))
    assert first != second
    assert first.parent == second.parent and first.parent.parent.is_dir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_fake_session(master, None), "x")
