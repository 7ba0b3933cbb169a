"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from orderflow.catalog import discover_all_jobs
from orderflow.cli import build_parser, main
from orderflow.sources.tables import load_tables
from tests.support.tables import collect_sorted_rows


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_all_jobs())


def test_passes_typed_options_to_job(spark, tiny, output, tmp_path):
    options = ["--output", output, "--count", "none", "--at", "2025-05-06T07:08"]
    main(
        ["replace_phones", tiny, *options, "--result", str(tmp_path / "result")], spark
    )
    receipts_df = load_tables(spark, output)["receipts"]
    assert collect_sorted_rows(receipts_df, "executed_at", "rows_affected") == [
        (datetime(2025, 5, 6, 7, 8), 100)
    ]
    assert (
        spark.read.parquet(str(tmp_path / "result")).filter("replaced").count() == 100
    )


def test_files_per_batch_option_controls_micro_batches(spark, awkward, output, capsys):
    main(
        ["stream_land_changes", awkward, "--output", output, "--files-per-batch", "2"],
        spark,
    )
    assert load_tables(spark, output).version == 3
    assert "change_day" in capsys.readouterr().out


def test_argument_without_default_is_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["merge_feed", "folder", "--table", "addresses"])
    assert "--feed" in capsys.readouterr().err
