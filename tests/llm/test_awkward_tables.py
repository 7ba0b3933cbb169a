"""Test every operator and stage on empty tables, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from orderflow.llm.bpe import round_trip
from orderflow.llm.classifier import fit_quality_model, score_quality
from orderflow.llm.exact_dedup import exact_duplicates
from orderflow.llm.line_dedup import remove_common_blocks
from orderflow.llm.near_dedup import near_duplicates
from orderflow.llm.packing import chunk_documents, pack
from orderflow.llm.pseudonyms import pseudonymize
from orderflow.llm.quality_rules import apply_rules
from orderflow.llm.secret_scan import find_secrets
from orderflow.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
)

DUPLICATE_ROWS = [(50, make_prose(1)), (None, make_prose(1)), (None, None)] * 2
ROWS = [*enumerate(EDGE_CASE_TEXTS), *DUPLICATE_ROWS, (50, make_prose(2))]


def classify(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    return score_quality(docs, fit_quality_model(docs, labels))


OPERATORS = {
    "packing": lambda docs: pack(chunk_documents(docs)).filter("piece = 0"),
    "exact_dedup": exact_duplicates,
    "bpe": round_trip,
    "classifier": classify,
    "secret_scan": find_secrets,
    "quality_rules": apply_rules,
    "pseudonyms": lambda docs: pseudonymize(docs, "only for tests"),
    "near_dedup": near_duplicates,
    "line_dedup": remove_common_blocks,
    "substring_dedup": remove_repeated_passages,
}


@pytest.fixture
def cluttered(spark):
    null_cols = [
        F.lit(None).cast("long").alias(name) for name in ("lang", "source", "n_chars")
    ]
    return make_documents_df(spark, ROWS).select(
        "*", *null_cols, *[F.lit("mine").alias(n) for n in COLLIDING_COLUMNS]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_row_count_and_overwrites_only_its_output_columns(
    spark, cluttered, name
):
    empty_result = OPERATORS[name](make_documents_df(spark, [])).toArrow()
    result = OPERATORS[name](cluttered).toArrow()
    assert (len(empty_result), len(result)) == (0, len(ROWS))
    assert (
        result.select(empty_result.column_names).schema.types
        == empty_result.schema.types
    )
    for column in set(result.column_names) & set(COLLIDING_COLUMNS):
        assert (result[column][0].as_py() == "mine") == (
            column not in empty_result.column_names
        )


@pytest.mark.parametrize("name", [name for name, _ in STAGES[:-1]])
def test_stage_preserves_input_columns(spark, cluttered, tiny, name):
    stage = dict(STAGES)[name]
    assert stage(spark, cluttered.limit(0), tiny).count() == 0
    result = stage(spark, cluttered, tiny)
    assert result.dtypes == cluttered.dtypes
    assert {
        row[column] for row in result.collect() for column in COLLIDING_COLUMNS
    } == {"mine"}


def test_final_stage_packs_every_row(spark, cluttered, tiny):
    _, stage = STAGES[-1]
    assert stage(spark, cluttered.limit(0), tiny).count() == 0
    assert stage(spark, cluttered, tiny).filter("piece = 0").count() == len(ROWS)
