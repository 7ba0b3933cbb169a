"""End-to-end tests for the corpus jobs and pipeline on directories of Parquet tables."""

import zlib
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderflow.crosscheck import load_reference_sql
from orderflow.llm import queries
from orderflow.llm.frames import store
from tests.llm.corpora import edited, make_prose, words
from tests.support.checks import assert_matches_sql
from tests.support.tables import read_rows, collect_sorted_rows, write_folder

# Fake credentials and PII.
SENSITIVE_TEXT = "token=0123456789abcdef01234567 jo@example.com"


def write_corpus_folder(path, texts, quality=()):
    path.mkdir(exist_ok=True)
    docs = {
        "doc_id": range(len(texts)),
        "text": texts,
        "n_chars": [len(t or "") for t in texts],
    }
    pq.write_table(pa.table(docs), path / "documents.parquet")
    labels_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    pq.write_table(
        pa.table([range(len(quality)), quality], schema=labels_schema),
        path / "labels.parquet",
    )
    return write_folder(path)


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_exact_duplicates_match_reference_sql(spark, small):
    job = queries.find_exact_duplicates
    assert_matches_sql(job(spark, small), load_reference_sql(job), small)


def test_reports_include_counts_and_digests_of_operator_outputs(spark, tmp_path):
    folder = write_corpus_folder(
        tmp_path, [None, "A", SENSITIVE_TEXT, "é" + "z" * 201 + "!"]
    )
    token_with_eos = (320).to_bytes(8, "little")
    assert collect_sorted_rows(queries.tokenize_documents(spark, folder))[:2] == [
        (0, 0, digest(""), digest("")),
        (1, 1, sha256(token_with_eos[:4]).hexdigest(), digest("a</w>")),
    ]
    assert collect_sorted_rows(queries.pack_documents(spark, folder).drop("offset"))[
        :2
    ] == [
        (0, 0, 0, 1, zlib.crc32(bytes(4)), 0),
        (1, 0, 0, 2, zlib.crc32(token_with_eos), 0),
    ]
    assert collect_sorted_rows(queries.scan_for_secrets(spark, folder))[1:3] == [
        (1, 0, 0, 0, digest(""), "", 0),
        (2, 1, 0, 1, digest("assign:0:30,hex:6:30"), "assign:0:30,hex:6:30", 0),
    ]
    assert collect_sorted_rows(queries.deduplicate_passages(spark, folder))[::3] == [
        (0, 0, 0, 0, digest("")),
        (3, 204, 201, 1, digest("é!")),
    ]


def test_classifier_is_accurate_on_held_out_labels(spark, small):
    quality = {row["doc_id"]: row["quality"] for row in read_rows(small, "labels")}
    scored = queries.score_documents(spark, small).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and quality.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in held_out_rows)
            >= 0.9 * len(held_out_rows)
            > 0
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    texts = [make_prose(n) for n in range(60)]
    quality = [n % 2 for n in range(60)]
    flipped = [q ^ (zlib.crc32(b"%d" % n) % 3 == 1) for n, q in enumerate(quality)]
    original_scores, flipped_scores = (
        collect_sorted_rows(
            queries.score_documents(
                spark, write_corpus_folder(tmp_path / name, texts, labels)
            )
        )
        for name, labels in (("first", quality), ("second", flipped))
    )
    assert original_scores == flipped_scores


def test_quality_rules_match_labels_on_full_length_documents(spark, small):
    quality = {row["doc_id"]: row["quality"] for row in read_rows(small, "labels")}
    rule_results = (
        queries.judge_documents(spark, small).where("n_words >= 50").collect()
    )
    matches = [
        row.kept == quality[row.doc_id] for row in rule_results if row.doc_id in quality
    ]
    assert sum(matches) >= 0.98 * len(matches) > 0


def test_pseudonymization_plan_has_no_python_udf_or_shuffle(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    result = corpus_pipeline.replace_personal_data(spark, docs, tiny)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus of 60 clean texts, 20 synthetic junk texts and one case per downstream stage."""
    clean = [make_prose(n, 200) for n in range(60)]
    junk = [" ".join(f"{word.upper()}!!" for word in words(n, 200)) for n in range(20)]
    duplicates = [clean[0], f"{make_prose(90)}\n{clean[1]}", edited(clean[2], 0, 0.005)]
    texts = [*clean, *junk, *duplicates, f"{make_prose(91)} {SENSITIVE_TEXT}"]
    return (
        write_corpus_folder(
            tmp_path_factory.mktemp("planted"), texts, [1] * 60 + [0] * 15
        ),
        texts,
    )


def test_each_stage_processes_previous_stage_output(spark, planted):
    folder, texts = planted
    docs = queries.read_documents(spark, folder)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder))
        assert docs.where("n_chars <> length(text)").isEmpty()
        stage_outputs.append(dict(collect_sorted_rows(docs, "doc_id", "text")))

    expected = {n: text for n, text in enumerate(texts) if not 60 <= n < 80}
    assert stage_outputs[0] == expected
    del expected[80]
    expected[81] = make_prose(90)
    assert stage_outputs[1] == expected
    del expected[82]
    assert stage_outputs[2] == expected
    assert "jo@" not in stage_outputs[3][83] and stage_outputs[3] == {
        **expected,
        83: stage_outputs[3][83],
    }
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(queries.build_packing_manifest(docs))
