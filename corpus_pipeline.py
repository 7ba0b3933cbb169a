"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the table directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names. Null text is treated as empty, and empty input produces empty output.
See the operators in `orderflow.llm` for how ties, duplicate rows and null IDs are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.classifier import score_quality
from orderflow.llm.frames import store
from orderflow.llm.line_dedup import WHITESPACE, remove_common_blocks
from orderflow.llm.near_dedup import drop_near_duplicates
from orderflow.llm.pseudonyms import pseudonymize
from orderflow.llm.queries import (
    train_quality_classifier,
    build_packing_manifest,
    resolve_pseudonym_secret,
    read_documents,
)
from orderflow.session import release


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the rest in `row` so operators cannot overwrite them."""
    row = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", row.alias("row"))


def _unnest_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop the documents it rejects."""
    scored = score_quality(_nest_columns(docs), train_quality_classifier(docs, sf_dir))
    return _unnest_columns(scored.filter("predicted = 1"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document and update `n_chars`.

    Documents left blank by deduplication are dropped. Already blank documents are kept unchanged.
    """
    deduped = remove_common_blocks(_nest_columns(docs))
    is_unchanged = F.size("removed_lines") == 0
    deduped = deduped.filter(is_unchanged | (F.btrim("text", F.lit(WHITESPACE)) != ""))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        deduped = deduped.withColumn("row", F.col("row").withField("n_chars", n_chars))
    return _unnest_columns(deduped)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (at least 80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length. No documents are dropped."""
    return _unnest_columns(
        pseudonymize(_nest_columns(docs), resolve_pseudonym_secret(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2,048 tokens."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = store(stage(spark, docs, sf_dir))
        release(previous)
    return docs
