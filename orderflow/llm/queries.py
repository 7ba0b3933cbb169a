"""Each corpus operator as a job on a folder with `documents.parquet` and `labels.parquet`.

The jobs use the production parameters. Where an operator's output is bulky, they report counts and
digests of it, by which two runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.bpe import ID_BYTES, round_trip
from orderflow.llm.classifier import QualityModel, fit_quality_model, score_quality
from orderflow.llm.exact_dedup import exact_duplicates
from orderflow.llm.line_dedup import remove_common_blocks
from orderflow.llm.near_dedup import near_duplicates
from orderflow.llm.packing import chunk_documents, pack
from orderflow.llm.pseudonyms import derive_corpus_secret, pseudonymize
from orderflow.llm.quality_rules import COUNT_COLUMNS, apply_rules
from orderflow.llm.secret_scan import KINDS, RANDOM, find_secrets
from orderflow.llm.signatures import MinHash
from orderflow.llm.substring_dedup import remove_repeated_passages
from orderflow.plans.privacy.masking import MASK_SECRET_SETTING
from orderflow.sources.files import Folder

# A single file up to this size is read by one task and is cheap to repartition across all cores.
_SMALL_FILE_BYTES = 64 << 20


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the `documents` table from the source folder."""
    path = f"{source}/documents.parquet"
    docs = spark.read.parquet(path)
    if (
        len(docs.inputFiles()) == 1
        and Folder(spark, source).size([path]) <= _SMALL_FILE_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_documents(spark, source).select("doc_id", "text")


def is_held_out() -> Column:
    """Return true for the third of document IDs held out for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_classifier(docs: DataFrame, source: str) -> QualityModel:
    """Fit the classifier on the source folder's labels, excluding the holdout set."""
    labels = docs.sparkSession.read.parquet(f"{source}/labels.parquet")
    return fit_quality_model(docs.filter(~is_held_out()), labels.filter(~is_held_out()))


def resolve_pseudonym_secret(docs: DataFrame) -> str:
    """Return `spark.orderflow.maskSecret`, falling back to a secret derived from the corpus."""
    return docs.sparkSession.conf.get(
        MASK_SECRET_SETTING, None
    ) or derive_corpus_secret(docs)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the placement of each document chunk, with a checksum instead of its token IDs."""
    return pack(
        chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, heuristically minimizing their number."""
    return build_packing_manifest(_read_texts(spark, source))


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that are identical ignoring ASCII case, keeping the largest ID."""
    return exact_duplicates(_read_texts(spark, source))


def tokenize_documents(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document, reporting its token count and digests of both results."""
    return round_trip(_read_texts(spark, source)).select(
        "doc_id",
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_documents(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality with a model trained on two thirds of the labels."""
    docs = _read_texts(spark, source)
    scored = score_quality(docs, train_quality_classifier(docs, source))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def scan_for_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Count and list each document's secrets, with a digest of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM)
    return find_secrets(_read_texts(spark, source)).select(
        "doc_id",
        *[count_secrets(kind).alias(f"n_{kind}") for kind in KINDS if kind != RANDOM],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM).alias(f"n_{RANDOM}"),
    )


def judge_documents(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word and repetition counts and whether it passes the quality rules."""
    return apply_rules(_read_texts(spark, source)).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
    )


def pseudonymize_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the number of replacements."""
    docs = _read_texts(spark, source)
    return pseudonymize(docs, resolve_pseudonym_secret(docs)).select(
        "doc_id", "text", F.size("replaced").cast("long").alias("n_replaced")
    )


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose four-word shingles overlap by at least 80%, keeping the smallest ID."""
    return near_duplicates(_read_texts(spark, source), MinHash(shingle_words=4))


def deduplicate_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the blocks of lines that appear in an earlier document."""
    return remove_common_blocks(_read_texts(spark, source)).select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def deduplicate_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report removal statistics per document."""
    n_removed = F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_repeated_passages(_read_texts(spark, source)).select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
