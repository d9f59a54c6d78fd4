"""Queries that run each corpus operator on a directory of input tables and summarise the result as counts and digests.

Each query takes a SparkSession and a directory containing the ``documents``, ``benchmark``, ``labels`` and ``pages``
Parquet tables. Digests make it cheap to compare full results between runs; call the operators directly to get the
texts, spans and files.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from farelake.llm import (
    bpe,
    decontamination,
    licenses,
    line_dedup,
    pii,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    warc,
)
from farelake.llm.texts import ensure_min_partitions
from farelake.sources.scratch import new_scratch_path
from farelake.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if tokenizer_dir is None:
        tokenizer_dir = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return bpe.load_vocabulary(spark, f"{tokenizer_dir}/{VOCABULARY_FILE}")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def _span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the span count per base (fixed-pattern) kind, a digest of those spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate email and IP addresses, card and phone numbers, and terms that could reveal them in each document."""
    pii_df = pii.sanitise(_read_documents(spark, data_dir))
    return pii_df.select(
        "doc_id",
        *_span_summary(col("pii_spans"), [detector.kind for detector in pii.DETECTORS]),
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark 10-gram, and summarise the matching items."""
    overlap_df = decontamination.find_contamination(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def detect_leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials, keys and other high-entropy strings in a sensitive context in each document."""
    secrets_df = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return secrets_df.select(
        "doc_id", *_span_summary(col("secrets"), secret_scan.BASE_KINDS)
    )


def token_summary() -> list[Column]:
    """Build columns for the count and digest of ``token_ids`` and the digest of the ``decoded`` text."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE, decode it, and summarise the result."""
    vocabulary = load_default_vocabulary(spark, tokenizer_dir)
    encoded_df = bpe.encode(_read_documents(spark, data_dir), vocabulary)
    return bpe.decode(encoded_df, vocabulary).select("doc_id", *token_summary())


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record to a content-addressed archive, then read back and summarise the records."""
    path = new_scratch_path(spark, "archive")
    warc.write_archive(warc.build_page_records(read(spark, data_dir, "pages")), path)
    header = col("head")
    return warc.read_archive(spark, path).select(
        warc.extract_page_id(warc.get_header_field(header, "WARC-Record-ID")).alias(
            "page_id"
        ),
        length("content").cast("long").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        warc.get_header_field(header, "WARC-Type").alias("record_type"),
        warc.extract_page_id(warc.get_header_field(header, "WARC-Refers-To")).alias(
            "refers_to"
        ),
        sha2("record", 256).alias("record_sha256"),
    )


def rule_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rule-based filter."""
    return quality_rules.assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "quality_probability"),
    )


def label_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the first and last positions of base phrase matches."""
    base_detections = col("base_detections")
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["start"]).cast("long").alias("first_word"),
        array_max(base_detections["start"]).cast("long").alias("last_word"),
        array_join(sort_array(array_distinct(base_detections["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def classifier_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a 25% holdout set, then score every document."""
    docs = _read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = quality_classifier.fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    prediction = (col("score") >= QUALITY_THRESHOLD).cast("int")
    scored_df = quality_classifier.score_quality(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus, and report which were removed."""
    return line_dedup.mark_duplicate_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed"),
        array_join(col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        col("deduplicated_text").alias("text"),
    )
