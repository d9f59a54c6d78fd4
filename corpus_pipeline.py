"""Corpus preprocessing pipeline: quality filtering, line dedup, near-dedup, decontamination and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the input data directory. All stages except
the last preserve the ``documents`` schema, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from farelake.llm import bpe, decontamination, line_dedup, quality_rules, simhash
from farelake.llm.queries import load_default_vocabulary, read
from farelake.llm.texts import ensure_min_partitions, text_or_empty
from farelake.sources.scratch import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null and empty texts. Duplicates are treated alike."""
    return quality_rules.drop_low_quality(ensure_min_partitions(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and drop documents that become empty.

    Null and empty texts pass through unchanged, duplicate rows get identical edits, and ``n_chars`` is recomputed.
    """
    deduped_df = line_dedup.drop_duplicate_lines(ensure_min_partitions(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``round_trips`` is true if decoding restores the text.

    Null and empty texts produce no tokens, and duplicate rows are preserved.
    """
    vocabulary = load_default_vocabulary(spark)
    decoded_df = bpe.decode(
        bpe.encode(ensure_min_partitions(docs), vocabulary), vocabulary
    )
    derived_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": text_or_empty().cast("binary") == col("decoded"),
    }
    return decoded_df.withColumns(derived_cols).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
