"""Shared helpers for text operators: reading text columns, building document keys and applying Python UDFs."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from farelake.operators.lookups import Lookup, unique_column_name

MAX_DOC_ID = 2**63 - 1
DOC_KEY_COLUMNS = ("id", "text_hash")

# Flush results after this many bytes of text to limit the memory a task holds in Python objects.
_MAX_BATCH_BYTES = 2**21


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def build_doc_key(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Build a composite key that sorts by id and uses a text hash to disambiguate duplicate or null ids."""
    return [
        coalesce(col(id_column).cast("long"), lit(MAX_DOC_ID)).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    ]


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, str]:
    """Left-join ``findings`` to the documents and return the result with the new name of the value column.

    ``findings`` must contain ``DOC_KEY_COLUMNS`` and exactly one value column. The texts are not shuffled as long
    as its measured size is small enough to broadcast.
    """
    aliases = {name: unique_column_name(docs, name) for name in findings.columns}
    join_keys = [aliases[name] for name in DOC_KEY_COLUMNS]
    keyed_df = docs.withColumns(
        dict(zip(join_keys, build_doc_key(id_column, text_column)))
    )
    joined_df = Lookup.of(findings, DOC_KEY_COLUMNS).attach(
        keyed_df, spark_partition_id(), aliases
    )
    (value_column,) = set(aliases.values()) - set(join_keys)
    return joined_df.drop(*join_keys), value_column


def pack_rows(docs: DataFrame, id_column: str | None, text_column: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the original columns in a ``row`` struct to avoid name collisions."""
    id_columns = [col(id_column).alias("doc_id")] if id_column else []
    return docs.select(
        F.struct("*").alias("row"), *id_columns, col(text_column).alias("text")
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once per row regardless of downstream use."""
    temp_column = unique_column_name(df, "fields")
    # The optimizer inlines a plain expression into every filter that uses it, but cannot inline generator output.
    df = df.withColumn(temp_column, explode_outer(array(struct)))
    return df.withColumns(
        {
            field: col(temp_column)[field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame with too few splits to use every core. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        0 < len(df.inputFiles()) < parallelism
        and df.rdd.getNumPartitions() < parallelism
    ):
        return df.repartition(parallelism)
    return df


def annotate_documents(
    docs: DataFrame,
    text_column: str,
    ddl: str,
    annotator_factory: Callable[[], Callable[[bytes], tuple]],
) -> DataFrame:
    """Add the columns defined by ``ddl`` by applying an annotator function to each text's UTF-8 bytes.

    ``annotator_factory`` creates the annotator once per task. Only the text is sent to Python, in Arrow batches.
    """
    schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)

    def annotate_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotate = annotator_factory()
        for texts in batches:
            results, batch_bytes = [], 0
            for text in texts:
                data = text.as_py()
                results.append(annotate(data))
                batch_bytes += len(data)
                if batch_bytes >= _MAX_BATCH_BYTES:
                    yield pa.array(results, arrow_type)
                    results, batch_bytes = [], 0
            if results:
                yield pa.array(results, arrow_type)

    return expand_struct(
        docs,
        arrow_udf(annotate_texts, schema)(text_or_empty(text_column).cast("binary")),
    )
