"""Read and write WARC records using a content-addressed archive.

A records DataFrame has a ``head`` column with the raw WARC and HTTP header bytes, and a ``payload`` column with the
body. An archive stores the headers in one Parquet table and the deduplicated payloads in another, keyed by
SHA-256. Reading joins the two tables to reconstruct the original records and verifies every payload's digest.
"""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    replace,
    sha2,
    spark_partition_id,
    substring_index,
    when,
)

from farelake.llm.texts import text_or_empty
from farelake.operators.lookups import Lookup, salted_join

MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_RECORD_TERMINATOR = b"\r\n\r\n"
_PAGE_URN, _DIGEST_SCHEME = "urn:page:", "sha256:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_BATCH_BYTES = 2**23


def _format_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block as a string, including the trailing blank line. Null fields are omitted."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def get_header_field(head: Column, name: str) -> Column:
    """Return the value of a record's WARC header field, or null if it is missing."""
    warc_headers = substring_index(
        make_valid_utf8(head.cast("string")), _RECORD_TERMINATOR.decode(), 1
    )
    return nullif(
        regexp_extract(warc_headers, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``build_page_records``."""
    return regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+):", 1).try_cast("long")


def build_page_records(
    pages: DataFrame,
    captured_at: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one WARC record per ``(page_id, url, html)`` row, with the UTF-8 encoded HTML as its payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes a
    ``response``. The rest become ``revisit`` records that reference it and have no payload. Null HTML becomes an
    empty payload, a null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded. Rows tied for
    the smallest id are all responses, null ids sort last, and other columns are ignored.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    eligible_df = pages.filter(length("payload") >= min_revisit_bytes)
    digest_groups_df = eligible_df.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), count("*").alias("pages")
    )
    pages = Lookup.of(
        digest_groups_df.filter("pages > 1").drop("pages"), ["digest"]
    ).attach(pages, "page_id")
    is_revisit = col("first_id").isNotNull() & ~col("first_id").eqNullSafe(
        col("page_id")
    )

    def build_record_id(id_column: str) -> Column:
        return concat(
            lit(f"<{_PAGE_URN}"),
            text_or_empty(id_column),
            lit(":"),
            left("digest", lit(16)),
            lit(">"),
        )

    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    record_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    http_headers = _format_header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": captured_at,
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Refers-To": when(is_revisit, build_record_id("first_id")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Payload-Digest": concat(lit(_DIGEST_SCHEME), "digest"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_headers) + length(record_payload),
    }
    head = concat(_format_header_block("WARC/1.1", warc_fields), http_headers).cast(
        "binary"
    )
    return pages.select(head.alias("head"), record_payload.alias("payload"))


def _extract_declared_digest(head: Column) -> Column:
    digest_header = lower(get_header_field(head, "WARC-Payload-Digest"))
    return nullif(
        regexp_extract(digest_header, f"^{_DIGEST_SCHEME}([0-9a-f]{{64}})$", 1), lit("")
    )


def _raise_if_invalid(value: Column, is_invalid: Column, error_prefix: str) -> Column:
    message = concat_ws(
        " ", lit(error_prefix), get_header_field(col("head"), "WARC-Record-ID")
    )
    return when(is_invalid, raise_error(message)).otherwise(value)


def write_archive(records: DataFrame, path: str) -> None:
    """Write records to ``headers`` and ``payloads`` tables in a new directory. Duplicate records are preserved.

    Null payloads are treated as empty. The job fails if a payload does not match the hex SHA-256 in its header.
    Unique payloads are written without a shuffle; the rest are deduplicated map-side and then shuffled.
    """
    head = col("head")
    payload = coalesce("payload", lit(b""))
    is_revisit = get_header_field(head, "WARC-Type").eqNullSafe("revisit") & (
        length(payload) == 0
    )
    records = records.select(
        head,
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
        (~is_revisit).alias("has_payload"),
    )
    declared_digest = _extract_declared_digest(head)
    verified_digest = _raise_if_invalid(
        col("digest"),
        declared_digest != col("digest"),
        "The payload contradicts its digest in record",
    )
    digest = (
        when(col("has_payload"), verified_digest)
        .otherwise(declared_digest)
        .alias("digest")
    )
    records.select(head, digest, "has_payload").write.parquet(
        f"{path}/headers", compression="zstd"
    )

    digest_counts_df = (
        records.sparkSession.read.parquet(f"{path}/headers")
        .filter("has_payload")
        .groupBy("digest")
        .count()
    )
    payloads_df = records.filter("has_payload").select("digest", "payload")
    duplicate_lookup = Lookup.of(digest_counts_df.filter("count > 1"), ["digest"])
    counted_df = duplicate_lookup.attach(payloads_df, spark_partition_id())
    deduplicated_df = counted_df.filter("count IS NULL").union(
        counted_df.filter("count > 1").dropDuplicates(["digest"])
    )
    deduplicated_df.drop("count").write.parquet(f"{path}/payloads", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's original ``head`` and ``payload``, along with the complete ``record`` as bytes.

    ``content`` is the full payload and ``digest`` is its SHA-256, including for revisits. ``content`` is null if the
    referenced payload is not in this archive. The job fails if a record's own payload is missing or corrupt.
    """
    headers_df = spark.read.parquet(f"{path}/headers")
    payloads_df = spark.read.parquet(f"{path}/payloads").withColumn(
        "intact", sha2("payload", 256) == col("digest")
    )
    is_invalid = ~coalesce("intact", ~col("has_payload"))
    content = _raise_if_invalid(
        col("payload"), is_invalid, "The archive lacks an intact payload for record"
    )
    return (
        salted_join(headers_df, payloads_df, ["digest"], "head")
        .withColumn("content", content)
        .withColumn(
            "payload", when(col("has_payload"), col("content")).otherwise(lit(b""))
        )
        .select(
            "head",
            "payload",
            concat("head", "payload", lit(_RECORD_TERMINATOR)).alias("record"),
            "content",
            "digest",
        )
    )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000, gzipped: bool = True
) -> None:
    """Write records to a new directory as standard WARC files, which Spark names ``part-*.txt`` or ``part-*.txt.gz``."""
    serialized_df = records.select(
        concat("head", coalesce("payload", lit(b""))).cast("string")
    )
    writer = serialized_df.write.option("maxRecordsPerFile", records_per_file)
    writer.text(
        path,
        compression="gzip" if gzipped else "none",
        lineSep=_RECORD_TERMINATOR.decode(),
    )


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``(head, payload)`` for each record in a WARC stream. Raises on malformed or truncated records."""
    while headers := stream.readline():
        while (
            headers.startswith(b"WARC/")
            and not headers.endswith(_RECORD_TERMINATOR)
            and (line := stream.readline())
        ):
            headers += line
        length_match = re.search(rb"\r\ncontent-length:[ \t]*([0-9]+)", headers, re.I)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not length_match
            or stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
        ):
            raise ValueError(
                f"Malformed WARC record that starts with {headers[:200]!r}"
            )
        is_http = (
            re.search(rb"\r\ncontent-type:[ \t]*application/http", headers, re.I)
            and _RECORD_TERMINATOR in block
        )
        payload_offset = (
            block.index(_RECORD_TERMINATOR) + len(_RECORD_TERMINATOR) if is_http else 0
        )
        yield headers + block[:payload_offset], block[payload_offset:]


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(records: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct({"head": "binary", "payload": "binary"}))
        )

    for content in (value.as_py() for batch in batches for value in batch["content"]):
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(b"\x1f\x8b")
            else io.BytesIO(content)
        )
        buffer, batch_bytes = [], 0
        for record in parse_records(stream):
            buffer.append(record)
            batch_bytes += sum(map(len, record))
            if batch_bytes >= _MAX_BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, batch_bytes = [], 0
        yield to_record_batch(buffer)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, one task per file. Spark limits each file to 2 GB."""
    files_df = spark.read.format("binaryFile").load(path).select("content")
    return files_df.mapInArrow(_parse_files, "head binary, payload binary")
