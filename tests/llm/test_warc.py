import hashlib

import pytest

from farelake.llm import warc
from farelake.sources.tables import create_literal_df

LARGE, SMALL = "é" * 50, "x" * 99
PAGES = [
    (3, "http://example.org/a", LARGE, "extra"),
    (1, "http://example.org/b\r\nWARC-Type: revisit", LARGE, None),
    (4, None, SMALL, None),
    (5, None, SMALL, None),
    (5, None, SMALL, None),
    (6, "", None, None),
    (None, "", "\r\n\r\nWARC/1.1\r\n" * 20_000, None),
]


def make_warc_records(spark, pages):
    return warc.build_page_records(
        create_literal_df(
            spark, pages, "page_id long, url string, html string, digest string"
        )
    )


def test_archive_deduplicates_payloads_and_restores_every_record(spark, tmp_path):
    records_df = make_warc_records(spark, PAGES)
    path = str(tmp_path / "archive")
    warc.write_archive(records_df, path)
    rows = warc.read_archive(spark, path).collect()
    assert sorted(row.record for row in rows) == sorted(
        head + body + b"\r\n\r\n" for head, body in records_df.collect()
    )
    assert all(hashlib.sha256(row.content).hexdigest() == row.digest for row in rows)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    (revisit,) = [row for row in rows if b"\r\nWARC-Type: revisit" in row.head]
    assert (
        b"WARC-Record-ID: <urn:page:3:" in revisit.head
        and b"WARC-Refers-To: <urn:page:1:" in revisit.head
    )
    assert (revisit.payload, revisit.content) == (b"", LARGE.encode())


@pytest.mark.parametrize("gzipped", [True, False])
def test_warc_file_round_trip(spark, tmp_path, gzipped):
    records_df = make_warc_records(spark, PAGES)
    path = str(tmp_path / "files")
    warc.write_warc_files(records_df, path, gzipped=gzipped)
    assert sorted(warc.read_warc_files(spark, path).collect()) == sorted(
        records_df.collect()
    )


def test_rejects_payload_with_digest_mismatch(spark, tmp_path):
    # Simulate corruption by replacing the payload.
    corrupted_df = make_warc_records(spark, PAGES[:1]).selectExpr(
        "head", "binary('damaged') AS payload"
    )
    with pytest.raises(Exception, match="contradicts its digest"):
        warc.write_archive(corrupted_df, str(tmp_path / "archive"))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(make_warc_records(spark, []), str(tmp_path / "archive"))
    assert warc.read_archive(spark, str(tmp_path / "archive")).collect() == []
