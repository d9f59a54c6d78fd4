"""All CSV lines in this module, including the malformed ones, are synthetic test data."""

import csv
import gzip

from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.jobs.bronze import build_bronze, read_purchases, read_quarantine
from farelake.sources import csv_export
from farelake.sources.layers import Layer
from tests.comparing import to_sorted_rows
from tests.samples import HEADER, format_csv_line, record, table

TEN_FIELDS = "b,c,d,t,o,d,0,0,k,0"


def make_export_lines(spark, lines):
    return table(
        spark,
        "export_lines",
        [(line_id, "f.csv", line) for line_id, line in enumerate(lines)],
    )


def test_lines_are_classified_by_first_matching_rule(spark):
    expected_verdicts = {
        "": "empty",
        HEADER: "header",
        " ": "bad_shape",
        f"{TEN_FIELDS},1.5": "bad_shape",
        f"{TEN_FIELDS},1.5,2,web": "bad_shape",
        f'x"y{TEN_FIELDS},1.5,2': "bad_shape",
        f'"x"{TEN_FIELDS},1.5,2': "bad_shape",
        f'{TEN_FIELDS},1.5,"2': "bad_shape",
        f'{TEN_FIELDS},"84,90",2': "bad_number",
        f"{TEN_FIELDS}, 1.5,2": "bad_number",
        f"{TEN_FIELDS},1.5d,2": "bad_number",
        f"{TEN_FIELDS},Infinity,2": "bad_number",
        f"{TEN_FIELDS},,2.0": "bad_number",
        f"{TEN_FIELDS},1.5,{2**63}": "bad_number",
        f"{TEN_FIELDS},-1.275e2,{-(2**63)}": "accepted",
        f'{TEN_FIELDS},NaN,""': "accepted",
        "," * 11: "accepted",
    }
    parsed_df = csv_export.parse_lines(make_export_lines(spark, expected_verdicts))
    assert dict(to_sorted_rows(parsed_df, "line_text", "verdict")) == expected_verdicts


text_strategy = st.text(st.sampled_from('a0 ,";\\#\r\t\0é￿😀'), max_size=6)
records = st.tuples(
    *[text_strategy] * 10,
    st.floats(allow_nan=False, allow_infinity=False),
    st.integers(-(2**63), 2**63 - 1),
)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(records, min_size=5, max_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_records_round_trip_through_csv(spark, rows, quoting):
    parsed_df = csv_export.parse_lines(
        make_export_lines(spark, [format_csv_line(fields, quoting) for fields in rows])
    )
    expected = [
        (line_id, *[None if f == "" else f for f in fields])
        for line_id, fields in enumerate(rows)
    ]
    assert (
        to_sorted_rows(parsed_df.select(*csv_export.typed_record_columns())) == expected
    )


def test_large_quoted_field_is_not_truncated(spark):
    large_field = 'timeout, "retry" ' * 20_000
    parsed_df = csv_export.parse_lines(
        make_export_lines(spark, [format_csv_line(record(time=large_field))])
    )
    assert (
        parsed_df.select(*csv_export.typed_record_columns()).first().time_purchase
        == large_field
    )


def test_export_lines_round_trip_through_files(spark, tmp_path):
    original = [
        (-3, "a,b/ç.csv", ""),
        (9, "", "x\ry,"),
        (10, "", "z\r"),
        (11, "a+b%20", "\ufeff1,2"),
    ]
    origins = csv_export.write_csv_files(
        table(spark, "export_lines", original), str(tmp_path / "export")
    )
    assert (
        to_sorted_rows(
            csv_export.read_with_origins(spark, str(tmp_path / "export"), origins)
        )
        == original
    )


def test_write_preserves_lines_and_splits_files_by_source_and_line_limit(
    spark, tmp_path
):
    original = [(3 * i, "long.csv", f'{i},"x"') for i in range(12)] + [
        (4, "short.csv", HEADER)
    ]
    export_dir = tmp_path / "export"
    origins = csv_export.write_csv_files(
        table(spark, "export_lines", original[::-1]), str(export_dir), lines_per_file=5
    )
    lines_by_file = [
        part.read_text(encoding="utf-8-sig").splitlines()
        for part in sorted(export_dir.glob("*/part-*"))
    ]
    lines = [line for _, _, line in original]
    assert lines_by_file == [lines[:5], lines[5:10], lines[10:12], [HEADER]]
    assert to_sorted_rows(
        csv_export.read_with_origins(spark, str(export_dir), origins)
    ) == sorted(original)


def test_line_ids_follow_file_order_across_input_partitions(spark, tmp_path):
    expected = [f"line {i}" if i % 7 else "" for i in range(1, 901)]
    (tmp_path / "a.csv").write_bytes("\r\n".join(expected[:100]).encode())
    (tmp_path / "b.csv").write_text("\n".join(expected[100:800]) + "\n")
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress("\n".join(expected[800:]).encode())
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines_df = csv_export.read_csv_files(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert to_sorted_rows(lines_df, "line_id", "line_text") == list(
        enumerate(expected, start=1)
    )


def test_bronze_quarantines_bad_lines_reports_quality_and_is_idempotent(
    spark, tmp_path
):
    valid_line = format_csv_line(record(gmv=None))
    layer = Layer(spark, str(tmp_path))
    for _ in range(2):
        with layer.publish() as out:
            build_bronze(
                make_export_lines(
                    spark,
                    [
                        HEADER,
                        valid_line,
                        valid_line,
                        "junk",
                        "",
                        format_csv_line(record(tickets="dois")),
                    ],
                ),
                out,
            )
    bronze = layer.current()
    assert to_sorted_rows(read_purchases(bronze)) == [
        (1, *record(gmv=None)),
        (2, *record(gmv=None)),
    ]
    assert to_sorted_rows(read_quarantine(bronze), "line_id", "reason") == [
        (3, "bad_shape"),
        (5, "bad_number"),
    ]
    (integrity,) = bronze.notes["integrity"]
    assert (
        integrity["row_count"],
        integrity["repeated_records"],
        integrity["first_date"],
    ) == (2, 1, "2021-01-04")
    assert [c["column_name"] for c in bronze.notes["columns"] if c["null_count"]] == [
        "gmv_success"
    ]
