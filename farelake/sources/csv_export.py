"""Read, write and parse the booking system's CSV export, which has one record per line.

Files are read as numbered lines and then parsed. Spark's CSV reader alone would guess at malformed
quoting and lose the row position, which first-seen dictionary encoding and the quarantine need.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    format_string,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nanvl,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from farelake.operators.lookups import Lookup
from farelake.operators.ordering import with_position, with_running_totals
from farelake.sources.schemas import (
    AMOUNT_COLUMN,
    RECORD_COLUMNS,
    SCHEMAS,
    TICKET_COUNT_COLUMN,
)
from farelake.sources.scratch import materialize

EMPTY, HEADER, BAD_SHAPE, BAD_NUMBER, ACCEPTED = VERDICTS = (
    "empty",
    "header",
    "bad_shape",
    "bad_number",
    "accepted",
)

LINES_PER_FILE = 500_000

_BYTE_ORDER_MARK = "\ufeff"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_AMOUNT_PATTERN = r"\A(?:NaN|[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of plain CSV files as ``(line_id, file_name, line_text)``.

    Lines are numbered from 1 across files in path order. Large files are read as parallel splits,
    each offset by the number of lines in the preceding splits. Lines end with LF or CRLF; any other
    carriage return is kept as text.
    """
    split_key = ["file_name", "piece_start"]
    line = col("value")
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("piece_start"),
            monotonically_increasing_id().alias("read_id"),
            when(line.endswith("\r"), left(line, length(line) - 1))
            .otherwise(line)
            .alias("line_text"),
        )
    )
    splits_df = lines_df.groupBy(*split_key).agg(
        count("*").alias("line_count"), F.max("read_id").alias("last_id")
    )
    offsets_df = with_running_totals(
        splits_df, split_key, {"last_line": "line_count"}
    ).select(*split_key, (col("last_line") - col("last_id")).alias("offset"))
    joined_df = Lookup.of(offsets_df, split_key).attach(lines_df, spread_by="read_id")
    return joined_df.select(
        (col("read_id") + col("offset")).alias("line_id"), "file_name", "line_text"
    )


def write_csv_files(
    lines_df: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE
) -> DataFrame:
    """Write lines back to plain CSV files by source file, splitting long files into several parts.

    Lines are written unchanged. Returns their original IDs and file names for ``read_with_origins``.
    """
    numbered_df = with_position(lines_df, ["file_name", "line_id"]).withColumn(
        "line_number", col("position") + 1
    )
    first_line = F.min("line_number").over(
        Window.partitionBy("file_name", expr(f"position div {lines_per_file}"))
    )
    # Readers strip one leading byte order mark, so prepend one to each file to keep its first line intact.
    text = concat(
        when(col("line_number") == first_line, _BYTE_ORDER_MARK).otherwise(""),
        "line_text",
    )
    parts_df = numbered_df.select(
        format_string("%019d", first_line).alias("part"),
        "line_number",
        text.alias("text"),
    )
    sorted_df = parts_df.sortWithinPartitions("part", "line_number").drop("line_number")
    sorted_df.write.partitionBy("part").text(path, lineSep="\r\n")
    return numbered_df.select("line_number", "line_id", "file_name")


def read_with_origins(spark: SparkSession, path: str, origins: DataFrame) -> DataFrame:
    """Read files written by ``write_csv_files``, restoring the line IDs and file names it returned."""
    lines_df = read_csv_files(spark, path).select(
        col("line_id").alias("line_number"), "line_text"
    )
    return lines_df.join(origins, "line_number").select(*SCHEMAS["export_lines"].names)


def _split_fields(text: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    simple_split = when(~text.contains('"'), split(text, ","))
    return simple_split.when(text.rlike(_LINE_PATTERN), transform(raw_fields, unquote))


def _get_field(name: str) -> Column:
    return nullif(get("fields", RECORD_COLUMNS.index(name)), lit(""))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's string ``fields`` and its parse status, ``verdict``."""
    text = col("line_text")
    amount = _get_field(AMOUNT_COLUMN)
    tickets = _get_field(TICKET_COUNT_COLUMN)
    overflows = tickets.isNotNull() & tickets.try_cast("bigint").isNull()
    verdict = (
        when(text == "", EMPTY)
        .when(col("fields") == lit(list(RECORD_COLUMNS)), HEADER)
        .when(~array_size("fields").eqNullSafe(len(RECORD_COLUMNS)), BAD_SHAPE)
        .when(
            ~amount.rlike(_AMOUNT_PATTERN)
            | ~tickets.rlike(_INTEGER_PATTERN)
            | overflows,
            BAD_NUMBER,
        )
        .otherwise(ACCEPTED)
    )
    # The generator blocks predicate pushdown, so each line is split only once however its verdict is used.
    return lines_df.withColumn(
        "fields", explode(array(_split_fields(text)))
    ).withColumn("verdict", verdict)


def is_malformed() -> Column:
    """Return a predicate for data lines that could not be parsed into a record."""
    return col("verdict").isin(BAD_SHAPE, BAD_NUMBER)


def typed_record_columns() -> list[Column]:
    """Return columns that cast a parsed line to the purchase schema.

    Record fields are all null unless the line was accepted. Empty fields and NaN amounts become
    null; other text is unchanged.
    """
    schema = SCHEMAS["purchases"]
    is_accepted = col("verdict") == ACCEPTED
    typed = {
        name: when(is_accepted, _get_field(name).try_cast(schema[name].dataType))
        for name in RECORD_COLUMNS
    }
    typed[AMOUNT_COLUMN] = nanvl(typed[AMOUNT_COLUMN], lit(None))
    return [
        col("line_id").alias("source_row"),
        *[value.alias(name) for name, value in typed.items()],
    ]


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's line counts by verdict and the ID of its first malformed line."""
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *[
            count_if(col("verdict") == verdict).alias(f"{verdict}_lines")
            for verdict in VERDICTS
        ],
        F.min(when(is_malformed(), col("line_id"))).alias("first_bad_line_id"),
    )
