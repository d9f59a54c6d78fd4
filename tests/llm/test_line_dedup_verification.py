from pyspark.sql.functions import col, lit, raise_error, when

from farelake.llm import line_dedup
from farelake.sources.tables import create_literal_df
from tests.llm.corpus import prose


class FailOnLineSimilarity(line_dedup.MinHashConfig):
    def shingle_set(self, line):
        error_expr = raise_error(lit("cut into shingles"))
        return when(col(line) == prose(1, 10), error_expr).otherwise(
            super().shingle_set(line)
        )


def test_length_filter_rejects_short_line_without_shingling_it(spark):
    # Synthetic cases: a fragment, repetitive lines of different lengths, and lines at and just below the threshold.
    lines = [
        prose(1),
        prose(1, 10),
        "la " * 5,
        "la " * 90,
        "abcdefghijk😀",
        "abcdefghijk",
        "abcdefghij",
    ]
    lines_df = create_literal_df(spark, enumerate(lines), "node long, line string")
    pairs_df = create_literal_df(
        spark, [(0, 1), (1, 0), (2, 3), (3, 2), (4, 5), (5, 6)], "a long, b long"
    )
    assert sorted(
        line_dedup._verify_pairs(pairs_df, lines_df, FailOnLineSimilarity()).collect()
    ) == [(2, 3), (3, 2), (4, 5)]
