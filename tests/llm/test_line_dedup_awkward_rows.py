from farelake.llm import line_dedup
from farelake.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_SCHEMA, make_edge_case_documents, prose


def test_drops_only_duplicate_lines_and_fully_duplicated_documents(spark):
    docs = make_edge_case_documents(spark)
    null_fields = (None,) * 5
    duplicate_rows = [
        (20, f" {prose(1)}\r\n", *null_fields),
        (21, f"new\n\n{prose(2)}\n\nnew", *null_fields),
    ]
    deduplicated_df = line_dedup.drop_duplicate_lines(
        docs.union(create_literal_df(spark, duplicate_rows, EDGE_CASE_SCHEMA))
    )
    expected = [*map(tuple, docs.collect()), (21, "new\n\n", *null_fields)]
    assert deduplicated_df.columns == docs.columns
    assert sorted(map(tuple, deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
