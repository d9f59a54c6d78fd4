import corpus_pipeline
from farelake.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_SCHEMA,
    make_edge_case_documents,
    make_benchmark,
    prose,
)


def test_pipeline_drops_documents_targeted_by_each_stage_and_keeps_clean_ones(
    spark, tmp_path
):
    injected_texts = {
        20: prose(20, 240),
        21: prose(20, 240),
        22: prose(20, 240).replace(". ", ".\n"),
        23: f"{prose(23)} {prose(99, 12)}",
        24: f"{prose(24)}\n{prose(20, 240)}",
        25: "too short",
    }
    injected_df = create_literal_df(
        spark, [(*row, *[None] * 5) for row in injected_texts.items()], EDGE_CASE_SCHEMA
    )
    make_edge_case_documents(spark).union(injected_df).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_benchmark(spark, [prose(99, 30), None]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(str(row.doc_id) for row in rows) == [
        "20",
        "24",
        "7",
        "7",
        "9",
        "None",
    ]
    assert all(row.round_trips for row in rows)
    token_counts = {row.doc_id: row.n_tokens for row in rows}
    assert 0 < token_counts[24] < token_counts[20]
