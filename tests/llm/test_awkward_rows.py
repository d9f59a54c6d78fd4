import pytest

from farelake.llm import (
    bpe,
    decontamination,
    licenses,
    pii,
    quality_classifier,
    quality_rules,
    secret_scan,
)
from farelake.llm.queries import load_default_vocabulary
from farelake.sources.tables import create_literal_df
from tests.llm.corpus import make_edge_case_documents, make_benchmark


def classify(docs):
    labels = create_literal_df(
        docs.sparkSession,
        [(7, 1), (4, 0), (0, None), (None, 1)],
        "doc_id long, quality int",
    )
    return quality_classifier.score_quality(
        docs, quality_classifier.fit_quality_model(docs, labels)
    )


def search(docs):
    return decontamination.find_contamination(
        docs, make_benchmark(docs.sparkSession, [None, "", "the"])
    )


def encode(docs):
    return bpe.encode(docs, load_default_vocabulary(docs.sparkSession))


RESULT_COLUMNS = {
    pii.sanitise: "pii_spans",
    secret_scan.find_secrets: "secrets",
    licenses.scan_licenses: "labels",
    quality_rules.assess_quality: "kept",
    classify: "score",
    search: "n_hit",
    encode: "token_ids",
}


@pytest.mark.parametrize("operator", RESULT_COLUMNS)
def test_returns_result_for_every_row_and_preserves_input_columns(spark, operator):
    docs = make_edge_case_documents(spark)
    result_column = RESULT_COLUMNS[operator]
    result_df = operator(docs)
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert sorted(repr(row[:6]) for row in rows) == sorted(
        repr(row[:6]) for row in docs.collect()
    )
    result_by_text = {}
    for row in rows:
        assert row[result_column] is not None
        assert (
            result_by_text.setdefault(row.text or "", row[result_column])
            == row[result_column]
        )


@pytest.mark.parametrize("operator", RESULT_COLUMNS)
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        operator(make_edge_case_documents(spark).limit(0))
        .select(RESULT_COLUMNS[operator])
        .collect()
        == []
    )
