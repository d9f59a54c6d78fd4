import pytest

from corpus_pipeline import STAGES
from tests.llm.corpus import make_edge_case_documents


@pytest.mark.parametrize("stage", dict(STAGES).values())
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert (
        stage(spark, make_edge_case_documents(spark).limit(0), data_dir).collect() == []
    )
