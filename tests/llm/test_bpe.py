import cProfile
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import bpe
from farelake.llm.queries import load_default_vocabulary
from farelake.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def merge_by_merge(vocabulary):
    ranks = {token.encode("latin-1"): rank for token, rank in vocabulary.ranks.items()}
    encoding = tiktoken.Encoding(
        "plain", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_backtracking_encoder_matches_tiktoken(vocabulary, merge_by_merge):
    encoder = bpe.Encoder.of(vocabulary)

    @settings(max_examples=500, deadline=None, derandomize=True)
    @given(st.text("aeinrst01 .=-'\n\x1c\x85\xa0é語😀", max_size=80))
    def assert_matches_reference(text):
        assert encoder.encode(text) == merge_by_merge(text)

    assert_matches_reference()


def test_encode_decode_round_trip(spark, vocabulary, merge_by_merge):
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, prose(0, 5000), "it's <|endoftext|>  \r\n"]
    )
    for row in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect():
        assert row.token_ids == merge_by_merge(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_ids_df = create_literal_df(
        spark,
        [([0],), (None,), ([0, None],), ([-1],), ([10**6],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(token_ids_df, vocabulary).collect()] == [
        b"!",
        None,
        None,
        None,
        None,
    ]


def test_batch_encoding_matches_per_text_encoding_regardless_of_cache_state(
    vocabulary, merge_by_merge, monkeypatch
):
    # Use synthetic random text so that contractions and whitespace occur at text boundaries.
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("erstvmld0  .''\n\xa0é語😀\0", k=rng.randrange(12)))
        for _ in range(9000)
    ]
    monkeypatch.setattr(
        bpe, "_REMEMBERED_BYTES", sum(map(len, vocabulary.ranks)) + 2000
    )
    encoder = bpe.Encoder.of(vocabulary)
    for batch in (
        texts[:3000],
        ["", "-" * 129, "語" * 200, *texts[3000:]],
        texts[:3000],
        [""],
    ):
        assert encoder.encode_all(batch).to_pylist() == list(map(merge_by_merge, batch))


def test_uncached_words_are_encoded_without_per_word_python_calls(
    vocabulary, merge_by_merge
):
    encoder = bpe.Encoder.of(vocabulary)
    text = prose(0, 300_000)
    profiler = cProfile.Profile()
    assert profiler.runcall(encoder.encode, text) == merge_by_merge(text)
    assert sum(entry.callcount for entry in profiler.getstats()) < len(
        set(text.split())
    )


def test_supports_custom_pretokenization_pattern(vocabulary, merge_by_merge):
    encoder = bpe.Encoder.of(vocabulary._replace(pattern=r"\S+|\s"))
    assert encoder.encode("the naïve") == [
        *merge_by_merge("the"),
        *merge_by_merge(" "),
        *merge_by_merge("naïve"),
    ]


def test_round_trip_plan_has_one_python_eval_and_no_per_row_vocabulary_copy(
    spark, vocabulary
):
    decoded_df = bpe.decode(
        bpe.encode(make_documents(spark, ["one"]), vocabulary), vocabulary
    )
    plan = decoded_df._jdf.queryExecution().simpleString()
    assert plan.count("ArrowEvalPython") == 1 and "AS _tokens" not in plan
