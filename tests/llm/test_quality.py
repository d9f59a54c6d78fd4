from farelake.llm import quality_classifier, quality_rules
from farelake.sources.tables import create_literal_df
from tests.llm.corpus import make_documents, collect_sorted, prose


def junk(seed):
    """Return synthetic low-quality text that is all uppercase and dense with symbols."""
    return prose(seed).upper().replace(" ", " $$! ").rstrip(".")


def test_quality_metrics_match_hand_computed_example(spark):
    text = "a b c d e f g h\n\n\na b c d e f g h\né #<"
    (row,) = quality_rules.assess_quality(make_documents(spark, [text])).collect()
    assert (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
    ) == (18, 19, 2, 1, 16)
    assert row.base_failed and not row.kept


def test_keeps_document_with_one_negative_vote_and_rejects_those_with_many(spark):
    texts = [prose(0).rstrip("."), *map(prose, range(1, 60)), *map(junk, range(20))]
    rows = collect_sorted(quality_rules.assess_quality(make_documents(spark, texts)))
    assert -1 in rows[0].votes and not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * 60 + [False] * 20


def test_classifier_generalises_to_unlabelled_documents(spark):
    docs = make_documents(
        spark, [prose(seed) if seed % 2 else junk(seed) for seed in range(200)]
    )
    labels = create_literal_df(
        spark, [(seed, seed % 2) for seed in range(120)], "doc_id long, quality int"
    )
    rows = collect_sorted(
        quality_classifier.score_quality(
            docs, quality_classifier.fit_quality_model(docs, labels)
        )
    )
    assert [row.score >= 0.7 for row in rows[120:]] == [False, True] * 40
