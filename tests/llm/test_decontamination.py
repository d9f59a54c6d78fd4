import random
import re

import pytest

from farelake.llm import decontamination
from tests.llm.corpus import EDGE_CASE_TEXTS, make_benchmark, make_documents


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 400])
def test_contamination_matches_brute_force_ngram_search(spark, block_bytes):
    rng = random.Random(1)

    def make_text(word_count):
        return " ".join(rng.choices(["a", "A,", "é"], k=word_count))

    benchmark_items = [
        *[make_text(size) for size in (5, 7, 9, 10, 11, 14, 20, 20, 25, 30, 30)],
        None,
        "?!",
        "😀",
    ]
    docs = make_documents(
        spark, [make_text(size) for size in range(80)] + EDGE_CASE_TEXTS
    )
    for row in decontamination.find_contamination(
        docs, make_benchmark(spark, benchmark_items), block_bytes=block_bytes
    ).collect():
        words = words_of(row.text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, item_words in enumerate(map(words_of, benchmark_items)):
            for ngram in filter(
                None,
                (item_words[i : i + 10] for i in range(max(len(item_words) - 9, 1))),
            ):
                for start in range(len(words)):
                    if words[start : start + len(ngram)] == ngram:
                        matched_positions.update(range(start, start + len(ngram)))
                        matched_item_ids.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(matched_positions),
            sorted(matched_item_ids),
        )
        assert row.contaminated == bool(matched_positions)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        decontamination.drop_contaminated(
            make_documents(spark, EDGE_CASE_TEXTS), make_benchmark(spark, [])
        ).count()
        == 5
    )
