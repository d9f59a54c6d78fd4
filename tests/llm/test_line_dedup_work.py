"""Tests that MinHash signature computation and pair verification avoid redundant work. All lines are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, encode, lit, shiftright, xxhash64

from farelake.llm import line_dedup
from farelake.llm.texts import build_doc_key
from farelake.sources.tables import create_literal_df
from tests.llm.corpus import make_documents, prose
from tests.llm.test_line_dedup_crowds import count_exploded_rows, shingle_sets
from tests.llm.test_line_dedup_verification import FailOnLineSimilarity


def buckets(spark, lines, similarity=line_dedup.MinHashConfig()):
    docs = make_documents(spark, lines).select(*build_doc_key(), "text")
    return dict(
        line_dedup._compute_lsh_buckets(line_dedup._explode_lines(docs), similarity)
        .select("id", "buckets")
        .collect()
    )


def get_verified_pairs(spark, lines, similarity=line_dedup.MinHashConfig()):
    lines_df = create_literal_df(spark, enumerate(lines), "node long, line string")
    pairs_df = create_literal_df(
        spark, [(a, b) for b in range(len(lines)) for a in range(b)], "a long, b long"
    )
    return set(
        map(tuple, line_dedup._verify_pairs(pairs_df, lines_df, similarity).collect())
    )


@pytest.mark.parametrize(
    "similarity", [line_dedup.MinHashConfig(), line_dedup.MinHashConfig(0.5, 3, 2, 3)]
)
def test_lsh_buckets_match_reference_minhash_over_all_shingles(spark, similarity):
    rng, shingle_chars, rows_per_band = (
        random.Random(1),
        similarity.shingle_chars,
        similarity.rows,
    )
    lines = [
        "".join(rng.choices("abcdé😀", k=size)) for size in [*range(1, 75), 3000]
    ] + ["la" * 90]
    shingle_rows = [
        (line_id, line[i : i + shingle_chars])
        for line_id, line in enumerate(lines)
        for i in range(max(len(line) - shingle_chars + 1, 1))
    ]
    rng, shingle_hash = random.Random(0), xxhash64(encode("shingle", "UTF-32"))
    masks = [
        rng.getrandbits(64) - 2**63 for _ in range(similarity.bands * rows_per_band)
    ]
    minhashes = [
        shiftright(F.min(shingle_hash.bitwiseXOR(mask)), 32).cast("int")
        for mask in masks
    ]
    band_hashes = [
        xxhash64(
            lit(band), *minhashes[band * rows_per_band : (band + 1) * rows_per_band]
        )
        for band in range(similarity.bands)
    ]
    expected_df = (
        create_literal_df(spark, shingle_rows, "id long, shingle string")
        .groupBy("id")
        .agg(array(*band_hashes))
    )
    assert buckets(spark, lines, similarity) == dict(expected_df.collect())


def test_leading_shingles_are_not_exploded_into_rows(spark):
    def count_rows(shingle_count):
        return count_exploded_rows(
            spark, lambda: buckets(spark, ["x" * (shingle_count + 7)])
        )[1]

    assert count_rows(16) == count_rows(32) == count_rows(33) - 1


def test_skips_shingle_set_of_longer_line_when_lengths_are_similar(spark):
    assert get_verified_pairs(
        spark, [prose(1, 10), prose(1, 10)[:-2]], FailOnLineSimilarity()
    ) == {(0, 1)}


def test_verified_pairs_match_exact_jaccard_for_repetitive_lines(spark):
    lines = [
        prose(1)[start:end] * repeats
        for start in (0, 4, 9)
        for end in (5, 47, 51, 57)
        for repeats in (1, 2, 5)
    ]
    shingles = shingle_sets(lines)
    pairs = [(a, b) for b in range(len(lines)) for a in range(b)]
    assert get_verified_pairs(spark, lines) == {
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
    }
