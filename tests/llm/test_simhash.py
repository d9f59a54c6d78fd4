import random

import pytest
import xxhash

from farelake.llm import simhash
from farelake.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    collect_sorted,
    prose,
    brute_force_components,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        f"{prose(seed, 400)} {prose(edit, edit)}"
        for seed in range(4)
        for edit in range(8)
    ] + EDGE_CASE_TEXTS
    fingerprints = list(map(plain_fingerprint, texts))
    expected_groups = brute_force_components(
        len(texts), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    rows = collect_sorted(
        simhash.find_near_duplicate_groups(make_documents(spark, texts))
    )
    assert [(row.fingerprint % 2**64, row.component_id) for row in rows] == list(
        zip(fingerprints, expected_groups)
    )
    assert len(set(expected_groups)) < len(set(fingerprints))


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_edge_components_match_brute_force_hamming_distance(spark, distance):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    fingerprints = list(
        {
            centre ^ sum(1 << bit for bit in rng.sample(range(0, 63, 5), n))
            for centre in centres
            for n in range(7)
        }
    )
    fingerprints_df = create_literal_df(spark, zip(fingerprints), "fingerprint long")
    edges = set(
        map(
            frozenset,
            simhash.find_fingerprint_edges(fingerprints_df, distance).collect(),
        )
    )
    expected = brute_force_components(
        len(fingerprints),
        lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        <= distance,
    )
    assert (
        brute_force_components(
            len(fingerprints), lambda a, b: {fingerprints[a], fingerprints[b]} in edges
        )
        == expected
    )


def test_keeps_one_row_per_group_for_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "0",
        "3",
        "4",
        "7",
        "7",
        "9",
        "None",
    ]
