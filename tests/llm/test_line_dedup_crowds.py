"""Tests for line deduplication on large LSH buckets of similar lines. All texts and edits are synthetic."""

import random
import re

from farelake.llm import line_dedup
from farelake.sources.tables import create_literal_df
from tests.llm.corpus import prose, brute_force_components
from tests.plan_checks import recorded_plans


def shingle_sets(lines):
    return [{line[i : i + 8] for i in range(max(len(line) - 7, 1))} for line in lines]


def get_candidate_pairs(spark, lines, buckets, roots=()):
    """Return the candidate pairs that still need verification when no line matches its bucket's centre."""
    rows = [
        (bucket, len(nodes), node, -1)
        for bucket, nodes in enumerate(buckets)
        for node in nodes
    ]
    members_df = create_literal_df(
        spark, rows, "bucket long, size long, node long, centre long"
    )
    roots_df = create_literal_df(spark, [(-1, -1), *roots], "node long, root long")
    lines_df = create_literal_df(spark, enumerate(lines), "node long, line string")
    return [
        tuple(row)
        for row in line_dedup._find_unresolved_pairs(
            members_df, roots_df, lines_df, line_dedup.MinHashConfig()
        ).collect()
    ]


def test_shared_passage_does_not_produce_quadratic_candidate_pairs(spark):
    lines = [f"{prose(0, 200)} {prose(seed, 28)}" for seed in range(1, 201)]
    assert len(get_candidate_pairs(spark, lines, [range(len(lines))])) <= len(lines)


def test_large_bucket_components_match_brute_force(spark):
    rng = random.Random(3)
    replacement_words = prose(1, 6).split()

    def make_edited_line():
        words = prose(0, 60).split()
        for _ in range(rng.randint(2, 7)):
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 3)] = rng.sample(
                replacement_words, rng.randint(0, 1)
            )
        return " ".join(words[: rng.choice([30, 45, 60, 60, 60])])

    lines = sorted(
        {make_edited_line() for _ in range(240)}
        | {f"{prose(0, 60)} {prose(size, size)}" for size in range(3, 30)}
    )
    rng.shuffle(lines)
    shingles = shingle_sets(lines)
    buckets = [
        range(120),
        range(90, len(lines) - 10),
        range(len(lines) - 30, len(lines)),
    ]

    def is_match(a, b):
        same_bucket = any(a in nodes and b in nodes for nodes in buckets)
        return (
            same_bucket
            and len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8
        )

    initial_roots = brute_force_components(
        len(lines), lambda a, b: a % 3 == b % 3 == 0 and is_match(a, b)
    )
    pairs = set(get_candidate_pairs(spark, lines, buckets, enumerate(initial_roots)))
    actual_roots = brute_force_components(
        len(lines),
        lambda a, b: initial_roots[a] == initial_roots[b]
        or ((b, a) in pairs and is_match(a, b)),
    )
    assert actual_roots == brute_force_components(len(lines), is_match)
    assert 20 < len(set(actual_roots)) < len(set(initial_roots)) - 20
    assert all(any(a in nodes and b in nodes for nodes in buckets) for a, b in pairs)


def count_exploded_rows(spark, action):
    """Run an action and return its result and the total output row count of its Generate (explode) nodes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_count = 0
    with recorded_plans(spark) as plans:
        result = action()
    last_execution_id = status_store.executionsList().last().executionId()
    for execution_id in range(last_execution_id, last_execution_id - len(plans), -1):
        nodes = status_store.planGraph(execution_id).allNodes()
        metrics_text = status_store.executionMetrics(execution_id).mkString("\n")
        counts = dict(re.findall(r"(?m)^(\d+) -> ([\d,]+)$", metrics_text))
        for node in map(nodes.apply, range(nodes.size())):
            if node.name() == "Generate" and node.metrics().nonEmpty():
                row_count += int(
                    counts.get(str(node.metrics().head().accumulatorId()), "0").replace(
                        ",", ""
                    )
                )
    return result, row_count


def test_large_bucket_explodes_rows_per_shared_edit_not_per_changed_shingle(spark):
    lines = [f"{prose(0, 200)} {prose(1 + i // 2, 40)} {i}" for i in range(100)]
    pairs, row_count = count_exploded_rows(
        spark, lambda: get_candidate_pairs(spark, lines, [range(len(lines))])
    )
    assert set(pairs) == {(i, i + 1) for i in range(0, len(lines), 2)}
    # Exclude the one row per shingle needed to compute the bucket's consensus text.
    assert 0 < row_count - sum(map(len, shingle_sets(lines))) < 30 * len(lines)


def test_matches_lines_that_share_only_deletions(spark):
    rng = random.Random(5)
    passages = [prose(seed, 9) for seed in range(24)]
    deletions = [rng.sample(range(len(passages)), 8) for _ in range(45)]
    deletions = [
        deleted_indices[: rng.randint(5, 8)]
        for deleted_indices in deletions
        for _ in range(3)
    ]
    lines = sorted(
        {
            " ".join(
                text for i, text in enumerate(passages) if i not in deleted_indices
            )
            for deleted_indices in deletions
        }
    )
    shingles = shingle_sets(lines)
    pairs = set(get_candidate_pairs(spark, lines, [range(len(lines))]))

    def is_match(a, b):
        return len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]) >= 0.8

    actual_roots = brute_force_components(
        len(lines), lambda a, b: (b, a) in pairs and is_match(a, b)
    )
    assert actual_roots == brute_force_components(len(lines), is_match)
    assert 20 < len(set(actual_roots)) < len(lines) - 20
