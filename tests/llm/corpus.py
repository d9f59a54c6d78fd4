"""Small synthetic corpora for tests."""

import random
from string import ascii_lowercase

from farelake.sources.tables import create_literal_df

EDGE_CASE_TEXTS = [None, "", " \n\t", "﻿naïve 😀 İstanbul", "x" * 50_000]
EDGE_CASE_SCHEMA = "doc_id long, text string, id string, row string, text_hash string, _salt string, score string"


def prose(seed, words=60):
    """Generate one line of random sentences. Different seeds produce dissimilar text."""
    rng = random.Random(seed)

    def generate_word(position):
        if position % 3 == 0:
            return rng.choice(["the", "of", "and", "to", "in", "with", "for"])
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8))) + "." * (
            position % 12 == 11
        )

    return " ".join(map(generate_word, range(words)))


def make_documents(spark, texts):
    return create_literal_df(spark, enumerate(texts), "doc_id long, text string")


def make_benchmark(spark, texts):
    return create_literal_df(spark, enumerate(texts), "item_id long, text string")


def make_edge_case_documents(spark):
    """Create documents that cover edge cases.

    Includes unusual texts, a duplicate row, a duplicate ID, a null ID, a long text and column names
    that collide with internal helper columns.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, prose(1)),
        (7, prose(1)),
        (7, prose(2)),
        (None, prose(3)),
        (9, prose(4, 6000)),
    ]
    return create_literal_df(
        spark, [(*row, "a", None, "c", "d", "e") for row in rows], EDGE_CASE_SCHEMA
    )


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)


def brute_force_components(num_nodes, has_edge):
    """Label each node with the smallest node ID in its connected component by checking all pairs."""
    labels = list(range(num_nodes))
    for a in range(num_nodes):
        for b in range(a):
            if labels[a] != labels[b] and has_edge(a, b):
                min_label, max_label = sorted((labels[a], labels[b]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
