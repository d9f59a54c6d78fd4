import random

from farelake.llm import line_dedup
from tests.llm.corpus import (
    make_documents,
    collect_sorted,
    prose,
    brute_force_components,
)


def test_keeps_first_line_of_each_brute_force_duplicate_group(spark):
    rng = random.Random(2)
    lines = [
        prose(seed, word_count)
        for seed in range(12)
        for word_count in (20, 38, 39, 40, 40)
    ] + ["é😀", "é😀", "ok"]
    rng.shuffle(lines)
    shingles = [
        {line[i : i + 8] for i in range(max(len(line) - 7, 1))} for line in lines
    ]
    roots = brute_force_components(
        len(lines),
        lambda a, b: len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        >= 0.8,
    )
    doc_starts = range(0, len(lines), 3)
    marked_df = line_dedup.mark_duplicate_lines(
        make_documents(
            spark, ["\n".join(lines[start : start + 3]) for start in doc_starts]
        )
    )
    for start, row in zip(doc_starts, collect_sorted(marked_df), strict=True):
        assert row.removed_lines == [
            offset for offset in range(3) if roots[start + offset] != start + offset
        ]
        assert row.deduplicated_text == "\n".join(
            lines[i] for i in range(start, start + 3) if roots[i] == i
        )
