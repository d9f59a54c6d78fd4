"""Benchmark decontamination: find benchmark passages in documents with Wu-Manber multi-pattern search.

Matching operates on words rather than characters, so one shift skips up to eight words. The benchmark is broadcast
in size-bounded blocks, so documents are searched without a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    from_json,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from farelake.llm.arrays import bind_once, prefix_scan
from farelake.llm.texts import (
    DOC_KEY_COLUMNS,
    annotate_documents,
    join_findings,
    build_doc_key,
    pack_rows,
    text_or_empty,
)
from farelake.sources.scratch import materialize_as_parquet

WINDOW_WORDS = 10
# The index for a block of benchmark text uses about 150 times the block's size in memory in each Python worker.
BLOCK_BYTES = 2**21

BenchmarkItem = tuple[str | None, str]
Words = tuple[bytes, ...]

_HITS_SCHEMA = "hit_spans array<struct<start:int,end:int>>, item_ids array<string>"
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def split_words(data: bytes) -> Words:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return tuple(data.translate(_WORD_TRANSLATION_TABLE).split())


class WuManber:
    """Multi-pattern matcher for word sequences. The shortest pattern limits the maximum shift."""

    def __init__(self, patterns: list[Words]):
        self.reach = min(map(len, patterns))
        self.block = min(3, (self.reach + 1) // 2)
        self.shifts: dict[Words, int] = {}
        # Key patterns by their last block and the first word of the search window to keep buckets small.
        self.buckets: dict[tuple[Words, bytes], list[Words]] = defaultdict(list)
        for shift in reversed(range(self.reach - self.block + 1)):
            self.shifts.update(
                (pattern[-shift - self.block :][: self.block], shift)
                for pattern in patterns
            )
        for pattern in patterns:
            self.buckets[pattern[-self.block :], pattern[-self.reach]].append(pattern)

    def search(self, words: Words) -> Iterator[tuple[int, Words]]:
        """Yield the exclusive end index and the pattern of every match, including overlapping ones."""
        min_length = self.reach
        block_size = self.block
        get_shift = self.shifts.get
        end = min_length
        num_words = len(words)
        max_shift = min_length - block_size + 1
        while end <= num_words:
            suffix = words[end - block_size : end]
            shift = get_shift(suffix, max_shift)
            if not shift:
                for pattern in self.buckets.get((suffix, words[end - min_length]), ()):
                    if (
                        len(pattern) <= end
                        and words[end - len(pattern) : end] == pattern
                    ):
                        yield end, pattern
            end += shift or 1


class BenchmarkIndex:
    """N-gram index of benchmark items. Short patterns get separate matchers so they do not slow down the rest."""

    def __init__(self, items: Iterable[BenchmarkItem], window: int):
        self.items_of: dict[Words, list[str | None]] = defaultdict(list)
        for item_id, text in items:
            words = split_words(text.encode())
            for pattern in {
                words[start : start + window]
                for start in range(max(len(words) - window, 0) + 1)
            } - {()}:
                self.items_of[pattern].append(item_id)
        patterns_by_length = defaultdict(list)
        for pattern in self.items_of:
            patterns_by_length[len(pattern).bit_length()].append(pattern)
        self.tables = [WuManber(patterns) for patterns in patterns_by_length.values()]

    def examine(self, data: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Return a text's word count, its merged spans of matched words and the IDs of the matching items."""
        words = split_words(data)
        matches = sorted(
            (end - len(pattern), end, pattern)
            for matcher in self.tables
            for end, pattern in matcher.search(words)
        )
        spans: list[tuple[int, int]] = []
        for start, end, _ in matches:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
            else:
                spans.append((start, end))
        item_ids = {
            item_id
            for pattern in {pattern for *_, pattern in matches}
            for item_id in self.items_of[pattern]
        }
        return len(words), spans, sorted(item_ids - {None})


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into blocks of at most ``block_bytes``. A single-item block may exceed the limit."""

    def block_id(num_blocks: int) -> Column:
        return pmod(xxhash64("item_id", "text"), lit(num_blocks))

    size_bytes = F.sum(
        octet_length("text") + coalesce(octet_length("item_id"), lit(0)) + 1
    )
    num_blocks = max(
        math.ceil((items.agg(size_bytes).first()[0] or 0) / block_bytes), 1
    )
    if num_blocks == 1:
        return [items]
    items = materialize_as_parquet(items, "benchmark")
    while True:
        block_stats = items.groupBy(block_id(num_blocks).alias("part")).agg(
            ((size_bytes > block_bytes) & (count("*") > 1)).alias("full")
        )
        block_rows = block_stats.collect()
        if not any(row.full for row in block_rows):
            return [
                items.filter(block_id(num_blocks) == row.part) for row in block_rows
            ]
        num_blocks += num_blocks // 4 + 1


def _search_block(
    docs: DataFrame, block: DataFrame, window: int, text_column: str
) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in block.collect()]
    )
    return annotate_documents(
        docs,
        text_column,
        f"n_words long, {_HITS_SCHEMA}",
        lambda: BenchmarkIndex(broadcast_items.value, window).examine,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a ``benchmark`` of ``(item_id, text)`` rows.

    An n-gram is ``window`` consecutive words of an item, or all words of a shorter item. A document word is a hit
    if it is part of a matching n-gram. The added columns are ``n_words``, ``hit_spans`` (word ranges, end exclusive),
    ``item_ids`` (distinct, sorted as strings), ``n_hit`` and ``contaminated``.

    Null and empty texts have no words, in both inputs. Duplicate items count once, items with a null ID produce hits
    but are omitted from ``item_ids``, and duplicate documents each keep their row. The corpus is scanned once per
    ``block_bytes`` of benchmark data.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    first_block, *remaining_blocks = _split_into_blocks(items, block_bytes)
    result = _search_block(docs, first_block, window, text_column)
    if remaining_blocks:
        keyed_docs = docs.select(
            *build_doc_key(id_column, text_column),
            text_or_empty(text_column).alias("text"),
        )
        result, hits_json = join_findings(
            result,
            _collect_block_hits(keyed_docs, remaining_blocks, window),
            id_column,
            text_column,
        )
        parsed_hits = from_json(hits_json, _HITS_SCHEMA)
        merged_columns = {
            name: sort_array(
                array_distinct(concat(name, coalesce(parsed_hits[name], array())))
            )
            for name in ("hit_spans", "item_ids")
        }
        result = result.withColumns(merged_columns).drop(hits_json)
    n_hit = _covered_length(col("hit_spans"))
    return result.withColumns({"n_hit": n_hit, "contaminated": size("hit_spans") > 0})


def _collect_block_hits(
    docs: DataFrame, blocks: list[DataFrame], window: int
) -> DataFrame:
    """Aggregate the hits from all blocks per document, serialized as JSON so that their size can be measured."""
    hits = None
    for block in blocks:
        block_hits = _search_block(docs, block, window, "text").filter(
            size("hit_spans") > 0
        )
        block_hits = materialize_as_parquet(
            block_hits.select(*DOC_KEY_COLUMNS, "hit_spans", "item_ids"), "hits"
        )
        hits = block_hits if hits is None else hits.union(block_hits)
    aggregates = [
        flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
    ]
    return hits.groupBy(*DOC_KEY_COLUMNS).agg(
        to_json(struct(*aggregates)).alias("hits")
    )


def _covered_length(spans: Column) -> Column:
    """Count the positions covered by sorted, possibly overlapping spans."""

    def incremental_lengths(max_ends: Column) -> Column:
        return transform(
            spans,
            lambda span, i: greatest(
                span.end - greatest(span.start, max_ends[i]), lit(0)
            ),
        )

    running_max_ends = prefix_scan(spans["end"], lambda a, b: greatest(a, b))
    return aggregate(
        bind_once(running_max_ends, incremental_lengths),
        lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that contain no benchmark n-gram, with their columns unchanged."""
    annotated_docs = find_contamination(
        pack_rows(docs, id_column, text_column), benchmark, window
    )
    return annotated_docs.filter("NOT contaminated").select("row.*")
