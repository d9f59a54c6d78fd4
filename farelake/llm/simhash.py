"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance d if and only if some variant is within d / 2 (rounded up) of both. Each
fingerprint is therefore expanded into its variants (2,081 for d = 4), which are shuffled and matched to form edges.

Each variant is assigned to a cell (hash bucket) by XOR-folding its 64 bits. The fold is linear, so one fingerprint's
variants map to only a few cells (79 of 4,096). Variants in the same cell are shuffled as a single row and expanded
afterwards. Near-duplicates are spread across cells, and the number of fingerprints sharing a variant is bounded by
the size of the Hamming ball.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, nullif, struct

from farelake.llm.components import connected_components, replace_with_root
from farelake.llm.texts import (
    DOC_KEY_COLUMNS,
    MAX_DOC_ID,
    annotate_documents,
    join_findings,
    build_doc_key,
)
from farelake.operators.lookups import salted_join, unique_column_name
from farelake.sources.scratch import materialize

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 4, 4, 42

_FEWEST_CELL_BITS = 12
_VARIANTS_AT_A_TIME = 2**19
_HASHES_AT_A_TIME = 2**16


def fingerprint(data: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash: the bitwise majority of its word shingle hashes."""
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_A_TIME):
        bits = np.unpackbits(hashes[start : start + _HASHES_AT_A_TIME].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def with_fingerprint(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_column: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column. Texts shorter than a shingle form one shingle; texts with no words hash to zero."""
    return annotate_documents(
        docs,
        text_column,
        "fingerprint long",
        lambda: lambda data: (fingerprint(data, shingle_words),),
    )


class HammingBall:
    """Bit-flip masks within a radius of ``ceil(max_distance / 2)``, grouped by the XOR offset they apply to a cell."""

    def __init__(self, max_distance: int, fingerprint_count: int):
        self.max_distance = max_distance
        bit_combinations = (
            bits
            for size in range((max_distance + 1) // 2 + 1)
            for bits in combinations(range(64), size)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        # Scale the number of cells with the fingerprint count so that each cell's variants fit in memory.
        self.cell_bits = max(
            _FEWEST_CELL_BITS,
            (fingerprint_count * len(masks) // _VARIANTS_AT_A_TIME).bit_length(),
        )
        self.flips = masks[np.argsort(self.cell(masks), kind="stable")]
        self.moves, self.starts, self.sizes = np.unique(
            self.cell(self.flips), return_index=True, return_counts=True
        )

    def cell(self, values: np.ndarray) -> np.ndarray:
        """XOR-fold unsigned 64-bit values into cell ids of ``cell_bits`` bits."""
        shifted = [values >> np.uint64(shift) for shift in range(0, 64, self.cell_bits)]
        return (
            np.bitwise_xor.reduce(shifted) & np.uint64(2**self.cell_bits - 1)
        ).view(np.int64)

    def emit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row per fingerprint for each cell that contains any of its variants."""
        chunk_size = max(_VARIANTS_AT_A_TIME // len(self.moves), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                fingerprints = batch["fingerprint"][
                    start : start + chunk_size
                ].to_numpy()
                cells = self.cell(fingerprints.view(np.uint64))[:, None] ^ self.moves
                yield pa.record_batch(
                    [cells.ravel(), fingerprints.repeat(len(self.moves))],
                    names=["cell", "fingerprint"],
                )

    def collide(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield edges between fingerprints that share a variant. Input rows must be sorted by cell."""
        flush_threshold = _VARIANTS_AT_A_TIME * len(self.moves) // len(self.flips)
        cells = fingerprints = np.empty(0, np.int64)
        for batch in batches:
            cells = np.append(cells, batch["cell"])
            fingerprints = np.append(fingerprints, batch["fingerprint"])
            if len(cells) >= flush_threshold and (
                last_cell_start := np.searchsorted(cells, cells[-1])
            ):
                yield self._links(
                    cells[:last_cell_start],
                    fingerprints[:last_cell_start].view(np.uint64),
                )
                cells = cells[last_cell_start:]
                fingerprints = fingerprints[last_cell_start:]
        yield self._links(cells, fingerprints.view(np.uint64))

    def _links(self, cells: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
        mask_groups = np.searchsorted(self.moves, cells ^ self.cell(fingerprints))
        sizes = self.sizes[mask_groups]
        masks = self.flips[
            np.arange(sizes.sum())
            + (self.starts[mask_groups] - sizes.cumsum() + sizes).repeat(sizes)
        ]
        variants = fingerprints.repeat(sizes) ^ masks
        sorted_variants = np.sort(variants)
        duplicates = np.unique(
            sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
        )
        pairs = np.empty((0, 2), np.uint64)
        if len(duplicates):
            is_collision = (
                duplicates[np.searchsorted(duplicates, variants) % len(duplicates)]
                == variants
            )
            pairs = self._verified_pairs(variants[is_collision], masks[is_collision])
        forest = np.array(
            list(_spanning_forest(pairs.view(np.int64).tolist())), np.int64
        ).reshape(-1, 2)
        return pa.record_batch(list(forest.T), names=["a", "b"])

    def _verified_pairs(self, variants: np.ndarray, masks: np.ndarray) -> np.ndarray:
        """Pair each fingerprint sharing a variant with the one nearest that variant, if within ``max_distance``.

        If the variant is the midpoint of any matching pair, the nearest fingerprint is in range of all the others.
        """
        order = np.lexsort((masks, np.bitwise_count(masks), variants))
        variants, fingerprints = variants[order], (variants ^ masks)[order]
        nearest = fingerprints[np.searchsorted(variants, variants)]
        distances = np.bitwise_count(fingerprints ^ nearest)
        pairs = np.column_stack([fingerprints, nearest])[
            (distances > 0) & (distances <= self.max_distance)
        ]
        return np.unique(np.sort(pairs, axis=1), axis=0)


def _spanning_forest(pairs: list[list[int]]) -> Iterator[list[int]]:
    """Yield the edges of a spanning forest, using union-find to skip pairs that are already connected."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for pair in pairs:
        root_a, root_b = map(find_root, pair)
        if root_a != root_b:
            parents[root_b] = root_a
            yield pair


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges ``(a, b)`` for a DataFrame of distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    ball = HammingBall(max_distance, fingerprints.count())
    cells_df = fingerprints.select("fingerprint").mapInArrow(
        ball.emit, "cell long, fingerprint long"
    )
    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(ball.collide, "a long, b long")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each document.

    Fingerprints that differ in at most ``max_distance`` bits are connected, and ``component_id`` is the smallest id
    in the connected component. Null and empty texts have a zero fingerprint and are matched like any other.
    Duplicate rows are preserved, and a component with only null ids has a null ``component_id``.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "A shingle has at least one word, and a distance is not negative"
        )
    keyed_df = docs.select(
        *build_doc_key(id_column, text_column), col(text_column).alias("text")
    )
    fingerprints_df = materialize(
        with_fingerprint(keyed_df, shingle_words).drop("text")
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
        )
    )
    roots_df = connected_components(find_fingerprint_edges(distinct_df, max_distance))
    labelled_df = materialize(
        replace_with_root(
            distinct_df.withColumn("group", col("fingerprint")), "group", roots_df
        )
    )
    first_docs_df = labelled_df.groupBy("group").agg(F.min("first").alias("first"))
    components_df = salted_join(
        labelled_df.drop("first"), first_docs_df, ["group"], "fingerprint"
    ).drop("group")
    return salted_join(fingerprints_df, components_df, ["fingerprint"], "id").select(
        nullif("id", lit(MAX_DOC_ID)).alias("doc_id"),
        "text_hash",
        "fingerprint",
        nullif("first.id", lit(MAX_DOC_ID)).alias("component_id"),
        (col("first") == struct(*DOC_KEY_COLUMNS)).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, deduplicated to a single row."""
    groups_df = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_column, text_column
    )
    keys = [coalesce("doc_id", lit(MAX_DOC_ID)).alias("id"), "text_hash"]
    duplicate_keys_df = materialize(
        groups_df.groupBy(*keys)
        .agg(count_if("is_first").alias("firsts"))
        .filter("firsts != 1")
    )
    flagged_df, count_column = join_findings(
        docs, duplicate_keys_df, id_column, text_column
    )
    deduplicated_df = flagged_df.filter(col(count_column).isNull())
    if not duplicate_keys_df.filter("firsts > 1").isEmpty():
        key_column = unique_column_name(flagged_df, "identity")
        repeated_df = flagged_df.filter(col(count_column) > 1).withColumn(
            key_column, struct(*build_doc_key(id_column, text_column))
        )
        deduplicated_df = deduplicated_df.union(
            repeated_df.dropDuplicates([key_column]).drop(key_column)
        )
    return deduplicated_df.drop(count_column)
