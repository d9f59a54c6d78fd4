"""Fuzzy line deduplication with MinHash LSH over character shingles. Uses only DataFrame functions.

1. Compute a MinHash signature for each line and split it into bands. Exact duplicates are reduced to one
   representative for the remaining steps.
2. Lines with an identical band share an LSH bucket. Verify each line against its bucket's centre and group it with
   the highest-centrality centre it matches. This resolves clusters of near-duplicates with linear work.
3. For buckets that still contain several groups, ``bucket_pairs`` generates the candidate pairs that could merge
   them, so no edge is missed. In a hot bucket, lines are paired only if they share a rare edit.
4. Run union-find on the edges from both steps and keep the first line of each connected component.

Only signatures and the lines in shared buckets are shuffled, not the corpus. Spark keeps metadata for every task in
memory, so the many narrow intermediate tables are coalesced to ``num_partitions``, which is derived from the line
count, rather than running one task per shuffle partition.
"""

import random
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farelake.concurrency import compute_num_partitions
from farelake.llm.arrays import WIDE_BYTES, bind_once, encode_fixed_width
from farelake.llm.bucket_pairs import (
    is_hot_bucket,
    find_candidates_by_bitmap,
    find_candidates_by_edits,
    filter_multi_component_buckets,
)
from farelake.llm.components import connected_components, replace_with_root
from farelake.llm.texts import (
    DOC_KEY_COLUMNS,
    join_findings,
    build_doc_key,
    pack_rows,
    text_or_empty,
    expand_struct,
)
from farelake.operators.lookups import Lookup
from farelake.sources.scratch import materialize, materialize_as_parquet

_LINE_KEY_COLUMNS = (*DOC_KEY_COLUMNS, "line_no")
# Two independent hashes identify a line's content; a single hash would collide across trillions of lines.
_CONTENT_HASH_COLUMNS = ("content_a", "content_b")
_WHITESPACE = " \t\r\x0b\x0c"
_SHINGLES_PER_ROW = 16
# Sentinel value. A shingle hash is no more likely to collide with it than with another shingle's hash.
_SEPARATOR = 2**63 - 1
_FEWEST_LINES_PER_TASK = 20_000
_MOST_LINES_PER_TASK = 250_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    Two lines with Jaccard similarity s share a bucket with probability 1 - (1 - s ** rows) ** bands.
    With the defaults, this is 0.995 at the threshold and 0.99998 at s = 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    rows: int = 4

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "The threshold lies above 0 and up to 1, and all sizes are positive"
            )

    def last_start(self, encoded_line: Column) -> Column:
        """Return the 1-based byte position of the last shingle in a fixed-width line. A short line is one shingle."""
        return greatest(
            length(encoded_line) - WIDE_BYTES * self.shingle_chars + 1, lit(1)
        )

    def shingle(self, encoded_line: Column, start: Column) -> Column:
        """Return the 64-bit hash of the shingle at byte position ``start``."""
        return xxhash64(substring(encoded_line, start, WIDE_BYTES * self.shingle_chars))

    def shingles(self, line_column: str) -> Column:
        """Return the hashes of all shingles in a line, including duplicates."""

        def hash_shingles(encoded_line: Column) -> Column:
            starts = sequence(lit(1), self.last_start(encoded_line), lit(WIDE_BYTES))
            return transform(starts, lambda start: self.shingle(encoded_line, start))

        return bind_once(encode_fixed_width(col(line_column)), hash_shingles)

    def shingle_set(self, line_column: str) -> Column:
        """Return the distinct shingle hashes of a line. Set operations are much cheaper on integers than on strings."""
        return array_distinct(self.shingles(line_column))


def _trim_line(line: Column) -> Column:
    """Strip leading and trailing whitespace. Trimming scans the whole line, so check both ends first."""
    needs_trim = reduce(
        or_, [line.startswith(char) | line.endswith(char) for char in _WHITESPACE]
    )
    return when(needs_trim, btrim(line, lit(_WHITESPACE))).otherwise(line)


def _explode_lines(docs: DataFrame) -> DataFrame:
    exploded = docs.select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = exploded.withColumn("line", _trim_line(col("line"))).filter(
        col("line") != ""
    )
    return lines.withColumns(
        {
            name: xxhash64(lit(seed), "line")
            for seed, name in enumerate(_CONTENT_HASH_COLUMNS)
        }
    )


def _compute_lsh_buckets(lines: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each line's LSH ``buckets`` and assign it a unique ``node`` ID.

    Higher-order array functions are interpreted, so shingles are exploded into rows of a few each instead. These run
    through codegen into a map-side aggregate that keeps the minimum for each permutation (XOR with a random mask).

    Finding a new minimum causes a costly branch misprediction. To reduce these, the minima of a line's first shingles
    are computed once, in ``opening``, and used as the initial values for every row.
    """
    encoded_line = col("wide")
    hash_columns = [f"hash_{i}" for i in range(_SHINGLES_PER_ROW)]
    rng = random.Random(0)
    stride = WIDE_BYTES * _SHINGLES_PER_ROW
    masks = [
        (rng.getrandbits(64) - 2**63) >> 32 for _ in range(config.bands * config.rows)
    ]
    permutations = [
        ", ".join(f"{name} ^ {mask}" for name in hash_columns) for mask in masks
    ]

    def build_hash_columns(start_expr: str) -> dict[str, Column]:
        starts = [
            expr(f"least({start_expr} + {WIDE_BYTES * i}, last)")
            for i in range(_SHINGLES_PER_ROW)
        ]
        # Keeping only the upper 32 bits preserves the hash order and halves the shuffle size.
        return dict(
            zip(
                hash_columns,
                [
                    shiftright(config.shingle(encoded_line, start), 32).cast("int")
                    for start in starts
                ],
            )
        )

    # Make the column non-nullable so that hashing skips null checks.
    encoded = lines.withColumn(
        "wide", coalesce(encode_fixed_width(col("line")), lit(b""))
    )
    encoded = encoded.withColumn("last", config.last_start(encoded_line))
    # Repeat each expression so that subexpression elimination gives it its own method; one for all is too large to compile.
    initial_minima = array(
        *[expr(f"least({permuted}) | least({permuted})") for permuted in permutations]
    )
    initialised = encoded.withColumns(build_hash_columns("1")).withColumn(
        "opening", initial_minima
    )
    chunks = initialised.withColumn(
        "start", expr(f"explode(sequence(least({1 + stride}, last), last, {stride}))")
    )
    minhashes = (
        expr(f"min(least(opening[{i}], {permuted}))")
        for i, permuted in enumerate(permutations)
    )
    band_hashes = [
        xxhash64(lit(band), *islice(minhashes, config.rows))
        for band in range(config.bands)
    ]
    hashed = chunks.withColumns(build_hash_columns("start"))
    signatures = hashed.groupBy(*_LINE_KEY_COLUMNS, *_CONTENT_HASH_COLUMNS).agg(
        array(*band_hashes).alias("buckets")
    )
    return signatures.withColumn("node", monotonically_increasing_id())


def _find_shared_buckets(distinct_lines: DataFrame, num_partitions: int) -> DataFrame:
    """Return the members of multi-member buckets, with the bucket's ``size``, ``centre`` and centre's ``centrality``.

    The centre is the member with the largest total size of shared buckets. Among edited copies, this is the original
    or a line close to it.
    """
    members = distinct_lines.select(
        "node", *_LINE_KEY_COLUMNS, explode("buckets").alias("bucket")
    )
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    shared = (
        Lookup.of(bucket_sizes.coalesce(num_partitions), ["bucket"])
        .attach(members, "node")
        .filter("size IS NOT NULL")
    )
    shared = shared.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("node"))
    )
    shared = materialize(shared.coalesce(num_partitions))
    centre = F.max(struct("centrality", "node"))
    centres = shared.groupBy("bucket").agg(
        centre.node.alias("centre"), centre.centrality.alias("centrality")
    )
    members = Lookup.of(centres.coalesce(num_partitions), ["bucket"]).attach(
        shared.drop("centrality"), "node"
    )
    return materialize(members.coalesce(num_partitions))


def _get_member_lines(
    docs: DataFrame, members: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the text of each ``node`` in a shared bucket. Only documents that contain such a line are split."""
    sorted_members = sort_array(collect_set(struct("line_no", "node")))
    members_by_doc = members.groupBy(*DOC_KEY_COLUMNS).agg(
        sorted_members.line_no.alias("line_nos"), sorted_members.node.alias("nodes")
    )
    joined = Lookup.of(members_by_doc.coalesce(num_partitions), DOC_KEY_COLUMNS).attach(
        docs, spark_partition_id()
    )

    def select_lines(lines: Column) -> Column:
        return zip_with(
            "nodes",
            "line_nos",
            lambda node, line_no: struct(
                node.alias("node"), lines[line_no].alias("line")
            ),
        )

    member_lines = joined.filter("nodes IS NOT NULL").select(
        inline(bind_once(split("text", "\n"), select_lines))
    )
    return member_lines.select("node", _trim_line(col("line")).alias("line")).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Filter a materialized table of node pairs ``(a, b)`` to those whose Jaccard similarity meets the threshold.

    Both sides of each join read directly from a shuffle, so adaptive query execution can split skewed partitions
    when one line appears in many pairs.
    """
    joined = pairs.join(texts.toDF("a", "line_a").hint("merge"), "a").join(
        texts.toDF("b", "line_b").hint("merge"), "b"
    )
    by_length = expr(
        "if(length(line_a) < length(line_b), array(line_a, line_b), array(line_b, line_a))"
    )
    ordered_pairs = joined.select(
        *pairs.columns, by_length[0].alias("shorter"), by_length[1].alias("longer")
    )

    def count_shingles(line_column: str) -> Column:
        return greatest(length(line_column) - config.shingle_chars + 1, lit(1))

    def passes_length_filter(num_shingles: Column) -> Column:
        return col("short_room") / num_shingles >= config.threshold

    # Length filter: only shingle the shorter line if it is long enough to reach the threshold.
    ordered_pairs = expand_struct(
        ordered_pairs,
        struct(
            count_shingles("shorter").alias("short_room"),
            count_shingles("longer").alias("long_room"),
        ),
    )
    candidates = ordered_pairs.filter(
        passes_length_filter(col("long_room"))
        | passes_length_filter(size(config.shingle_set("longer")))
    )
    candidates = candidates.withColumn("short_set", config.shingle_set("shorter"))
    # array_distinct preserves order, so the longer line's set precedes the separator and need not be built twice.
    combined_shingles = concat(
        config.shingles("longer"), array(lit(_SEPARATOR)), "short_set"
    )
    candidates = candidates.withColumn("union", array_distinct(combined_shingles))
    intersection_size = (
        array_position("union", _SEPARATOR) + size("short_set") - size("union")
    )
    scored = expand_struct(
        candidates, struct((intersection_size / (size("union") - 1)).alias("jaccard"))
    )
    return scored.filter(col("jaccard") >= config.threshold).select(*pairs.columns)


def _find_unresolved_pairs(
    members: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    config: MinHashConfig,
    num_partitions: int = 1,
) -> DataFrame:
    """Return candidate pairs that share a bucket but have different roots.

    Verifying these candidates merges the same groups as verifying every such pair would.
    """
    member_roots = members.filter("size > 2 AND node != centre").select(
        "bucket", "node", col("node").alias("root")
    )
    unresolved = filter_multi_component_buckets(
        replace_with_root(member_roots, "root", roots), num_partitions
    )
    shingles = config.shingle_set("line")
    threshold = config.threshold
    hot_buckets = unresolved.filter(is_hot_bucket())
    pairs = find_candidates_by_bitmap(
        unresolved.filter(~is_hot_bucket()), texts, shingles, threshold, num_partitions
    )
    return (
        pairs
        if hot_buckets.isEmpty()
        else pairs.union(
            find_candidates_by_edits(
                hot_buckets, texts, shingles, threshold, num_partitions
            )
        )
    )


def _find_near_duplicate_roots(
    docs: DataFrame,
    distinct_lines: DataFrame,
    config: MinHashConfig,
    num_partitions: int,
) -> DataFrame:
    """Return the connected component ``root`` of every ``node`` that has a near-duplicate."""
    members = _find_shared_buckets(distinct_lines, num_partitions)
    texts = materialize_as_parquet(
        _get_member_lines(docs, members, num_partitions).coalesce(num_partitions),
        "lines",
    )

    def find_edges(pairs: DataFrame) -> DataFrame:
        return materialize(
            _verify_pairs(
                materialize(pairs.distinct().coalesce(num_partitions)), texts, config
            ).coalesce(num_partitions)
        )

    centre_edges = find_edges(
        members.filter("node != centre").selectExpr(
            "node AS a", "centre AS b", "centrality"
        )
    )
    parents = (
        centre_edges.groupBy("a")
        .agg(F.max(struct("centrality", "b")).b)
        .toDF("node", "root")
    )
    parents = materialize(parents.coalesce(num_partitions))
    roots = materialize(
        replace_with_root(parents, "root", parents).coalesce(num_partitions)
    )
    cross_group_edges = find_edges(
        _find_unresolved_pairs(members, roots, texts, config, num_partitions)
    )
    return connected_components(
        centre_edges.select("a", "b").union(cross_group_edges).coalesce(num_partitions)
    )


def _find_duplicate_lines(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each document's duplicate line ``numbers``: all lines except the first of each connected component."""
    signatures = materialize_as_parquet(
        _compute_lsh_buckets(_explode_lines(docs), config), "signatures"
    )
    num_partitions = compute_num_partitions(
        docs.sparkSession,
        signatures.count(),
        _FEWEST_LINES_PER_TASK,
        _MOST_LINES_PER_TASK,
    )
    content_counts = signatures.groupBy(*_CONTENT_HASH_COLUMNS).agg(
        F.min("node").alias("original"), count("*").alias("copies")
    )
    signatures = Lookup.of(
        content_counts.filter("copies > 1").drop("copies").coalesce(num_partitions),
        _CONTENT_HASH_COLUMNS,
    ).attach(signatures, "node")
    canonical_node = coalesce("original", "node")
    roots = _find_near_duplicate_roots(
        docs, signatures.filter(canonical_node == col("node")), config, num_partitions
    )
    with_roots = Lookup.of_stored(roots, ["node"]).attach(
        signatures.select(*_LINE_KEY_COLUMNS, "original", canonical_node.alias("node")),
        "id",
    )
    line_groups = with_roots.select(
        struct(*_LINE_KEY_COLUMNS).alias("place"),
        coalesce("root", "original").alias("group"),
    )
    line_groups = materialize(
        line_groups.filter("group IS NOT NULL").coalesce(num_partitions)
    )
    first_lines = (
        line_groups.groupBy("group")
        .agg(F.min("place").alias("first"))
        .coalesce(num_partitions)
    )
    duplicates = (
        Lookup.of(first_lines, ["group"])
        .attach(line_groups, "place")
        .filter("place != first")
        .select("place.*")
    )
    return (
        duplicates.groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_list("line_no")).alias("numbers"))
        .coalesce(num_partitions)
    )


def mark_duplicate_lines(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``removed_lines`` (zero-based duplicate line numbers) and ``deduplicated_text`` (the text without them).

    Lines are split on line feeds and compared ignoring leading and trailing whitespace. In each connected component
    of near-duplicates, within or across documents, the line with the smallest ID and line number is kept. Blank lines
    are always kept. A null text remains null, and a document may lose all its lines. Rows with the same ID and text
    count as one document and get the same result; different texts with the same ID are ordered by their hash.
    """
    keyed_docs = docs.select(
        *build_doc_key(id_column, text_column), text_or_empty(text_column).alias("text")
    )
    marked, removed_column = join_findings(
        docs, _find_duplicate_lines(keyed_docs, config), id_column, text_column
    )

    def join_retained_lines(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removed_column
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = col(text_column)
    deduplicated_text = when(col(removed_column).isNull(), text).otherwise(
        bind_once(split(text, "\n"), join_retained_lines)
    )
    output_columns = {
        "removed_lines": coalesce(removed_column, array()),
        "deduplicated_text": deduplicated_text,
    }
    return marked.withColumns(output_columns).drop(removed_column)


def drop_duplicate_lines(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines from each document, and drop documents that become blank as a result."""
    marked = mark_duplicate_lines(pack_rows(docs, id_column, text_column), config)
    is_emptied = (size("removed_lines") > 0) & ~col("deduplicated_text").rlike(r"\S")
    updated_row = (
        col("row").withField(text_column, col("deduplicated_text")).alias("row")
    )
    return (
        expand_struct(marked, struct(updated_row, is_emptied.alias("emptied")))
        .filter("NOT emptied")
        .select("row.*")
    )
