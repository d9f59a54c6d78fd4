"""Generate candidate pairs within buckets that could merge two components under Jaccard similarity.

Uses only DataFrame functions. A bucket's largest component is its ``main`` component, and ``strays`` counts the
non-main members. If a bucket has few non-main members or few members overall, each non-main member is compared with
every member. A hot bucket holds variants of one text, so each of its members is represented by its edits: the
shingles that it adds to or removes from the consensus text. Two members differ in exactly the edits that only one
of them has. Near-duplicates with no shared edit are both near-duplicates of the bucket's least edited member. All
other near-duplicates are compared in a much smaller bucket, keyed by their rarest shared edit.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from farelake.llm.arrays import bind_once
from farelake.operators.lookups import Lookup
from farelake.operators.membership import BloomFilter
from farelake.sources.scratch import materialize, materialize_as_parquet

_BITMAP_WORDS = 16
_EDIT_WORDS = 4
_BLOCK_LINES = 128
_FEW_STRAYS, _FEW_MEMBERS = 8, 64
_ROUNDING, _NO_NODE = 1e-6, -1


def filter_multi_component_buckets(
    members: DataFrame, num_partitions: int
) -> DataFrame:
    """Keep ``(bucket, node, root)`` rows in buckets with multiple roots, adding ``size``, ``strays`` and ``main``."""
    members = materialize(members.coalesce(num_partitions))
    component_sizes = (
        members.groupBy("bucket", "root")
        .agg(count("*").alias("lines"))
        .coalesce(num_partitions)
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("lines").alias("size"),
        (F.sum("lines") - F.max("lines")).alias("strays"),
        max_by("root", "lines").alias("main"),
    )
    stats_lookup = Lookup.of(
        bucket_stats.filter("strays > 0").coalesce(num_partitions), ["bucket"]
    )
    return materialize(
        stats_lookup.attach(members, "node")
        .filter("strays IS NOT NULL")
        .coalesce(num_partitions)
    )


def is_hot_bucket() -> Column:
    """Return a predicate for buckets too large to compare each non-main member with every member."""
    return (col("strays") > _FEW_STRAYS) & (col("size") > _FEW_MEMBERS)


def _difference_budget(num_shingles: Column, threshold: float) -> Column:
    """Return a set's budget of differing shingles.

    Two sets meet the threshold if their symmetric difference is no larger than the sum of their budgets.
    """
    return num_shingles * ((1 - threshold) / (1 + threshold))


def _shingle_bitmap_word(shingle: Column, index: int, num_words: int) -> Column:
    """Return the 64-bit word at ``index`` of a bitmap with only this shingle's bit set."""
    bit = call_function(
        "shiftleft", lit(1).cast("long"), shingle.bitwiseAND(63).cast("int")
    )
    return when(pmod(shiftright(shingle, 6), lit(num_words)) == index, bit).otherwise(0)


def _join_across_components(members: DataFrame, condition: Column) -> DataFrame:
    """Join each non-main member ``a`` to the members ``b`` of other components in its bucket on ``condition``."""

    def assign_blocks(
        df: DataFrame, own_count_col: str, other_count_col: str
    ) -> DataFrame:
        """Split large buckets into a grid of non-main blocks by member blocks, so tasks join one cell at a time."""
        num_blocks = {
            name: ceil(col(name) / _BLOCK_LINES)
            for name in (own_count_col, other_count_col)
        }
        salted = df.withColumn(
            f"{own_count_col}_block", pmod(xxhash64("node"), num_blocks[own_count_col])
        )
        return salted.withColumn(
            f"{other_count_col}_block",
            explode(sequence(lit(0), num_blocks[other_count_col] - 1)),
        )

    members = members.withColumn("is_stray", col("root") != col("main"))
    left = assign_blocks(members.filter("is_stray"), "strays", "size").alias("a")
    right = assign_blocks(members, "size", "strays").alias("b")
    return (
        left.join(right, ["bucket", "strays_block", "size_block"])
        .filter(expr("NOT b.is_stray OR a.root < b.root") & condition)
        .select(
            least("a.node", "b.node").alias("a"),
            greatest("a.node", "b.node").alias("b"),
        )
    )


def find_candidates_by_bitmap(
    members: DataFrame,
    texts: DataFrame,
    shingle_set: Column,
    threshold: float,
    num_partitions: int,
) -> DataFrame:
    """Return candidate pairs ``(a, b)`` for buckets that are not hot. ``shingle_set`` is evaluated on ``texts``."""
    shingle_sets = texts.join(members, "node", "left_semi").select(
        "node", shingle_set.alias("shingles")
    )
    # With a plain explode, the optimizer would add a filter for empty sets that recomputes each set.
    shingles = shingle_sets.select("node", explode_outer("shingles").alias("shingle"))
    words = [
        bit_xor(_shingle_bitmap_word(col("shingle"), index, _BITMAP_WORDS))
        for index in range(_BITMAP_WORDS)
    ]
    bitmap = array(*words).alias("bitmap")
    sketches = members.join(
        shingles.groupBy("node").agg(count("*").alias("shingles"), bitmap), "node"
    )
    # The bitmaps' Hamming distance and the difference in set size are both lower bounds on the symmetric difference.
    hamming_distance = sum(
        bit_count(expr(f"a.bitmap[{index}] ^ b.bitmap[{index}]"))
        for index in range(_BITMAP_WORDS)
    )
    min_difference = greatest(hamming_distance, expr("abs(a.shingles - b.shingles)"))
    budget = _difference_budget(expr("a.shingles + b.shingles"), threshold) + _ROUNDING
    return _join_across_components(
        materialize(sketches.coalesce(num_partitions)), min_difference <= budget
    )


def _find_repeated_shingles(shingle_sets: DataFrame, num_partitions: int) -> DataFrame:
    """Return the shingles that occur in multiple nodes of a bucket group (``crowd``).

    ``is_typical`` flags shingles that occur in most of the group's nodes, and ``editors`` counts the nodes that
    differ from the majority on a shingle. Shingles that occur in exactly the same nodes, such as those around a
    changed word, form one ``edit``.
    """
    occurrences = shingle_sets.select(
        "crowd", xxhash64("node").alias("holder"), explode("shingles").alias("shingle")
    )
    occurrences = occurrences.groupBy("crowd", "shingle").agg(
        count("*").alias("holders"), bit_xor("holder").alias("edit")
    )
    group_sizes = Lookup.of(
        shingle_sets.groupBy("crowd")
        .agg(count("*").alias("lines"))
        .coalesce(num_partitions),
        ["crowd"],
    )
    return group_sizes.attach(occurrences.filter("holders > 1"), "shingle").selectExpr(
        "crowd",
        "shingle",
        "edit",
        "2 * holders > lines AS is_typical",
        "least(holders, lines - holders) AS editors",
    )


def _diff_against_consensus(
    shingle_sets: DataFrame,
    repeated_shingles: DataFrame,
    threshold: float,
    num_partitions: int,
) -> DataFrame:
    """Return each node's ``added`` and ``lacking`` shingles relative to its group's consensus text.

    ``lacking`` is ordered by descending edit frequency. ``excess`` is the number of changed shingles minus the node's
    difference budget. Two nodes are near-duplicates if and only if their excesses sum to at most twice the number of
    shingles that both changed. Any near-duplicate of a node shares at least ``needed`` of its changes.
    """
    sorted_shingles = sort_array(
        collect_list(struct(-col("editors"), "edit", "shingle"))
    ).shingle
    consensus_df = (
        repeated_shingles.filter("is_typical")
        .groupBy("crowd")
        .agg(sorted_shingles.alias("typical"))
    )
    consensus = coalesce("typical", array())
    size = F.size("shingles")
    diff_columns = {
        "added": array_except("shingles", consensus),
        "lacking": array_except(consensus, "shingles"),
    }
    diffs = (
        Lookup.of(consensus_df.coalesce(num_partitions), ["crowd"])
        .attach(shingle_sets, "node")
        .withColumns(diff_columns)
    )
    num_changes = F.size("added") + F.size("lacking")
    excess = num_changes - _difference_budget(size, threshold)
    min_overlap = num_changes - size * ((1 - threshold) / threshold)
    return diffs.select(
        "crowd",
        "node",
        *diff_columns,
        excess.alias("excess"),
        min_overlap.alias("needed"),
    )


def _with_bucket_hubs(
    members: DataFrame, diffs: DataFrame, num_partitions: int
) -> DataFrame:
    """Add each member's ``excess`` and its bucket's ``hub`` (the lowest-excess member) with its root and excess."""
    members = materialize(
        members.join(
            diffs.select("crowd", "node", "excess"), ["crowd", "node"]
        ).coalesce(num_partitions)
    )
    hub = F.min(struct("excess", "node", "root"))
    hub_columns = (
        hub.node.alias("hub"),
        hub.root.alias("hub_root"),
        hub.excess.alias("hub_excess"),
    )
    hubs = members.groupBy("bucket").agg(*hub_columns)
    return materialize(
        Lookup.of(hubs.coalesce(num_partitions), ["bucket"])
        .attach(members, "node")
        .coalesce(num_partitions)
    )


def _build_probe_lines(members: DataFrame, diffs: DataFrame) -> DataFrame:
    """Add each node's ``component`` and ``buckets``, and raise ``needed`` to the overlap a match there requires."""
    # A node guaranteed to match a hub is assigned to the hub's component, and only probes for nodes that are not.
    matches_hub = expr("excess + hub_excess") < -_ROUNDING
    partner_excess = when(matches_hub, -col("hub_excess") - _ROUNDING).otherwise(
        col("hub_excess")
    )
    probes = members.groupBy("crowd", "node").agg(
        coalesce(F.min(when(matches_hub, col("hub_root"))), F.min("root")).alias(
            "component"
        ),
        F.min(partner_excess).alias("partner_excess"),
        collect_list("bucket").alias("buckets"),
    )
    min_overlap = expr("greatest(needed, (excess + partner_excess) / 2)") - _ROUNDING
    return (
        diffs.join(probes, ["crowd", "node"])
        .withColumn("needed", min_overlap)
        .drop("partner_excess")
    )


def _with_edit_markers(
    probes: DataFrame, shared_shingles: DataFrame, edits: DataFrame
) -> DataFrame:
    """Add a ``described`` struct with the ``markers`` of the edits on which a node may match a near-duplicate.

    The markers may include Bloom filter false positives. A node with fewer than ``needed`` shared changes gets none.
    Of the ``n_lacking`` shared shingles that a node lacks, the most frequent ones are stored in the ``folded`` bitmap
    instead of being marked, as long as their count stays below ``needed``.
    """

    def bloom_key(shingle: Column | str, is_marker: bool) -> Column:
        return xxhash64("crowd", shingle, lit(is_marker))

    keys = shared_shingles.select(bloom_key("shingle", False).alias("key")).union(
        edits.select(bloom_key("marker", True))
    )
    bloom_filter = BloomFilter.of(keys, col("key"))
    max_folded = expr("int(greatest(ceil(needed) - 1, 0))")

    def bitmap_word(shingles: Column, index: int) -> Column:
        return aggregate(
            shingles,
            expr("0L"),
            lambda acc, x: acc.bitwiseOR(_shingle_bitmap_word(x, index, _EDIT_WORDS)),
        )

    def summarize_edits(bits: Column) -> Column:
        def filter_by_bloom(shingles: Column | str, is_marker: bool = False) -> Column:
            return F.filter(
                shingles,
                lambda shingle: replace(bloom_filter, bits=bits).might_hold(
                    bloom_key(shingle, is_marker)
                ),
            )

        def build_struct(changes: Column) -> Column:
            removed, added = changes[0], changes[1]
            markers = filter_by_bloom(
                concat(F.slice(removed, max_folded + 1, F.size(removed)), added),
                is_marker=True,
            )
            return struct(
                when(F.size(removed) + F.size(added) > max_folded, markers).alias(
                    "markers"
                ),
                F.size(removed).alias("n_lacking"),
                array(
                    *[
                        bitmap_word(F.slice(removed, 1, max_folded), index)
                        for index in range(_EDIT_WORDS)
                    ]
                ).alias("folded"),
            )

        return bind_once(
            array(filter_by_bloom("lacking"), filter_by_bloom("added")), build_struct
        )

    # A lambda cannot contain the subquery that loads the Bloom filter bits, so pass them in through a column.
    probes = probes.withColumn("bits", bloom_filter.bits).withColumn(
        "described", bind_once(col("bits"), summarize_edits)
    )
    return probes.drop("bits", "added", "lacking")


def _find_shared_edits(
    probes: DataFrame, repeated_shingles: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each node's marked edits with a running shingle count (``rest``) and ``bitmap``, most frequent first.

    A node has either all of an edit's shingles or none, so each edit is aggregated once and marked by its largest
    shingle. Removals always rank as more frequent than additions.
    """
    shared_shingles = repeated_shingles.filter("editors > 1")
    word_indices = range(_EDIT_WORDS)
    edits = shared_shingles.groupBy("crowd", "is_typical", "editors", "edit").agg(
        F.max("shingle").alias("marker"),
        count("*").alias("shingles"),
        *[
            bit_or(_shingle_bitmap_word(col("shingle"), index, _EDIT_WORDS)).alias(
                f"word_{index}"
            )
            for index in word_indices
        ],
    )
    edits = materialize(edits.coalesce(num_partitions))
    probes = materialize(
        _with_edit_markers(probes, shared_shingles, edits).coalesce(num_partitions)
    ).select("*", "described.*")
    node_edits = probes.withColumn("marker", explode("markers")).join(
        edits, ["crowd", "marker"]
    )
    frequency_window = Window.partitionBy("crowd", "node").orderBy(
        desc("is_typical"), desc("editors"), "edit"
    )
    running_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    num_unmarked = col("n_lacking") - F.sum(expr("if(is_typical, shingles, 0)")).over(
        full_window
    )
    bitmap = [
        bit_or(col(f"word_{index}").bitwiseOR(col("folded")[index])).over(
            running_window
        )
        for index in word_indices
    ]
    return node_edits.withColumns(
        {
            "rest": num_unmarked + F.sum("shingles").over(running_window),
            "bitmap": array(*bitmap),
        }
    )


def _assign_edit_buckets(edits: DataFrame) -> DataFrame:
    """Assign each node to a ``bucket`` for every edit that could be the rarest one it shares with a near-duplicate.

    That edit's ``rest`` includes every change the two nodes share, so it must be large enough to offset their excesses.
    """
    edits = edits.filter("needed <= rest")
    # In a matching pair, `rest` covers the node's own excess on at least one side. Non-main members that fail this
    # check cannot match each other, so they share a placeholder root.
    root = expr(
        f"if(excess <= rest + {_ROUNDING} OR component = crowd, component, {_NO_NODE})"
    ).alias("root")
    bucket = xxhash64("crowd", "edit").alias("bucket")
    return edits.select(
        bucket, "node", root, "component", "excess", "rest", "bitmap", "buckets"
    )


def find_candidates_by_edits(
    members: DataFrame,
    texts: DataFrame,
    shingle_set: Column,
    threshold: float,
    num_partitions: int,
) -> DataFrame:
    """Return candidate pairs ``(a, b)`` for hot buckets, preserving the connectivity of an all-pairs comparison.

    Buckets with the same main component form a group (``crowd``) with one consensus text, so that each node is
    diffed only once per group.
    """
    members = members.select(col("main").alias("crowd"), "bucket", "node", "root")
    node_texts = (
        members.select("crowd", "node")
        .distinct()
        .coalesce(num_partitions)
        .join(texts, "node")
    )
    shingle_sets = materialize_as_parquet(
        node_texts.select("crowd", "node", shingle_set.alias("shingles")), "sets"
    )
    repeated_shingles = materialize_as_parquet(
        _find_repeated_shingles(shingle_sets, num_partitions).coalesce(num_partitions),
        "repeated",
    )
    diffs = materialize_as_parquet(
        _diff_against_consensus(
            shingle_sets, repeated_shingles, threshold, num_partitions
        ).coalesce(num_partitions),
        "edited",
    )

    members = _with_bucket_hubs(members, diffs, num_partitions)
    hub_matches = members.filter(
        f"excess + hub_excess <= {_ROUNDING} AND root != hub_root"
    )
    edits = _assign_edit_buckets(
        _find_shared_edits(
            _build_probe_lines(members, diffs), repeated_shingles, num_partitions
        )
    )

    def max_overlap(side: str, other_side: str) -> Column:
        missing_bits = [
            expr(f"bit_count({side}.bitmap[{index}] & ~{other_side}.bitmap[{index}])")
            for index in range(_EDIT_WORDS)
        ]
        return col(f"{side}.rest") - sum(missing_bits)

    may_match = (
        expr("a.excess + b.excess")
        <= 2 * least(max_overlap("a", "b"), max_overlap("b", "a")) + _ROUNDING
    )
    needs_comparison = expr(
        "a.component != b.component AND arrays_overlap(a.buckets, b.buckets)"
    )
    candidates = _join_across_components(
        filter_multi_component_buckets(edits, num_partitions),
        may_match & needs_comparison,
    )
    return candidates.union(
        hub_matches.select(least("node", "hub"), greatest("node", "hub"))
    )
