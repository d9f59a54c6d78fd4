"""Global row numbering and running totals that avoid moving all rows to a single partition.

An unpartitioned window would process every row in one task. Instead, rows are range-partitioned into
sorted blocks, counted or summed within each block, and offset by the totals of the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from farelake.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Up to this many rows, a top-k scan finds a position faster than numbering every row.
TOP_K_LIMIT = 20_000

_BLOCK_KEY = ["_block", "_series"]
_HELPER_COLUMNS = [*_BLOCK_KEY, "_place", "_first_place"]


def _materialize_sorted_blocks(
    df: DataFrame, order: SortOrder, group: Sequence[str]
) -> DataFrame:
    """Range-partition rows into sorted blocks, one per partition, and materialize them to keep their ids stable."""
    sorted_df = df.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    block_columns = {
        "_series": struct(*group) if group else lit(0),
        "_block": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(block_columns))


def _with_block_offsets(
    blocks_df: DataFrame, totals: Mapping[str, Column | str]
) -> DataFrame:
    """Add each total over the group's preceding blocks as ``<name>``, and over all its blocks as ``<name>_all``.

    The offsets table is small enough to window and broadcast: one row per shuffle partition and group.
    """
    group_window = Window.partitionBy("_series")
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        blocks_df.groupBy(*_BLOCK_KEY)
        .agg(
            F.min("_place").alias("_first_place"),
            *[F.sum(v).alias(name) for name, v in totals.items()],
        )
        .select(
            *_BLOCK_KEY,
            "_first_place",
            *[
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in totals
            ],
            *[F.sum(name).over(group_window).alias(f"{name}_all") for name in totals],
        )
    )
    return blocks_df.join(broadcast(offsets_df), _BLOCK_KEY)


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    totals: Mapping[str, Column | str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add running totals sorted by ``order`` within each group, for groups of any size.

    Each entry of ``totals`` adds two columns: ``<name>``, the sum up to and including the current row,
    and ``<name>_all``, the sum over the whole group. ``order`` must have no ties. ``group`` is meant for
    a fixed set of values, such as feature names, not for keys whose cardinality grows with the data.
    """
    blocks_df = _materialize_sorted_blocks(df, order, group)
    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _with_block_offsets(blocks_df, totals)
        .repartitionById(max(blocks_df.rdd.getNumPartitions(), 1), "_block")
        .withColumns(
            {
                name: col(name) + F.sum(value).over(running_window)
                for name, value in totals.items()
            }
        )
        .drop(*_HELPER_COLUMNS)
    )


def with_position(
    df: DataFrame, order: SortOrder, group: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group and the ``group_size``, in one shuffle."""
    return (
        _with_block_offsets(
            _materialize_sorted_blocks(df, order, group), {"position": lit(1)}
        )
        .withColumn("position", col("position") + col("_place") - col("_first_place"))
        .withColumnRenamed("position_all", "group_size")
        .drop(*_HELPER_COLUMNS)
    )


def collect_rows_at_positions(
    df: DataFrame, order: SortOrder, positions: Sequence[int], row_count: int
) -> dict[int, Row]:
    """Collect the rows at a few zero-based positions from a DataFrame with ``row_count`` rows."""
    if row_count <= TOP_K_LIMIT:
        numbered_df = top_n_with_rank(df, order, max(positions) + 1).withColumn(
            "position", col("rank") - 1
        )
    else:
        numbered_df = with_position(df, order)
    return {
        row.position: row
        for row in numbered_df.filter(col("position").isin(*positions)).collect()
    }


def with_rank(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a one-based ``rank``. This uses an unpartitioned window, so it only suits reports of bounded size."""
    return df.withColumn("rank", row_number().over(Window.orderBy(*order)))


def top_n_with_rank(df: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order``, with a one-based ``rank``."""
    return with_rank(df.orderBy(*order).limit(count), order)


def deterministic_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    Selects the rows with the lowest hashes of the unique ``key``, so the sample is independent of row
    order. A pre-filter drops hashes that are too high to be selected, with a margin of over ten
    standard deviations, so the final top-k processes about ``size`` rows at any scale.
    """
    df = materialize(df)
    hash_threshold = (size + 12 * size**0.5 + 100) / max(df.count(), 1)
    key_hash = uniform_hash(key, seed)
    return df.filter(key_hash <= hash_threshold).orderBy(key_hash, key).limit(size)


def uniform_hash(key: Column | str, seed: int) -> Column:
    """Hash ``key`` to a deterministic pseudo-random number from 0 to 1 that is stable across task retries."""
    return xxhash64(lit(seed), key) / 2.0**64 + 0.5
