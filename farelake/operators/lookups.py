"""Joins between a lookup table of unknown size and a fact table whose join keys may be heavily skewed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from farelake.operators.membership import build_bloom_filter_condition
from farelake.operators.sketches import find_heavy_hitters
from farelake.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.farelake.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# A key gets one salt bucket per thousandth of the fact rows it accounts for, rounded up to the next power of two.
SALT_BUCKETS = 1000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per key, materialized once and sized before it is joined.

    Within the broadcast limit it is broadcast and the fact table is not shuffled. Above the limit a
    shuffle join is used, and hot keys in the fact table are salted to spread them across tasks.
    """

    table: DataFrame
    keys: tuple[str, ...]
    max_bytes: int

    @classmethod
    def of(cls, lookup_df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup by materializing a DataFrame and estimating its size."""
        return cls.of_stored(materialize(lookup_df), keys)

    @classmethod
    def of_stored(cls, lookup_df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from a DataFrame that is already cheap to re-read, and estimate its size."""
        return cls(lookup_df, tuple(keys), _estimate_size_in_bytes(lookup_df))

    @property
    def fits_broadcast(self) -> bool:
        """Whether the whole table is within the broadcast limit."""
        return self._fits_in(tasks=1)

    def slice(self, key: str, value: object) -> "Lookup":
        """Return the subset where ``key`` equals ``value``. It may fit a broadcast even if the full table does not."""
        subset_df = self.table.filter(col(key) == value).drop(key)
        size_bytes = (
            self.max_bytes
            if self.fits_broadcast
            else _estimate_size_in_bytes(subset_df)
        )
        return Lookup(
            subset_df, tuple(name for name in self.keys if name != key), size_bytes
        )

    def attach(
        self,
        facts_df: DataFrame,
        spread_by: Column | str,
        column_mapping: Mapping[str, str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Left-join the lookup to ``facts_df`` after renaming its columns, including keys, with ``column_mapping``.

        ``spread_by`` is hashed for the salt, so it should distinguish rows with the same key. ``like`` is a cheaper
        DataFrame with a similar key distribution, such as the facts before other joins, used to detect hot keys.
        """
        column_mapping = column_mapping or {}
        join_keys = [column_mapping.get(key, key) for key in self.keys]
        lookup_df = self.table.toDF(
            *[column_mapping.get(column, column) for column in self.table.columns]
        )
        if self.fits_broadcast:
            return facts_df.join(broadcast(lookup_df), join_keys, "left")
        # A shuffle hash join avoids sorting the fact table, but cannot spill its partition of the lookup to disk.
        num_partitions = int(
            lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        strategy = "shuffle_hash" if self._fits_in(num_partitions) else "merge"
        if (facts_df if like is None else like).isStreaming:
            # A stream cannot be profiled for hot keys in advance, but its trigger bounds the rows per key in a batch.
            return facts_df.join(lookup_df.hint(strategy), join_keys, "left")
        return salted_join(facts_df, lookup_df, join_keys, spread_by, like, strategy)

    def keep_matching(self, df: DataFrame) -> DataFrame:
        """Semi-join to keep the rows whose key is in the lookup. No salting is applied, so avoid skewed inputs."""
        return (
            self.narrow(df)
            .join(self._key_table(), list(self.keys), "left_semi")
            .select(*df.columns)
        )

    def drop_matching(self, df: DataFrame) -> DataFrame:
        """Anti-join to drop the rows whose key is in the lookup.

        Above the broadcast limit, ``df`` is read twice and only possible matches are shuffled.
        """
        if self.fits_broadcast:
            return df.join(self._key_table(), list(self.keys), "left_anti").select(
                *df.columns
            )
        might_match = build_bloom_filter_condition(df, self.table, self.keys)
        false_positives_df = df.filter(might_match).join(
            self._key_table(), list(self.keys), "left_anti"
        )
        return df.filter(~might_match).unionByName(false_positives_df)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Drop most non-matching rows with a Bloom filter if the join would require a shuffle."""
        return (
            df
            if self.fits_broadcast
            else df.filter(build_bloom_filter_condition(df, self.table, self.keys))
        )

    def _key_table(self) -> DataFrame:
        keys_df = self.table.select(*self.keys)
        return broadcast(keys_df) if self.fits_broadcast else keys_df

    def _fits_in(self, tasks: int) -> bool:
        limit_bytes = self.table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.max_bytes <= int(limit_bytes) * tasks


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column | str,
    like: DataFrame | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Left-join ``lookup_df`` to ``facts_df`` with a shuffle join, salting hot keys to spread them across tasks."""
    # Cast so that both sides hash a key identically, even if their column types differ.
    key_hash = xxhash64(
        *[col(name).try_cast(facts_df.schema[name].dataType) for name in join_keys]
    )
    num_buckets = _salt_buckets_per_key(facts_df if like is None else like, key_hash)
    salt_col = unique_column_name(facts_df, "salt")
    salted_facts_df = facts_df.withColumn(
        salt_col, pmod(F.hash(spread_by), num_buckets)
    )
    salted_lookup_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_facts_df.join(
        salted_lookup_df.hint(strategy), [*join_keys, salt_col], "left"
    ).drop(salt_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of a DataFrame of strings, numbers and numeric arrays as Spark rows in a hash table."""
    row_size = lit(32 + 16 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_size += coalesce(octet_length(name), lit(0))
        elif dtype.startswith("array"):
            row_size += 16 + 8 * coalesce(array_size(name), lit(0))
    return df.agg(F.sum(row_size)).first()[0] or 0


def _salt_buckets_per_key(facts_df: DataFrame, key_hash: Column) -> Column:
    """Return the number of salt buckets for each row's key hash, based on a fixed-size frequency sketch."""
    hot_keys_df = find_heavy_hitters(
        facts_df, {"key": key_hash}, share=1 / SALT_BUCKETS
    ).filter(col("count_estimate") > 1)
    keys_by_bucket_count: dict[int, list[int]] = {}
    for row in hot_keys_df.collect():
        per_mille = row.count_estimate * SALT_BUCKETS // row.total_rows
        keys_by_bucket_count.setdefault(2 ** per_mille.bit_length(), []).append(
            row.value
        )
    cases = [
        when(key_hash.isin(keys), num_buckets)
        for num_buckets, keys in keys_by_bucket_count.items()
    ]
    return coalesce(*cases, lit(1))
