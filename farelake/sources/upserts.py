"""Merge-on-read upserts for Parquet tables, for deployments without a transactional table format."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from farelake.concurrency import run_concurrently
from farelake.operators.lookups import Lookup
from farelake.sources.layers import Layer

# Above MAX_RUNS runs, the delta runs are compacted into one. The base run is rewritten with them only
# once their row count exceeds COMPACTION_RATIO of its own.
MAX_RUNS = 12
COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class UpsertStore:
    """Tables in one layer that are committed together. ``keys`` maps each table name to its non-null key columns.

    An upsert writes only the changed rows, so its cost scales with batch size rather than table size. Reads
    merge the delta runs into the base run, shuffling at most the base rows that the deltas might replace.
    """

    layer: Layer
    keys: Mapping[str, Sequence[str]]
    max_runs: int = MAX_RUNS

    def read(self, name: str, among: Lookup | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered during the scan to the keys in ``among``."""
        current_df = _merge_runs(self.layer.current().read_runs(name), self.keys[name])
        return among.keep_matching(current_df) if among else current_df

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite the tables with the given rows."""
        self._publish(tables, earlier_runs=[])

    def upsert(self, **changes: DataFrame) -> None:
        """Upsert rows into all tables. The operation is atomic and idempotent."""
        version = self.layer.latest()
        runs = version.runs if version else []
        self._publish(changes, runs)
        if len(runs) >= self.max_runs:
            self._fold_runs()

    def compact(self) -> None:
        """Rewrite the tables as a single run so that reads need no merge."""
        self.replace(**{name: self.read(name) for name in self.keys})

    def _fold_runs(self) -> None:
        version = self.layer.current()
        runs = {name: version.read_runs(name) for name in self.keys}
        base_row_count = sum(base_df.count() for base_df, *_ in runs.values())
        delta_row_count = sum(
            reduce(DataFrame.unionByName, delta_dfs).count()
            for _, *delta_dfs in runs.values()
        )
        if delta_row_count > COMPACTION_RATIO * base_row_count:
            self.compact()
        else:
            changes = {
                name: _merge_runs(runs[name][1:], key_columns)
                for name, key_columns in self.keys.items()
            }
            self._publish(changes, version.runs[:1])

    def _publish(
        self, tables: Mapping[str, DataFrame], earlier_runs: list[str]
    ) -> None:
        with self.layer.publish() as version:
            run_concurrently(
                version.spark,
                *[partial(version.write, name, tables[name]) for name in self.keys]
            )
            version.earlier_runs = earlier_runs


def _merge_runs(runs: Sequence[DataFrame], key_columns: Sequence[str]) -> DataFrame:
    """Return each key's row from the latest run that contains it. Keys must be unique within a run."""
    base_df, *delta_dfs = runs
    if not delta_dfs:
        return base_df
    changes_df = reduce(
        DataFrame.unionByName,
        [df.withColumn("_run", lit(i)) for i, df in enumerate(delta_dfs)],
    )
    newest_first = Window.partitionBy(*key_columns).orderBy(desc("_run"))
    latest_df = changes_df.withColumn("_age", row_number().over(newest_first)).filter(
        col("_age") == 1
    )
    unchanged_df = Lookup.of_stored(
        changes_df.select(*key_columns), key_columns
    ).drop_matching(base_df)
    return unchanged_df.unionByName(latest_df.drop("_run", "_age"))
