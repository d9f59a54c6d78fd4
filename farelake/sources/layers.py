"""Versioned output directories with atomic commits.

A job writes all its tables to a new run directory, then publishes a small manifest that points to it::

    <layer>/run-<id>/<table>/part-*.parquet
    <layer>/_versions/0000000007.json

Readers use the highest-numbered manifest, so they never see partial output. A failed job leaves the
previous version in place, and a rerun replaces a layer without deleting anything.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.sources import files
from farelake.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

# Layers consist mostly of IDs, which Spark's default codec cannot shrink because it only compresses repeats.
PARQUET_OPTIONS = {"compression": "zstd"}


class LayerNotBuilt(FileNotFoundError):
    """Raised when a layer has no committed version."""


@dataclass
class LayerVersion:
    """The output of a single job run.

    ``tables`` holds each table's format and schema. ``notes`` holds other job metadata, such as
    reports and the inputs read. An incremental version lists the runs that its changes apply to
    in ``earlier_runs``.
    """

    spark: SparkSession
    root: str
    run: str
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    earlier_runs: list[str] = field(default_factory=list)

    @property
    def runs(self) -> list[str]:
        """The runs whose files this version references, oldest first."""
        return [*self.earlier_runs, self.run]

    def path(self, name: str) -> str:
        """Return the path of a table or model in this version."""
        return f"{self.root}/{self.run}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Write a table and return a DataFrame backed by the written files."""
        options = PARQUET_OPTIONS if file_format == "parquet" else {}
        df.write.save(
            self.path(name),
            format=file_format,
            partitionBy=list(partition_by) or None,
            **options,
        )
        self.tables[name] = {"format": file_format, "schema": df.schema.jsonValue()}
        return self.read(name)

    def write_parts(
        self, name: str, df: DataFrame, column: str, values: Sequence[str]
    ) -> DataFrame:
        """Like a partitioned ``write``, but scan once per partition value to avoid a sort.

        ``column`` should have low cardinality, and ``values`` must list all of its values.
        """
        for value in values:
            partition_df = df.filter(df[column] == value).drop(column)
            partition_df.write.parquet(
                f"{self.path(name)}/{column}={value}", **PARQUET_OPTIONS
            )
        self.tables[name] = {"format": "parquet", "schema": df.schema.jsonValue()}
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a Parquet table in an uncommitted version. Calls for one table must not be concurrent."""
        df.write.parquet(self.path(name), mode="append", **PARQUET_OPTIONS)
        self.tables[name] = {"format": "parquet", "schema": df.schema.jsonValue()}

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        metadata = self.tables[name]
        return self.spark.read.load(
            self.path(name), metadata["format"], StructType.fromJson(metadata["schema"])
        )

    def read_runs(self, name: str) -> list[DataFrame]:
        """Read a table from each of the ``runs``, oldest first."""
        return [replace(self, run=run).read(name) for run in self.runs]

    def write_json(self, name: str, content: object) -> None:
        """Write a small value, such as model parameters, as JSON."""
        files.create_text(
            self.spark, self.path(name), json.dumps(content, ensure_ascii=False)
        )

    def read_json(self, name: str) -> Any:
        """Read a value written by ``write_json``."""
        return json.loads(files.read_text(self.spark, self.path(name)))

    def report(self, name: str, summary: DataFrame | Mapping) -> None:
        """Log a summary and record it in the manifest. Its size must not grow with the data."""
        content = (
            [row.asDict() for row in summary.collect()]
            if isinstance(summary, DataFrame)
            else summary
        )
        self.notes[name] = content
        logger.info(
            "%s: %s", name, json.dumps(content, ensure_ascii=False, default=str)
        )


@dataclass(frozen=True)
class Layer:
    """A versioned output directory that supports one writer at a time."""

    spark: SparkSession
    root: str

    @classmethod
    def in_scratch(cls, spark: SparkSession, name: str) -> "Layer":
        """Create an empty layer in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, name))

    def latest(self) -> LayerVersion | None:
        """Return the latest committed version, or ``None`` if there is none."""
        version_number = self._latest_number()
        if version_number == 0:
            return None
        manifest = json.loads(
            files.read_text(self.spark, self._manifest_path(version_number))
        )
        return LayerVersion(self.spark, self.root, **manifest)

    def current(self) -> LayerVersion:
        """Return the latest committed version, or raise ``LayerNotBuilt`` if there is none."""
        version = self.latest()
        if version is None:
            raise LayerNotBuilt(f"{self.root} has no finished version")
        return version

    @contextmanager
    def publish(self, notes: Mapping | None = None) -> Iterator[LayerVersion]:
        """Yield a new version to write to, and commit it if the block exits without error."""
        version_number = self._latest_number() + 1
        version = LayerVersion(
            self.spark, self.root, f"run-{uuid4().hex}", notes=dict(notes or {})
        )
        yield version
        manifest = {
            name: getattr(version, name)
            for name in ("run", "earlier_runs", "tables", "notes")
        }
        files.create_text(
            self.spark,
            self._manifest_path(version_number),
            json.dumps(manifest, default=str),
        )

    def unused_folders(self) -> list[str]:
        """List run directories the current version does not reference. Delete them only while no job is running."""
        latest = self.latest()
        referenced_runs = latest.runs if latest else []
        runs = [
            name
            for name in files.list_names(self.spark, self.root)
            if name.startswith("run-")
        ]
        return [f"{self.root}/{run}" for run in runs if run not in referenced_runs]

    def _latest_number(self) -> int:
        names = files.list_names(self.spark, f"{self.root}/_versions")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _manifest_path(self, version_number: int) -> str:
        return f"{self.root}/_versions/{version_number:010d}.json"
