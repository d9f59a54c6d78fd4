"""Lake layer definitions and restartable builds in dependency order.

Each layer version records the upstream versions it was built from. A layer whose recorded inputs still
match is up to date and is skipped; otherwise it is rebuilt, which also invalidates its downstream layers.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from farelake.functions.money import money_total
from farelake.functions.numeric import finite
from farelake.jobs import gold, repurchase
from farelake.jobs.bronze import build_bronze, read_purchases
from farelake.jobs.silver import build_silver, read_split
from farelake.operators import holidays
from farelake.operators.history import PurchaseHistory
from farelake.operators.splitting import SPLITS, TRAIN, VAL
from farelake.sources import files
from farelake.sources.csv_export import read_csv_files
from farelake.sources.layers import Layer, LayerVersion
from farelake.sources.schemas import SCHEMAS

logger = logging.getLogger(__name__)

# Upstream dependencies of each layer, in topological order. The last two read bronze because a campaign
# needs the original customer ids, and silver's encoded labels change when new customers appear.
LAYER_DEPENDENCIES = {
    "bronze": (),
    "silver": ("bronze",),
    "reports": ("silver",),
    "customers": ("silver",),
    "diagnostics": ("silver",),
    "segments": ("customers",),
    "repurchase": ("silver", "segments"),
    "model": ("bronze",),
    "campaign": ("bronze", "model"),
}
CORE_LAYERS = ("bronze", "silver", "customers", "segments")
_CALENDAR_DEPENDENT_LAYERS = ("silver", "reports", "repurchase", "model", "campaign")
_SPLIT_DEPENDENT_LAYERS = ("silver", "model")

# Years covered by the built-in holiday calendar.
STATUTORY_HOLIDAY_YEARS = range(1990, 2101)


@dataclass(frozen=True)
class Lake:
    """A data lake's root directory, input sources and build configuration.

    ``calendar_path`` points to a Parquet holiday table; if unset, Brazil's statutory holidays are used.
    A purchase up to ``lead_days`` before a holiday counts as a holiday purchase.
    ``read_lines`` reads the files at ``export_path`` into a DataFrame of numbered lines.
    """

    spark: SparkSession
    root: str
    export_path: str | None = None
    calendar_path: str | None = None
    test_size: int | None = None
    val_size: int | None = None
    lead_days: int = holidays.LEAD_DAYS
    read_lines: Callable[[SparkSession, str], DataFrame] = read_csv_files

    def layer(self, name: str) -> Layer:
        """Return the named layer under the lake root."""
        return Layer(self.spark, f"{self.root}/{name}")

    def current(self, name: str) -> LayerVersion:
        """Return the current published version of a layer."""
        return self.layer(name).current()

    def calendar(self) -> DataFrame:
        """Return the holiday calendar used to build the layers."""
        if self.calendar_path is None:
            return holidays.build_statutory_calendar(
                self.spark, STATUTORY_HOLIDAY_YEARS
            )
        return self.spark.read.schema(SCHEMAS["holiday_calendar"]).parquet(
            self.calendar_path
        )

    def history(self) -> PurchaseHistory:
        """Return the bronze purchase history, for jobs that need the original hashed ids."""
        bronze_df = read_purchases(self.current("bronze"))
        return PurchaseHistory(
            bronze_df, self.calendar(), self.test_size, self.val_size, self.lead_days
        )

    def run(
        self, layers: Sequence[str] = CORE_LAYERS, force: bool = False
    ) -> list[str]:
        """Build the requested layers that are missing or stale (all of them if ``force``) and return their names."""
        built_layers = []
        for name in sorted(layers, key=list(LAYER_DEPENDENCIES).index):
            inputs = self._inputs(name)
            latest_version = self.layer(name).latest()
            if (
                not force
                and latest_version
                and latest_version.notes["inputs"] == inputs
            ):
                logger.info("Keeping %s", name)
                continue
            logger.info("Building %s", name)
            with self.layer(name).publish({"inputs": inputs}) as out:
                self._build(name, out)
            built_layers.append(name)
        return built_layers

    def _inputs(self, name: str) -> dict:
        inputs = {
            upstream: self.current(upstream).run
            for upstream in LAYER_DEPENDENCIES[name]
        }
        if name == "bronze":
            if self.export_path is None:
                raise ValueError("The bronze layer needs the path of the CSV export")
            inputs["export"] = files.fingerprint(self.spark, self.export_path)
        if name in _CALENDAR_DEPENDENT_LAYERS:
            inputs["calendar"] = self.calendar_path and files.fingerprint(
                self.spark, self.calendar_path
            )
            inputs["lead_days"] = self.lead_days
        if name in _SPLIT_DEPENDENT_LAYERS:
            inputs["split_sizes"] = [self.test_size, self.val_size]
        return inputs

    def _build(self, name: str, out: LayerVersion) -> None:
        match name:
            case "bronze":
                build_bronze(self.read_lines(self.spark, self.export_path), out)
            case "silver":
                bronze_df = read_purchases(self.current("bronze"))
                build_silver(
                    bronze_df,
                    self.calendar(),
                    out,
                    self.test_size,
                    self.val_size,
                    self.lead_days,
                )
            case "reports":
                gold.build_market_reports(
                    self._split(TRAIN), self.calendar(), out, self.lead_days
                )
            case "customers":
                gold.build_customer_tables(self._split(TRAIN), out)
            case "diagnostics":
                gold.build_diagnostics(self._split(TRAIN), out)
            case "segments":
                gold.build_segments(
                    self.current("customers").read("cluster_features"), out
                )
            case "repurchase":
                segments_df = self.current("segments").read("segments")
                repurchase.build_dataset(
                    segments_df,
                    self._split(TRAIN),
                    self._split(VAL),
                    self.calendar(),
                    out,
                )
            case "model":
                repurchase.train_model(self.history(), out)
            case "campaign":
                repurchase.score_campaign(self.history(), self.current("model"), out)

    def _split(self, split: str) -> DataFrame:
        return read_split(self.current("silver"), split)

    def summary(self) -> DataFrame:
        """Return the row count and revenue of each core layer output, for reconciliation."""
        bronze, silver, customers, segments = (
            self.current(name) for name in CORE_LAYERS
        )
        summary_dfs = [
            _summarize_output("bronze", read_purchases(bronze), "gmv_success"),
            _summarize_output("dictionaries", silver.read("dictionaries")),
            _summarize_output("silver", silver.read("purchases"), "gmv"),
            *[
                _summarize_output(split, read_split(silver, split), "gmv")
                for split in SPLITS
            ],
            _summarize_output("customers", customers.read("customers"), "gmv_total"),
            _summarize_output("cluster_features", customers.read("cluster_features")),
            _summarize_output("segments", segments.read("segments")),
        ]
        return reduce(DataFrame.union, summary_dfs)


def _summarize_output(
    output_name: str, df: DataFrame, amount_col: str | None = None
) -> DataFrame:
    revenue = (
        money_total(finite(col(amount_col))) if amount_col else lit(None).cast("double")
    )
    return df.agg(
        lit(output_name).alias("output"),
        count("*").alias("row_count"),
        revenue.alias("gmv_total"),
    )
