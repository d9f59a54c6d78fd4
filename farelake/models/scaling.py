"""Feature standardization to zero mean and unit variance."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, when

from farelake.functions.statistics import has_multiple_values
from farelake.operators.distributions import unpivot_features
from farelake.sources.layers import LayerVersion

_SCALER_FILE = "scaler.json"


@dataclass(frozen=True)
class Scaler:
    """Feature means and population standard deviations (0 for constant features), fitted on ``row_count`` rows."""

    row_count: int
    means: dict[str, float]
    deviations: dict[str, float]

    @property
    def features(self) -> list[str]:
        """The feature names, in feature vector order."""
        return list(self.means)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardized value. Features that were constant at fit time become 0."""
        return df.withColumns({name: self._scaled(name) for name in self.features})

    def coordinates(self) -> list[Column]:
        """Return the standardized feature columns, aliased to their original names."""
        return [self._scaled(name).alias(name) for name in self.features]

    def save(self, version: LayerVersion) -> None:
        """Save the scaler to a layer version that is being written."""
        version.write_json(_SCALER_FILE, asdict(self))

    @classmethod
    def load(cls, version: LayerVersion) -> "Scaler":
        """Load the scaler from a layer version."""
        return cls(**version.read_json(_SCALER_FILE))

    def _scaled(self, name: str) -> Column:
        stddev = self.deviations[name]
        return (col(name) - self.means[name]) / stddev if stddev else lit(0.0)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Compute the mean and standard deviation of each feature. The features must not contain nulls."""
    feature_stats = (
        unpivot_features(df, features)
        .groupBy("feature")
        .agg(
            count("*").alias("rows"),
            avg("value").alias("mean"),
            when(has_multiple_values("value"), stddev_pop("value"))
            .otherwise(0.0)
            .alias("deviation"),
        )
        .collect()
    )
    defaults = dict.fromkeys(features, 0.0)
    return Scaler(
        row_count=max((row.rows for row in feature_stats), default=0),
        means=defaults | {row.feature: row.mean for row in feature_stats},
        deviations=defaults | {row.feature: row.deviation for row in feature_stats},
    )
