"""Predict a customer's next outbound route.

A few candidate routes are derived from each customer's purchase history. The model backtests on the final
months of the training period to learn which candidate is most accurate for each history segment.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    struct,
    when,
)

from farelake.functions.trips import route
from farelake.operators.splitting import chronological_key

BASELINE_ROUTE_COLUMN = "usual_route"
CHALLENGER_ROUTE_COLUMNS = ("corridor_route", "latest_route", "way_back_route")

BACKTEST_DAYS = 365

# A challenger must outperform the baseline route by this many standard errors to replace it.
SIGNIFICANCE_THRESHOLD = 2.0


def build_candidate_routes(history: DataFrame) -> DataFrame:
    """Return each customer's history segment (``situation``) and four candidates for their next route.

    ``usual_route`` is the most frequent route, with ties broken alphabetically. ``corridor_route`` is the
    dominant direction of the most travelled city pair, counting both directions. ``latest_route`` is the
    route of the latest purchase, and ``way_back_route`` is its reverse.
    """
    origin = col("origin")
    destination = col("destination")
    corridors_df = history.groupBy(
        "customer",
        least(origin, destination).alias("a"),
        greatest(origin, destination).alias("b"),
    ).agg(
        count_if(origin <= destination).alias("forth"),
        count_if(origin > destination).alias("back"),
        F.max(struct(chronological_key(), origin, destination)).alias("latest"),
    )
    trip_count = col("forth") + col("back")
    main_direction = least(
        struct((-col("forth")).alias("rarity"), route("a", "b").alias("route")),
        struct((-col("back")).alias("rarity"), route("b", "a").alias("route")),
    )
    latest = F.max("latest")
    candidates_df = corridors_df.groupBy("customer").agg(
        F.sum(trip_count).alias("trips"),
        F.min(main_direction)["route"].alias(BASELINE_ROUTE_COLUMN),
        F.min(struct(-trip_count, main_direction.alias("main")))["main"]["route"].alias(
            "corridor_route"
        ),
        route(latest["origin"], latest["destination"]).alias("latest_route"),
        route(latest["destination"], latest["origin"]).alias("way_back_route"),
    )
    trip_bucket = least(floor(log2("trips")), lit(3))
    return candidates_df.withColumn(
        "situation",
        concat_ws("/", trip_bucket, col(BASELINE_ROUTE_COLUMN) == col("latest_route")),
    )


def get_first_routes(df: DataFrame) -> DataFrame:
    """Return the route of each customer's earliest record as ``actual_route``."""
    first_route = min_by(route("origin", "destination"), chronological_key())
    return df.groupBy("customer").agg(first_route.alias("actual_route"))


@dataclass(frozen=True)
class RouteModel:
    """Maps each history segment to the candidate column that replaces the baseline route, if any."""

    choices: dict[str, str]

    @classmethod
    def fit(
        cls, train: DataFrame, cutoff: date | None, backtest_days: int = BACKTEST_DAYS
    ) -> "RouteModel":
        """Backtest candidates built ``backtest_days`` before the cutoff against each customer's next purchase.

        A training period shorter than twice that is split at its midpoint, leaving history to build candidates from.
        """
        age_days = datediff(lit(cutoff), "purchase_date")
        is_holdout = age_days < min(
            backtest_days, (train.agg(F.max(age_days)).first()[0] or 0) / 2
        )
        backtest_df = build_candidate_routes(train.filter(~is_holdout)).join(
            get_first_routes(train.filter(is_holdout)), "customer"
        )
        challenger_hit = col("guess") == col("actual_route")
        baseline_hit = col(BASELINE_ROUTE_COLUMN) == col("actual_route")
        comparisons = (
            backtest_df.unpivot(
                ["situation", BASELINE_ROUTE_COLUMN, "actual_route"],
                list(CHALLENGER_ROUTE_COLUMNS),
                "challenger",
                "guess",
            )
            .groupBy("situation", "challenger")
            .agg(
                count_if(challenger_hit & ~baseline_hit).alias("wins"),
                count_if(baseline_hit & ~challenger_hit).alias("losses"),
            )
            .collect()
        )
        significant = [
            row
            for row in comparisons
            if row.wins - row.losses
            > SIGNIFICANCE_THRESHOLD * math.sqrt(row.wins + row.losses)
        ]
        sorted_by_margin = sorted(
            significant, key=lambda row: (row.wins - row.losses, row.challenger)
        )
        return cls({row.situation: row.challenger for row in sorted_by_margin})

    def predict(self, history: DataFrame) -> DataFrame:
        """Return each customer's ``usual_route`` and ``predicted_route``."""
        overrides = [
            when(col("situation") == segment, col(name))
            for segment, name in self.choices.items()
        ]
        return build_candidate_routes(history).select(
            "customer",
            BASELINE_ROUTE_COLUMN,
            coalesce(*overrides, BASELINE_ROUTE_COLUMN).alias("predicted_route"),
        )
