"""Feature ablation: measure the repurchase model's drop in average precision when each feature group is removed."""

from collections.abc import Collection, Mapping
from functools import partial
from threading import Lock

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farelake.concurrency import run_concurrently
from farelake.models.classifiers import Strategy, cached_examples, fits_at_once
from farelake.models.repurchase import SEGMENT_INDICATORS, model_features
from farelake.operators.customers import TIMING_COLUMNS
from farelake.operators.metrics import ranking_metrics
from farelake.operators.profiling import require_no_missing_values
from farelake.sources.layers import LayerVersion
from farelake.sources.tables import create_literal_df

FULL_MODEL = "none"
FEATURE_GROUPS = {
    "monetary": ["gmv_total_log"],
    "frequency": ["purchase_count_log"],
    "recency": ["recency_days_log", "lifetime_days_log"],
    "loyalty": ["loyalty"],
    "behaviour": [
        "destination_count_log",
        "popularity_mean_log",
        "weekend_share",
        "holiday_share",
        "tickets_mean",
        "round_trip_share",
    ],
    "timing": [*TIMING_COLUMNS, "days_to_next_holiday"],
    "segment": SEGMENT_INDICATORS,
}


def ablate_features(
    dataset: DataFrame,
    out: LayerVersion,
    feature_groups: Mapping[str, Collection[str]] = FEATURE_GROUPS,
    fold_column: str | None = None,
    strategy: Strategy | None = None,
) -> None:
    """Cross-validate a baseline with all features (labeled ``none``) and one model per excluded feature group.

    Writes out-of-fold ``predictions`` for every customer and one ``summary`` row per model. Unknown feature names
    in a group are ignored, and null feature values fail the job. Folds are stratified unless ``fold_column`` is set.
    """
    strategy = strategy or Strategy(
        LogisticRegression(family="binomial", regParam=0.01)
    )
    feature_sets = {
        name: model_features(excluded)
        for name, excluded in {FULL_MODEL: (), **feature_groups}.items()
    }
    require_no_missing_values(dataset, sorted(set().union(*feature_sets.values())))
    write_lock = Lock()

    def write_out_of_fold_predictions(name: str) -> None:
        with cached_examples(
            dataset, feature_sets[name], fold_column=fold_column
        ) as examples:
            scored_df = strategy.held_out_scores(examples, [{}]).withColumn(
                "left_out", lit(name)
            )
            predictions_df = scored_df.selectExpr(
                "left_out", "customer", "fold", "target", "score AS probability"
            )
            with write_lock:
                out.append("predictions", predictions_df)

    # Each model caches the dataset twice: once as its training examples and once internally during the fit.
    parallelism = fits_at_once(out.spark, 2 * dataset.count())
    run_concurrently(
        out.spark,
        *[partial(write_out_of_fold_predictions, name) for name in feature_sets],
        at_once=parallelism
    )
    scores_df = out.read("predictions").withColumnRenamed("probability", "score")
    avg_precision = {
        row.left_out: row.average_precision
        for row in ranking_metrics(scores_df, ["left_out"]).collect()
    }
    summary_df = create_literal_df(
        out.spark,
        [
            (name, len(features), avg_precision[name])
            for name, features in feature_sets.items()
        ],
        "left_out string, feature_count int, average_precision double",
    )
    avg_precision_drop = lit(avg_precision[FULL_MODEL]) - col("average_precision")
    out.write(
        "summary", summary_df.withColumn("average_precision_drop", avg_precision_drop)
    )
