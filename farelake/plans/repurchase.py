"""Repurchase and next-route prediction: labels, baselines, models and campaign targeting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from farelake.concurrency import run_concurrently
from farelake.jobs import repurchase as jobs
from farelake.jobs.ablation import ablate_features
from farelake.jobs.recommendations import build_recommendations
from farelake.jobs.silver import read_split, write_splits
from farelake.jobs.snapshots import build_snapshots
from farelake.models import classifiers, next_route, tuning
from farelake.models.repurchase import (
    MODEL_FEATURES,
    Campaign,
    RepurchaseData,
    RepurchaseModel,
)
from farelake.operators import metrics, repurchase, retention
from farelake.operators.cleaning import filter_valid_records
from farelake.operators.customers import compute_customer_value
from farelake.operators.history import PurchaseHistory
from farelake.operators.holidays import HISTORY_YEARS
from farelake.operators.repurchase import HORIZON_DAYS
from farelake.operators.splitting import TEST, TRAIN, VAL
from farelake.plans.inputs import load_history, run_segmentation_in_scratch
from farelake.sources.layers import Layer
from farelake.sources.tables import create_literal_df, read_table


def _build_labelled_customers(
    history: PurchaseHistory, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    customers_df = compute_customer_value(history.train, history.cutoff())
    return repurchase.with_target(
        customers_df, history.buyers_after(TRAIN, horizon_days)
    )


def repurchase_labels(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Label each train customer by whether they have a purchase in the val split within the horizon."""
    history = load_history(spark, data_dir)
    window_columns = repurchase.label_window_columns(history.cutoff(), horizon_days)
    return _build_labelled_customers(history, horizon_days).select(
        "customer", *window_columns, "target"
    )


def label_balance(
    spark: SparkSession, data_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Report the repurchase class balance and the number of buyers within the horizon, including new customers."""
    history = load_history(spark, data_dir)
    buyer_count = (
        history.buyers_after(TRAIN, horizon_days)
        .agg(count("*"))
        .scalar()
        .alias("window_buyers")
    )
    balance_df = repurchase.label_balance(
        _build_labelled_customers(history, horizon_days)
    )
    return balance_df.select(
        *repurchase.label_window_columns(history.cutoff(), horizon_days),
        buyer_count,
        "*"
    )


def repurchase_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the repurchase rates of one-time and repeat customers at each input cutoff and horizon."""
    purchases_df = filter_valid_records(read_table(spark, data_dir, "purchases"))
    return repurchase.backtest_repurchase_rates(
        purchases_df, read_table(spark, data_dir, "cutoff_dates")
    )


def baseline_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for the recency, frequency and monetary value baselines."""
    baseline_scores = {
        "recency": -col("recency_days"),
        "frequency": col("purchase_count"),
        "monetary": col("gmv_total"),
    }
    customers_df = _build_labelled_customers(load_history(spark, data_dir)).withColumns(
        baseline_scores
    )
    scored_df = customers_df.unpivot("target", list(baseline_scores), "scorer", "score")
    return metrics.ranking_metrics(scored_df, ["scorer"]).withColumnRenamed(
        "row_count", "customer_count"
    )


def baseline_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of targeting all customers who bought within each recency threshold."""
    scored_df = _build_labelled_customers(load_history(spark, data_dir)).withColumn(
        "score", -col("recency_days")
    )
    return metrics.with_label_metrics(metrics.threshold_counts(scored_df)).select(
        (-col("score")).alias("max_recency_days"),
        "tp",
        "fp",
        "fn",
        "tn",
        "precision",
        "recall",
        "f1",
    )


def repurchase_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the splits and segments, build the model dataset from them and return the stored rows."""
    history = load_history(spark, data_dir)
    features_df = history.customer_features()
    with Layer.in_scratch(spark, "splits").publish() as splits:
        segments_df, _ = run_concurrently(
            spark,
            lambda: run_segmentation_in_scratch(features_df).read("segments"),
            lambda: write_splits(
                history.rows,
                history.calendar,
                history.split,
                splits,
                in_date_order=False,
            ),
        )
    with Layer.in_scratch(spark, "repurchase").publish() as output:
        train_df = read_split(splits, TRAIN)
        val_df = read_split(splits, VAL)
        jobs.build_dataset(
            segments_df,
            train_df,
            val_df,
            history.calendar,
            output,
            holiday_years=HISTORY_YEARS,
        )
    return output.read("dataset")


def repurchase_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ten-trial random search for logistic regression and return average precision per held-out fold."""
    training_df = RepurchaseData(load_history(spark, data_dir)).training
    (search_result,) = tuning.random_search(
        training_df, MODEL_FEATURES, {"plain": classifiers.LogisticStrategy()}
    ).values()
    rows = [
        (
            trial_number,
            fold,
            trial.description,
            *fold_metrics,
            trial.mean_average_precision,
            trial is search_result.best,
        )
        for trial_number, trial in enumerate(search_result.trials, start=1)
        for fold, fold_metrics in enumerate(trial.folds, start=1)
    ]
    return create_literal_df(
        spark,
        rows,
        "trial int, fold int, setting string, customer_count bigint, positives bigint, "
        "average_precision double, mean_average_precision double, is_best boolean",
    )


def repurchase_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted and actual repurchase for the holdout period that follows training."""
    data = RepurchaseData(load_history(spark, data_dir))
    scored_df = classifiers.score(RepurchaseModel.fit(data).classifier, data.evaluation)
    return scored_df.select("customer", "target", "probability", "predicted")


def repurchase_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and save an unweighted and a class-weighted model, then compare them on the holdout period."""
    data = RepurchaseData(load_history(spark, data_dir))
    with Layer.in_scratch(spark, "strategies").publish() as output:
        jobs.compare_strategies(data.training, data.evaluation, output)
    return output.read("leaderboard")


def repurchase_feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the log-odds for every customer in the holdout period."""
    data = RepurchaseData(load_history(spark, data_dir))
    return classifiers.attribute(RepurchaseModel.fit(data).classifier, data.evaluation)


def repurchase_campaign_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all current customers with a saved model, assign deciles and flag those with a purchase in the feed."""
    history = load_history(spark, data_dir)
    with Layer.in_scratch(spark, "repurchase-model").publish() as saved_model:
        RepurchaseModel.fit(RepurchaseData(history)).save(saved_model)
    with Layer.in_scratch(spark, "campaign").publish() as output:
        jobs.score_campaign(history, saved_model, output)
    feed_df = filter_valid_records(
        read_table(spark, data_dir, "purchase_feed"), keep=()
    )
    buyers_df = repurchase.get_buyers_in_window(
        feed_df, history.cutoff(TEST), from_day=0
    )
    return repurchase.with_target(
        output.read("scores").drop("segment_name"), buyers_df, "bought"
    )


def campaign_value_tradeoff(
    spark: SparkSession, data_dir: str, campaign: Campaign | None = None
) -> DataFrame:
    """Compare campaign cost with expected incremental margin per persona and determine whom to contact."""
    history = load_history(spark, data_dir)
    return (campaign or Campaign()).tradeoff(
        RepurchaseModel.fit(RepurchaseData(history)).score(history)
    )


def next_route_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next route for each train customer who repurchases in the val split."""
    history = load_history(spark, data_dir)
    actual_df = next_route.get_first_routes(history.rows_after(TRAIN))
    predicted_df = next_route.RouteModel.fit(history.train, history.cutoff()).predict(
        history.train
    )
    return actual_df.join(predicted_df, "customer").withColumn(
        "is_hit", col("predicted_route") == col("actual_route")
    )


def route_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five routes that each train customer has not travelled and flag those they later purchased."""
    history = load_history(spark, data_dir)
    with Layer.in_scratch(spark, "recommendations").publish() as output:
        build_recommendations(
            history.train, history.rows.filter(~history.split.through(TRAIN)), output
        )
    return output.read("recommendations")


def customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time model features for every customer at each input cutoff, with the subsequent label."""
    history = load_history(spark, data_dir)
    with Layer.in_scratch(spark, "snapshots").publish() as output:
        build_snapshots(
            history.rows,
            read_table(spark, data_dir, "cutoff_dates"),
            history.calendar,
            output,
        )
    snapshots_df = output.read("snapshots")
    return snapshots_df.select("cutoff_id", *snapshots_df.drop("cutoff_id").columns)


def repurchase_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ablate each feature group and return the out-of-fold repurchase scores and the drop in average precision."""
    dataset_df = classifiers.with_stratified_folds(
        repurchase_dataset(spark, data_dir), ["customer"]
    )
    with Layer.in_scratch(spark, "ablation").publish() as output:
        ablate_features(output.write("dataset", dataset_df), output, fold_column="fold")
    scored_df = output.read("predictions").join(
        broadcast(output.read("summary")), "left_out"
    )
    measure_columns = (
        "feature_count",
        "probability",
        "average_precision",
        "average_precision_drop",
    )
    return scored_df.select("left_out", "customer", "fold", "target", *measure_columns)


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of new customers with a second purchase by elapsed days, per acquisition cohort."""
    history = load_history(spark, data_dir)
    return retention.compute_second_purchase_curve(
        history.train, history.holidays, history.cutoff()
    )
