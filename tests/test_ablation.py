import pytest
from farelake.plans.repurchase import repurchase_feature_ablation
from tests.brute_force import average_precision

FEATURE_COUNTS = dict(
    none=21,
    monetary=20,
    frequency=20,
    recency=19,
    loyalty=20,
    behaviour=15,
    timing=16,
    segment=16,
)


def test_every_model_scores_every_customer_on_the_same_stratified_folds(
    spark, data_dir
):
    predictions_by_model = dict(
        list(
            repurchase_feature_ablation(spark, data_dir).toPandas().groupby("left_out")
        )
    )
    assert {
        name: predictions.feature_count.max()
        for name, predictions in predictions_by_model.items()
    } == FEATURE_COUNTS
    for predictions in predictions_by_model.values():
        predictions = predictions.sort_values("customer")
        assert list(predictions.customer) == sorted(
            set(predictions_by_model["none"].customer)
        )
        assert (
            predictions.fold == predictions.groupby("target").cumcount() % 3 + 1
        ).all() and predictions.probability.between(0, 1).all()
        expected_ap = average_precision(predictions.target, predictions.probability)
        assert predictions.average_precision.max() == pytest.approx(expected_ap)
        assert predictions.average_precision_drop.max() == pytest.approx(
            predictions_by_model["none"].average_precision.max() - expected_ap
        )
