"""Every query must handle tables that are empty or contain a single purchase."""

from datetime import date, datetime

import pytest

from farelake.plans.catalog import all_queries
from tests.samples import format_csv_line, record, write_tables

QUERIES_REQUIRING_TRAINING_DATA = {
    "repurchase_random_search",
    "repurchase_holdout_scores",
    "repurchase_model_comparison",
    "repurchase_feature_attribution",
    "repurchase_campaign_scores",
    "campaign_value_tradeoff",
    "repurchase_feature_ablation",
}
FIXED_ROW_COUNTS = {
    "all_layers_run": 9,
    "column_profile": 13,
    "integrity_summary": 1,
    "cleaning_audit": 7,
    "same_carrier_rate": 1,
    "customer_ticket_summary": 1,
    "gold_feature_diagnostics": 17,
    "purchase_correlations": 45,
    "feature_pearson_matrix": 136,
    "feature_spearman_matrix": 136,
    "spearman_pair_tests": 5,
    "loglog_regressions": 6,
    "feature_vif": 17,
    "vif_elimination": 17,
    "label_balance": 1,
    "approx_feature_quantiles": 85,
    "approx_domain_sizes": 5,
}


@pytest.mark.parametrize("name", all_queries())
def test_empty_tables_return_empty_or_fixed_size_results(spark, tmp_path, name):
    write_tables(tmp_path)
    query = all_queries()[name]
    if name in QUERIES_REQUIRING_TRAINING_DATA:
        with pytest.raises(ValueError, match="no customers"):
            query(spark, str(tmp_path))
    else:
        assert len(query(spark, str(tmp_path)).collect()) == FIXED_ROW_COUNTS.get(
            name, 0
        )


@pytest.mark.parametrize("name", all_queries())
def test_single_purchase_produces_no_errors_or_nans(spark, tmp_path, name):
    write_tables(
        tmp_path,
        purchases=[(1, *record())],
        export_lines=[(1, "f.csv", format_csv_line(record()))],
        purchase_feed=[(1, datetime(2021, 1, 5), *record())],
        purchase_revisions=[(1, datetime(2021, 1, 5), *record())],
        cutoff_dates=[(1, date(2021, 1, 4), 30)],
    )
    rows = all_queries()[name](spark, str(tmp_path)).collect()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, len(rows))
    assert "nan" not in [str(value) for row in rows for value in row]
