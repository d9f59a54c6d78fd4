-- uses: gold_feature_diagnostics
SELECT * FROM gold_feature_diagnostics WHERE feature = 'tickets_total'
