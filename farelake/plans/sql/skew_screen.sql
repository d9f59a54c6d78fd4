-- uses: feature_values, gold_feature_diagnostics
WITH logged AS (
    SELECT feature,
        CASE WHEN count(*) < 3 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE skewness(ln(1 + value)) END
            AS log_skewness
    FROM feature_values
    WHERE value > -1
    GROUP BY feature
)
SELECT feature, (row_number() OVER (ORDER BY round(skewness, 9) DESC, feature))::INT AS rank, skewness, log_skewness
FROM gold_feature_diagnostics LEFT JOIN logged USING (feature)
WHERE abs(skewness) > 1
