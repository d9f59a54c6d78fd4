-- uses: feature_values
WITH summary AS (
    SELECT feature, count(*) - count(value) AS null_count, count(value) AS value_count,
        avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
        quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
        max(value) AS max_value,
        CASE WHEN value_count < 3 THEN NULL WHEN min_value = max_value THEN 0 ELSE skewness(value) END AS skewness,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM feature_values
    GROUP BY feature
), outliers AS (
    SELECT feature, count(*) FILTER (value < lower_fence - 1e-9 OR value > upper_fence + 1e-9) AS outlier_count
    FROM feature_values JOIN summary USING (feature)
    GROUP BY feature
)
SELECT *, 100 * outlier_count / nullif(value_count, 0) AS outlier_pct
FROM summary JOIN outliers USING (feature)
