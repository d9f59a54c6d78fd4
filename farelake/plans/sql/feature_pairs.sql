-- uses: feature_values
-- Both values of every ordered pair of features, for the customers that have both.
SELECT a.feature AS feature_x, b.feature AS feature_y, a.value AS x, b.value AS y
FROM feature_values a JOIN feature_values b USING (customer)
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
