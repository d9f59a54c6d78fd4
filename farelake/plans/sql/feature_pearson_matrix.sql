-- uses: feature_pairs
SELECT feature_x, feature_y, count(*) AS pair_count, nullif(corr(x, y), 'NaN'::DOUBLE) AS r
FROM feature_pairs
WHERE feature_x < feature_y
GROUP BY ALL
