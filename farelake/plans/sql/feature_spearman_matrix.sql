-- uses: feature_pairs
WITH ranked AS (
    SELECT feature_x, feature_y,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM feature_pairs
    WHERE feature_x < feature_y
    WINDOW by_x AS (PARTITION BY feature_x, feature_y ORDER BY x),
        by_y AS (PARTITION BY feature_x, feature_y ORDER BY y)
)
SELECT feature_x, feature_y, count(*) AS pair_count, nullif(corr(rank_x, rank_y), 'NaN'::DOUBLE) AS rho
FROM ranked
GROUP BY ALL
