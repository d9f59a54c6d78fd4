-- uses: feature_values, skew_screen
-- The raw and logged values of the skewed features, each with the range and bandwidth of its series.
WITH skewed AS (SELECT * FROM feature_values SEMI JOIN skew_screen USING (feature)),
scaled AS (
    SELECT feature, 'raw' AS scale, value FROM skewed WHERE value IS NOT NULL
    UNION ALL
    SELECT feature, 'log', ln(1 + value) FROM skewed WHERE value > -1
)
SELECT *, min(value) OVER series AS low, max(value) OVER series AS high,
    stddev_samp(value) OVER series * pow(count(*) OVER series, -0.2) AS bandwidth
FROM scaled
WINDOW series AS (PARTITION BY feature, scale)
QUALIFY low < high
