-- uses: skewed_series
WITH grid AS (SELECT *, unnest(range(200)) AS point FROM skewed_series),
curves AS (
    SELECT feature, scale, point::INT AS point, any_value(x) AS x, any_value(bandwidth) AS bandwidth,
        avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM (SELECT *, low + point * (high - low) / 199 AS x FROM grid)
    GROUP BY feature, scale, point
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
