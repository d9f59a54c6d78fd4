-- uses: skewed_series
SELECT feature, scale, bin::INT AS bin,
    low + bin * (high - low) / 50 AS bin_start, low + (bin + 1) * (high - low) / 50 AS bin_end,
    count(*) FILTER (least(floor(50 * (value - low) / (high - low) + 1e-9), 49) = bin) AS customer_count
FROM (SELECT *, unnest(range(50)) AS bin FROM skewed_series)
GROUP BY feature, scale, bin, low, high
