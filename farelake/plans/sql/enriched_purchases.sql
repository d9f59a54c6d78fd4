-- uses: row_features, temporal_split, covered_holidays
-- Clean purchases with all row features, their split, and the amount as an exact decimal.
SELECT r.*, split, gmv::DECIMAL(38, 6) AS amount,
    (r.purchase_date IN (SELECT holiday_date FROM covered_holidays))::TINYINT AS is_holiday,
    EXISTS (FROM covered_holidays WHERE holiday_date - r.purchase_date BETWEEN 0 AND 5)::TINYINT AS near_holiday,
    count(*) FILTER (split = 'train') OVER (PARTITION BY origin, destination) AS popularity
FROM row_features r JOIN temporal_split USING (source_row)
