-- uses: checked_records
SELECT date_trunc('month', purchase_date)::DATE AS month_start,
    count(gmv) FILTER (source = 'before') AS purchases_before,
    count(gmv) FILTER (source = 'after') AS purchases_after,
    coalesce(sum(gmv::DECIMAL(38, 6)) FILTER (source = 'before'), 0)::DOUBLE AS gmv_before,
    coalesce(sum(gmv::DECIMAL(38, 6)) FILTER (source = 'after'), 0)::DOUBLE AS gmv_after,
    coalesce(sum(if(source = 'after', gmv, -gmv)::DECIMAL(38, 6)), 0)::DOUBLE AS gmv_change
FROM checked_records
WHERE source IN ('before', 'after') AND outcome = 'ok'
GROUP BY month_start
