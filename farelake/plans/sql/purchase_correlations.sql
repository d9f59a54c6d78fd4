-- uses: train_rows
WITH cells AS (
    UNPIVOT (
        SELECT source_row, gmv, tickets, weekday, is_weekend, is_holiday, near_holiday, purchase_hour,
            same_carrier, mirror_route, popularity
        FROM train_rows
    ) ON COLUMNS(* EXCLUDE source_row) INTO NAME feature VALUE value
)
SELECT x.feature AS feature_x, y.feature AS feature_y, count(*) AS pair_count,
    nullif(corr(x.value, y.value), 'NaN'::DOUBLE) AS r
FROM cells x JOIN cells y ON x.source_row = y.source_row AND x.feature < y.feature
GROUP BY ALL
