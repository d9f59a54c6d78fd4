-- uses: train_rows
WITH regimes AS (
    SELECT customer, regime AS main_regime
    FROM train_rows
    GROUP BY customer, regime
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY count(*) DESC, regime) = 1
)
SELECT customer, count(DISTINCT destination) AS destination_count, count(DISTINCT carrier) AS carrier_count,
    sum(near_holiday)::BIGINT AS holiday_count, sum(mirror_route)::BIGINT AS round_trip_count,
    round_even(holiday_count / nullif(count(gmv), 0) * 10000, 0) / 10000 AS holiday_share,
    round_even(round_trip_count / nullif(count(gmv), 0) * 10000, 0) / 10000 AS round_trip_share,
    sum(is_weekend) / count(*) AS weekend_share, sum(popularity) / count(*) AS popularity_mean, main_regime
FROM train_rows JOIN regimes USING (customer)
GROUP BY customer, main_regime
