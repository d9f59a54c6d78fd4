-- uses: clean_deliveries
WITH gaps AS (
    SELECT *, purchase_date - lag(purchase_date) OVER (PARTITION BY customer ORDER BY purchase_date) AS gap
    FROM clean_deliveries
)
SELECT customer, count(gmv) AS purchase_count, coalesce(sum(gmv::DECIMAL(38, 6)), 0)::DOUBLE AS gmv_total,
    min(purchase_date) AS first_date, max(purchase_date) AS last_date, coalesce(avg(gap), 9999) AS mean_gap_days,
    last(origin ORDER BY purchase_date, delivery_id) AS last_origin,
    last(destination ORDER BY purchase_date, delivery_id) AS last_destination
FROM gaps
GROUP BY customer
