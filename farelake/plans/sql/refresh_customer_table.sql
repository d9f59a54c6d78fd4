-- uses: checked_records
WITH everything AS (
    SELECT *, sum(gmv) OVER (PARTITION BY customer, carrier) AS carrier_gmv
    FROM checked_records
    WHERE source IN ('history', 'feed') AND outcome = 'ok'
)
SELECT customer, count(gmv) AS purchase_count, coalesce(sum(gmv::DECIMAL(38, 6)), 0)::DOUBLE AS gmv_total,
    coalesce(sum(tickets), 0)::BIGINT AS tickets_total,
    min(purchase_date) AS first_date, max(purchase_date) AS last_date,
    (SELECT max(purchase_date) FROM everything) - last_date AS recency_days,
    count(DISTINCT destination) AS destination_count, max(carrier_gmv) / sum(gmv) AS loyalty,
    CASE WHEN bool_and(source = 'history') THEN 'kept' WHEN bool_and(source = 'feed') THEN 'inserted'
        ELSE 'updated' END AS status
FROM everything
GROUP BY customer
