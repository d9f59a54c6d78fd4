-- uses: train_rows
SELECT customer, coalesce(sum(amount), 0)::DOUBLE AS gmv_total, gmv_total / nullif(count(gmv), 0) AS gmv_mean,
    count(gmv) AS purchase_count,
    coalesce(sum(tickets), 0)::BIGINT AS tickets_total, tickets_total / nullif(count(tickets), 0) AS tickets_mean,
    min(purchase_date) AS first_date, max(purchase_date) AS last_date,
    (SELECT max(purchase_date) FROM train_rows) - last_date AS recency_days,
    last_date - first_date AS lifetime_days,
    (purchase_count > 1)::INT AS is_repeat
FROM train_rows
GROUP BY customer
