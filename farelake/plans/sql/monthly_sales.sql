-- uses: train_rows
SELECT date_trunc('month', purchase_date)::DATE AS month_start,
    coalesce(sum(amount), 0)::DOUBLE AS gmv_total,
    coalesce(sum(tickets), 0)::BIGINT AS tickets_total,
    gmv_total / nullif(tickets_total, 0) AS price_per_ticket,
    month_start BETWEEN DATE '2020-03-01' AND DATE '2023-05-01' AS in_pandemic
FROM train_rows
GROUP BY month_start
