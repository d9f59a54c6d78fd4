-- uses: train_rows
SELECT regime, coalesce(sum(amount), 0)::DOUBLE AS gmv_total, count(gmv) AS purchase_count,
    round_even(gmv_total / nullif(purchase_count, 0) * 100, 0) / 100 AS gmv_mean,
    round_even(avg(tickets) * 100, 0) / 100 AS tickets_mean
FROM train_rows
GROUP BY regime
