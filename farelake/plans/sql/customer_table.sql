-- uses: customer_rfm, customer_behaviour, customer_loyalty
SELECT *,
    ln(1 + gmv_total) AS gmv_total_log, ln(1 + purchase_count) AS purchase_count_log,
    ln(1 + recency_days) AS recency_days_log, ln(1 + lifetime_days) AS lifetime_days_log,
    ln(1 + destination_count) AS destination_count_log, ln(1 + popularity_mean) AS popularity_mean_log
FROM customer_rfm JOIN customer_behaviour USING (customer) JOIN customer_loyalty USING (customer)
