-- uses: customer_table
SELECT if(is_repeat = 1, 'Recorrente', 'One-Shot') AS buyer_type, count(*) AS customer_count,
    count(*) / sum(count(*)) OVER () AS customer_share,
    median(gmv_total) AS gmv_total_median, median(tickets_mean) AS tickets_mean_median,
    median(recency_days) AS recency_days_median, median(destination_count) AS destination_count_median,
    median(loyalty) AS loyalty_median, avg(holiday_share) AS holiday_share_mean
FROM customer_table
GROUP BY is_repeat
