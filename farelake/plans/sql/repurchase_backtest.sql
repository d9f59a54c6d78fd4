-- uses: clean_purchases
WITH per_customer AS (
    SELECT cutoff_id, customer,
        if(count(gmv) FILTER (purchase_date <= cutoff_date) > 1, 'Recorrente', 'One-Shot') AS buyer_type,
        bool_or(purchase_date > cutoff_date) AS returned,
        sum(gmv) FILTER (purchase_date > cutoff_date) AS spent
    FROM cutoff_dates JOIN clean_purchases ON purchase_date - cutoff_date <= greatest(horizon_days, 0)
    GROUP BY cutoff_id, customer
    HAVING bool_or(purchase_date <= cutoff_date)
)
SELECT cutoff_id, buyer_type, count(*) AS customer_count, count(*) FILTER (returned) AS positives,
    positives / customer_count AS repurchase_rate, coalesce(sum(spent), 0) AS window_gmv
FROM per_customer
GROUP BY cutoff_id, buyer_type
