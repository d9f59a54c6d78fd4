-- uses: enriched_purchases, train_rows
SELECT split, count(*) AS row_count, min(purchase_date) AS first_date, max(purchase_date) AS last_date,
    coalesce(sum(amount), 0)::DOUBLE AS gmv_total,
    100 * avg(near_holiday) AS near_holiday_pct,
    count(DISTINCT customer) AS customer_count,
    count(DISTINCT customer) FILTER (customer NOT IN (SELECT customer FROM train_rows)) AS new_customer_count,
    count(*) FILTER (popularity = 0) AS unseen_route_rows
FROM enriched_purchases
GROUP BY split
