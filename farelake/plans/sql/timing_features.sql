-- uses: train_rows
WITH gaps AS (
    SELECT *, purchase_date - lag(purchase_date) OVER (PARTITION BY customer ORDER BY purchase_date) AS gap
    FROM train_rows
), ahead AS (
    SELECT holiday_date - (SELECT max(purchase_date) FROM train_rows) AS days
    FROM holiday_calendar
    WHERE year(holiday_date) BETWEEN 2013 AND 2024
)
SELECT customer,
    coalesce(count(*) FILTER (purchase_month IN (1, 7, 12)) / nullif(count(gmv), 0), 0) AS high_season_share,
    coalesce(count(*) FILTER (purchase_month IN (1, 7, 11, 12)) / nullif(count(gmv), 0), 0) AS vacation_share,
    month(max(purchase_date))::INT AS last_purchase_month,
    coalesce(avg(gap), 9999) AS mean_gap_days,
    (SELECT coalesce(min(days), 999)::INT FROM ahead WHERE days > 0) AS days_to_next_holiday
FROM gaps
GROUP BY customer
