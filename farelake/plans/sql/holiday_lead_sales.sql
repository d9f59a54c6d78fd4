-- uses: train_rows, covered_holidays
SELECT holiday_name, (holiday_date - purchase_date)::INT AS days_before,
    count(DISTINCT purchase_date) AS day_count, count(gmv) AS purchase_count,
    coalesce(sum(amount), 0)::DOUBLE AS gmv_total, gmv_total / day_count AS gmv_per_day
FROM train_rows JOIN covered_holidays ON holiday_date - purchase_date BETWEEN 0 AND 5
GROUP BY holiday_name, days_before
