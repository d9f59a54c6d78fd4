-- uses: train_rows
SELECT holiday_date, holiday_name, coalesce(sum(amount), 0)::DOUBLE AS gmv_total,
    count(gmv) AS purchase_count, coalesce(sum(tickets), 0)::BIGINT AS tickets_total
FROM train_rows JOIN holiday_calendar ON holiday_date = purchase_date
GROUP BY holiday_date, holiday_name
