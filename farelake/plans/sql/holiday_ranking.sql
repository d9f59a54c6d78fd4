-- uses: train_rows
WITH means AS (
    SELECT holiday_name, count(DISTINCT holiday_date) AS occurrences,
        round_even(coalesce(sum(amount) * 100, 0)::DOUBLE / occurrences, 0) / 100 AS gmv_mean,
        round_even(count(gmv) * 100 / occurrences, 0) / 100 AS purchases_mean,
        round_even(coalesce(sum(tickets) * 100, 0) / occurrences, 0) / 100 AS tickets_mean
    FROM train_rows JOIN holiday_calendar ON holiday_date = purchase_date
    WHERE year(holiday_date) BETWEEN 2013 AND 2024
    GROUP BY holiday_name
)
SELECT holiday_name, (row_number() OVER (ORDER BY gmv_mean DESC, holiday_name))::INT AS rank,
    * EXCLUDE (holiday_name)
FROM means
