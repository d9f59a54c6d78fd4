-- uses: customer_table
SELECT * FROM (
    SELECT customer, COLUMNS('_log$'), loyalty, weekend_share, holiday_share, tickets_mean, round_trip_share
    FROM customer_table
)
WHERE COLUMNS(*) IS NOT NULL
