-- uses: customer_table, customer_codes
SELECT label AS customer, first_date, last_date, main_regime, purchase_count, destination_count, recency_days,
    lifetime_days, gmv_total, tickets_mean, weekend_share, popularity_mean, holiday_share, round_trip_share,
    loyalty, COLUMNS('_log$')
FROM customer_table t JOIN customer_codes ON t.customer = coalesce(fk_contact, '-1')
