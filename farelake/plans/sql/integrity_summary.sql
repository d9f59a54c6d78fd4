-- uses: checked_records
SELECT count(*) AS row_count,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_row) FROM purchases)) AS repeated_records,
    count(DISTINCT booking_id) AS distinct_bookings,
    count(*) - count(booking_id) AS null_bookings,
    min(date_purchase) AS min_date_text,
    max(date_purchase) AS max_date_text,
    min(purchase_date) AS first_date,
    max(purchase_date) AS last_date,
    count(*) - count(purchase_date) AS invalid_dates
FROM purchases JOIN checked_records USING (source_row)
