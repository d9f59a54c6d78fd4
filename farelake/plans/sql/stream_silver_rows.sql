-- uses: row_features, encode_new_batch, train_rows
SELECT delivery_id, customer, purchase_date, l.origin, l.destination, l.carrier, gmv, tickets, is_weekend,
    (purchase_date IN (SELECT holiday_date FROM holiday_calendar))::TINYINT AS is_holiday,
    EXISTS (FROM holiday_calendar WHERE holiday_date - purchase_date BETWEEN 0 AND 5)::TINYINT AS near_holiday,
    day_period, mirror_route, ticket_band,
    (SELECT count(*) FROM train_rows t WHERE t.origin = r.origin AND t.destination = r.destination) AS popularity
FROM row_features r JOIN encode_new_batch l USING (delivery_id)
