-- uses: enriched_purchases, trip_labels, customer_codes
SELECT e.source_row, booking_id, c.label AS customer, purchase_date,
    l.origin, l.destination, l.return_origin, l.return_destination, l.carrier, l.return_carrier,
    gmv, tickets, e.time_purchase, purchase_year, purchase_month, purchase_day, weekday, is_weekend,
    is_holiday, near_holiday, regime, purchase_hour, day_period,
    l.origin || ' -> ' || l.destination AS route,
    if(l.return_destination = '0', 'Sem Volta', l.return_origin || ' -> ' || l.return_destination) AS return_route,
    same_carrier, mirror_route, l.carrier || ' + ' || l.return_carrier AS carrier_pair, ticket_band, split
FROM enriched_purchases e
JOIN trip_labels l ON l.source = 'history' AND l.row_id = e.source_row
JOIN purchases p ON p.source_row = e.source_row
JOIN customer_codes c ON c.fk_contact IS NOT DISTINCT FROM p.fk_contact
