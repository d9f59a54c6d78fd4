-- uses: latest_bookings, merge_revisions
-- Every set of purchase records, conformed and with the first cleaning rule that each breaks.
WITH records AS (
    SELECT 'history' AS source, * FROM purchases
    UNION ALL BY NAME SELECT DISTINCT 'feed' AS source, * FROM purchase_feed
    UNION ALL BY NAME SELECT 'before' AS source, * FROM latest_bookings
    UNION ALL BY NAME SELECT 'after' AS source, * FROM merge_revisions
), conformed AS (
    SELECT source, source_row, delivery_id, received_at::DATE AS received_date,
        nk_ota_localizer_id AS booking_id,
        coalesce(fk_contact, '-1') AS customer,
        CASE WHEN regexp_full_match(date_purchase, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_purchase >= '0001'
            THEN try_cast(date_purchase AS DATE) END AS purchase_date,
        coalesce(place_origin_departure, '0') AS origin,
        coalesce(place_destination_departure, '0') AS destination,
        coalesce(place_origin_return, '0') AS return_origin,
        coalesce(place_destination_return, '0') AS return_destination,
        coalesce(fk_departure_ota_bus_company, '0') AS carrier,
        coalesce(fk_return_ota_bus_company, '0') AS return_carrier,
        CASE WHEN isfinite(gmv_success) THEN gmv_success END AS gmv,
        try_cast(total_tickets_quantity_success AS SMALLINT) AS tickets
    FROM records
)
SELECT *,
    CASE
        WHEN purchase_date IS NULL THEN 'data_invalida'
        WHEN gmv <= 0 THEN 'gmv_negativo_ou_zero'
        WHEN origin = destination THEN 'origem_igual_destino'
        WHEN return_destination <> '0' AND return_destination <> origin THEN 'inconsistencia_ida_volta'
        WHEN return_destination <> '0' AND tickets = 1 THEN 'ticket_unico_com_volta'
        ELSE 'ok'
    END AS outcome
FROM conformed
