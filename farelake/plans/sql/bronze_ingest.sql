-- uses: parsed_lines
SELECT line_id AS source_row,
    fields[1] AS nk_ota_localizer_id,
    fields[2] AS fk_contact,
    fields[3] AS date_purchase,
    fields[4] AS time_purchase,
    fields[5] AS place_origin_departure,
    fields[6] AS place_destination_departure,
    fields[7] AS place_origin_return,
    fields[8] AS place_destination_return,
    fields[9] AS fk_departure_ota_bus_company,
    fields[10] AS fk_return_ota_bus_company,
    try_cast(nullif(fields[11], 'NaN') AS DOUBLE) AS gmv_success,
    try_cast(fields[12] AS BIGINT) AS total_tickets_quantity_success
FROM parsed_lines
WHERE verdict = 'accepted'
