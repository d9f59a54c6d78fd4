-- Every export line with its fields and its verdict.
WITH cut AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw FROM export_lines
), unquoted AS (
    SELECT *, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields FROM cut
)
SELECT line_id, file_name, fields,
    CASE
        WHEN line_text = '' THEN 'empty'
        WHEN len(raw) <> 12 OR array_to_string(raw, ',') <> line_text THEN 'bad_shape'
        WHEN fields = [
            'nk_ota_localizer_id', 'fk_contact', 'date_purchase', 'time_purchase',
            'place_origin_departure', 'place_destination_departure', 'place_origin_return',
            'place_destination_return', 'fk_departure_ota_bus_company', 'fk_return_ota_bus_company',
            'gmv_success', 'total_tickets_quantity_success'
        ] THEN 'header'
        WHEN NOT regexp_full_match(fields[11], 'NaN|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            OR NOT regexp_full_match(fields[12], '[+-]?[0-9]+')
            OR (fields[12] IS NOT NULL AND try_cast(fields[12] AS BIGINT) IS NULL) THEN 'bad_number'
        ELSE 'accepted'
    END AS verdict
FROM unquoted
