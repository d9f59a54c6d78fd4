-- uses: trip_values, code_dictionaries
WITH labelled AS (
    SELECT source, row_id,
        list(
            if(value = '0', '0', if(domain = 'cidades', 'Cidade_', 'Empresa_') || coalesce(code::VARCHAR, 'NA'))
            ORDER BY column_number
        ) AS labels,
        count(*) FILTER (value <> '0' AND code IS NULL) AS unknown_count
    FROM trip_values LEFT JOIN code_dictionaries USING (domain, value)
    GROUP BY source, row_id
)
SELECT source, row_id, labels[1] AS origin, labels[2] AS destination, labels[3] AS return_origin,
    labels[4] AS return_destination, labels[5] AS carrier, labels[6] AS return_carrier,
    unknown_count::INT AS unknown_count
FROM labelled
