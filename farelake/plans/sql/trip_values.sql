-- uses: checked_records
-- Every place and carrier of the history and the feed, with its column and row.
SELECT source, coalesce(source_row, delivery_id) AS row_id,
    unnest(['cidades', 'cidades', 'cidades', 'cidades', 'empresas', 'empresas']) AS domain,
    unnest([1, 2, 3, 4, 5, 6]) AS column_number,
    unnest([origin, destination, return_origin, return_destination, carrier, return_carrier]) AS value
FROM checked_records
WHERE source IN ('history', 'feed')
