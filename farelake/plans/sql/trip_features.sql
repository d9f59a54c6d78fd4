-- uses: row_features
SELECT source_row, route, return_route, same_carrier, mirror_route, carrier_pair, ticket_band
FROM row_features
WHERE source = 'history'
