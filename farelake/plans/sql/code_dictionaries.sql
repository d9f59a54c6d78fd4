-- uses: trip_values
SELECT domain, value, row_number() OVER (PARTITION BY domain ORDER BY min([column_number, row_id])) - 1 AS code
FROM trip_values
WHERE source = 'history' AND value <> '0'
GROUP BY domain, value
