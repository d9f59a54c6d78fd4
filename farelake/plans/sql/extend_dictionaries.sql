-- uses: trip_values
SELECT domain, value,
    row_number() OVER (PARTITION BY domain ORDER BY min([(source = 'feed')::INT, column_number, row_id])) - 1 AS code,
    bool_and(source = 'feed') AS is_new
FROM trip_values
WHERE value <> '0'
GROUP BY domain, value
