-- uses: train_rows
SELECT count(*) AS row_count, 100 * avg(same_carrier) AS same_carrier_pct,
    count(*) FILTER (return_destination <> '0') AS round_trip_count,
    100 * avg(same_carrier) FILTER (return_destination <> '0') AS round_trip_same_carrier_pct
FROM train_rows
