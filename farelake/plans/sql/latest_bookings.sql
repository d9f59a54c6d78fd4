-- The last row of each booking in the purchase log.
SELECT * EXCLUDE (source_row)
FROM purchases
WHERE nk_ota_localizer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nk_ota_localizer_id ORDER BY source_row DESC) = 1
