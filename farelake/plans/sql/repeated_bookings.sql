WITH versions AS (
    SELECT nk_ota_localizer_id, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (source_row) FROM purchases)
    GROUP BY ALL
)
SELECT nk_ota_localizer_id AS booking_id, count(*) AS row_count, version_count,
    min(source_row) AS first_source_row, max(source_row) AS last_source_row
FROM purchases JOIN versions USING (nk_ota_localizer_id)
GROUP BY ALL
HAVING count(*) > 1
