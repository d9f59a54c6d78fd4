-- uses: latest_bookings
WITH winners AS (
    SELECT * FROM purchase_revisions
    WHERE nk_ota_localizer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nk_ota_localizer_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT *, NULL::BIGINT AS revision_id, 'kept' AS status
FROM latest_bookings ANTI JOIN winners USING (nk_ota_localizer_id)
UNION ALL
SELECT * EXCLUDE (revision_id, revised_at), revision_id,
    if(nk_ota_localizer_id IN (SELECT nk_ota_localizer_id FROM latest_bookings), 'updated', 'inserted')
FROM winners
