-- uses: checked_records
SELECT * EXCLUDE (source, delivery_id, received_date, outcome)
FROM checked_records
WHERE source = 'history' AND outcome = 'ok'
