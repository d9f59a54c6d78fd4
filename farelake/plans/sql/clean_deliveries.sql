-- uses: checked_records
SELECT * FROM checked_records WHERE source = 'feed' AND outcome = 'ok'
