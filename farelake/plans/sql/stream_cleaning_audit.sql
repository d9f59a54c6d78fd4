-- uses: checked_records
SELECT received_date, outcome, count(*) AS row_count, count(*) FILTER (received_date - purchase_date > 1) AS late_count
FROM checked_records
WHERE source = 'feed'
GROUP BY received_date, outcome
