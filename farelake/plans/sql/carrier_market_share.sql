-- uses: train_rows
SELECT carrier, (row_number() OVER (ORDER BY count(*) DESC, carrier))::INT AS rank, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM train_rows
GROUP BY carrier
QUALIFY rank <= 10
