-- uses: customer_rfm
SELECT tickets_total, count(*) AS customer_count, 100 * count(*) / sum(count(*)) OVER () AS customer_pct
FROM customer_rfm
GROUP BY tickets_total
ORDER BY tickets_total
LIMIT 10
