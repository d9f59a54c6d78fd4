-- uses: train_rows
SELECT customer, CASE WHEN count(amount) > 0 THEN carrier END AS top_carrier,
    (100 * sum(amount))::DOUBLE / (100 * sum(sum(amount)) OVER (PARTITION BY customer))::DOUBLE AS loyalty
FROM train_rows
GROUP BY customer, carrier
QUALIFY row_number() OVER (PARTITION BY customer ORDER BY sum(amount) DESC NULLS LAST, carrier) = 1
