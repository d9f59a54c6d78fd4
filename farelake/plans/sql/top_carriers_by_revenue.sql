-- uses: train_rows
SELECT carrier, (row_number() OVER (ORDER BY coalesce(sum(amount), 0) DESC, carrier))::INT AS rank,
    coalesce(sum(amount), 0)::DOUBLE AS gmv_total, count(gmv) AS purchase_count, avg(gmv) AS gmv_mean
FROM train_rows
GROUP BY carrier
QUALIFY rank <= 10
