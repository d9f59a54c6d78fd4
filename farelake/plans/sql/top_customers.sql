-- uses: customer_table
SELECT customer, (row_number() OVER (ORDER BY gmv_total DESC, customer))::INT AS rank,
    gmv_total, purchase_count, recency_days, top_carrier, loyalty
FROM customer_table
QUALIFY rank <= 20
