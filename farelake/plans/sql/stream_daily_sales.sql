-- uses: clean_deliveries
SELECT purchase_date, carrier, count(gmv) AS purchase_count,
    coalesce(sum(gmv::DECIMAL(38, 6)), 0)::DOUBLE AS gmv_total,
    coalesce(sum(tickets), 0)::BIGINT AS tickets_total, gmv_total / nullif(tickets_total, 0) AS price_per_ticket
FROM clean_deliveries
GROUP BY purchase_date, carrier
