SELECT DISTINCT delivery_id, received_at::DATE AS received_date, * EXCLUDE (delivery_id, received_at)
FROM purchase_feed
