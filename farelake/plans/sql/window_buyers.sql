-- uses: enriched_purchases, train_rows
SELECT DISTINCT customer
FROM enriched_purchases
WHERE split = 'val' AND purchase_date <= (SELECT max(purchase_date) + 30 FROM train_rows)
