-- uses: clean_purchases
WITH numbered AS (
    SELECT *, count(*) OVER () AS n,
        row_number() OVER (ORDER BY purchase_date, booking_id NULLS LAST, source_row) AS place
    FROM clean_purchases
)
SELECT source_row, purchase_date,
    CASE WHEN place > n - n // 5 THEN 'test' WHEN place > n - n // 5 - n // 10 THEN 'val' ELSE 'train' END AS split
FROM numbered
