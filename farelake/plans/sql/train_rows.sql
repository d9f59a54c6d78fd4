-- uses: enriched_purchases
SELECT * FROM enriched_purchases WHERE split = 'train'
