-- uses: enriched_purchases
SELECT source_row, split, popularity FROM enriched_purchases
