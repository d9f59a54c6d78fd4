-- uses: enriched_purchases
SELECT source_row, purchase_year, purchase_month, purchase_day, weekday, is_weekend, is_holiday, near_holiday,
    regime, purchase_hour, day_period
FROM enriched_purchases
