-- uses: clean_purchases
SELECT * FROM holiday_calendar
WHERE year(holiday_date) >= (SELECT year(min(purchase_date)) FROM clean_purchases)
    AND year(holiday_date) <= (SELECT year(max(purchase_date)) FROM clean_purchases)
