-- uses: customer_rfm, window_buyers
SELECT customer, max(last_date) OVER () AS cutoff_date, cutoff_date + 30 AS limit_date,
    (customer IN (FROM window_buyers))::INT AS target
FROM customer_rfm
