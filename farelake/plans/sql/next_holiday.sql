SELECT cutoff_id, cutoff_date, min(h.holiday_date) AS holiday_date,
    arg_min(h.holiday_name, h.holiday_date) AS holiday_name,
    coalesce(min(h.holiday_date) - cutoff_date, 999)::INT AS days_until
FROM cutoff_dates
LEFT JOIN holiday_calendar h ON h.holiday_date > cutoff_date AND year(h.holiday_date) BETWEEN 2013 AND 2024
GROUP BY cutoff_id, cutoff_date
