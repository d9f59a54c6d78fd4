-- uses: repurchase_labels, window_buyers
SELECT max(cutoff_date) AS cutoff_date, max(limit_date) AS limit_date,
    (SELECT count(*) FROM window_buyers) AS window_buyers, count(*) AS customer_count,
    count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
    avg(target) AS positive_share, avg(1 - target) AS negative_share,
    negatives // nullif(positives, 0) AS negatives_per_positive
FROM repurchase_labels
