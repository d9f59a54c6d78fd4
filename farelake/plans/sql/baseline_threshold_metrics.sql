-- uses: repurchase_labels, customer_rfm
WITH counts AS (
    SELECT DISTINCT recency_days AS max_recency_days,
        (sum(target) OVER reached)::BIGINT AS tp, (sum(1 - target) OVER reached)::BIGINT AS fp,
        (sum(target) OVER ())::BIGINT - tp AS fn, (sum(1 - target) OVER ())::BIGINT - fp AS tn
    FROM repurchase_labels JOIN customer_rfm USING (customer)
    WINDOW reached AS (ORDER BY recency_days)
)
SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    2 * tp / (2 * tp + fp + fn) AS f1
FROM counts
