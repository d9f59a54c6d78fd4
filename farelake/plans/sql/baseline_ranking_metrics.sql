-- uses: repurchase_labels, customer_rfm
WITH scored AS (
    SELECT target, unnest(['recency', 'frequency', 'monetary']) AS scorer,
        unnest([-recency_days, purchase_count, gmv_total]) AS score
    FROM repurchase_labels JOIN customer_rfm USING (customer)
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        avg(target) OVER (PARTITION BY scorer ORDER BY score DESC) AS precision_here
    FROM scored
    WINDOW rising AS (PARTITION BY scorer ORDER BY score)
)
SELECT scorer, count(*) AS customer_count, sum(target)::BIGINT AS positives,
    (sum(mean_rank * target) - positives * (positives + 1) / 2)
        / nullif(positives * (customer_count - positives), 0) AS auc_roc,
    avg(precision_here) FILTER (target = 1) AS average_precision
FROM ranked
GROUP BY scorer
