-- uses: train_rows
SELECT origin, destination, row_number() OVER busiest AS rank, count(*) AS row_count,
    (sum(count(*)) OVER busiest)::BIGINT AS cumulative_count,
    cumulative_count / sum(count(*)) OVER () AS cumulative_share,
    5 * cumulative_count <= 4 * sum(count(*)) OVER () AS in_core
FROM train_rows
GROUP BY origin, destination
WINDOW busiest AS (ORDER BY count(*) DESC, origin, destination)
