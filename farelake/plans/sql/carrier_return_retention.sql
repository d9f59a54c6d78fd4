-- uses: train_rows
WITH rivals AS (
    SELECT carrier, return_carrier AS top_rival
    FROM train_rows
    WHERE return_carrier NOT IN ('0', carrier)
    GROUP BY carrier, return_carrier
    QUALIFY row_number() OVER (PARTITION BY carrier ORDER BY count(*) DESC, return_carrier) = 1
)
SELECT carrier, count(*) AS row_count, sum(same_carrier)::BIGINT AS same_carrier_count,
    100 * avg(same_carrier) AS same_carrier_pct,
    count(*) FILTER (return_carrier NOT IN ('0', carrier)) AS other_carrier_count, top_rival
FROM train_rows LEFT JOIN rivals USING (carrier)
GROUP BY carrier, top_rival
