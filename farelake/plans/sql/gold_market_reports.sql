-- uses: silver_build
WITH cells AS (
    UNPIVOT (
        SELECT gmv, tickets AS ticket_count, regime, carrier, route,
            COLUMNS('^(purchase_year|purchase_month|tickets|same_carrier)$')::VARCHAR,
            ['Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb', 'Dom'][weekday + 1] AS weekday
        FROM silver_build
        WHERE split = 'train'
    ) ON COLUMNS(* EXCLUDE (gmv, ticket_count)) INTO NAME dimension VALUE member
)
SELECT dimension, member, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS row_share,
    count(gmv) AS purchase_count, coalesce(sum(gmv), 0) AS gmv_total, avg(gmv) AS gmv_mean,
    coalesce(sum(ticket_count), 0)::BIGINT AS tickets_total, avg(ticket_count) AS tickets_mean
FROM cells
GROUP BY dimension, member
