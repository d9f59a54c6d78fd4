-- uses: cluster_features
SELECT customer,
    coalesce(
        (COLUMNS(* EXCLUDE customer) - avg(COLUMNS(* EXCLUDE customer)) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE customer)) OVER (), 0),
        0
    ) AS '\0'
FROM cluster_features
