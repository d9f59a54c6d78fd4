-- uses: customer_table
-- One row per customer and numeric feature, nulls included.
SELECT customer, feature, value
FROM (
    SELECT customer,
        COLUMNS('_(total|mean|count|days|share)$|^(is_repeat|loyalty)$')::DOUBLE
    FROM customer_table
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE customer)))
