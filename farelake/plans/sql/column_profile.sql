WITH cells AS (
    UNPIVOT (SELECT {'type': lower(typeof(COLUMNS(*))), 'text': COLUMNS(*)::VARCHAR} AS '\0' FROM purchases)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name,
    replace(cell.type, 'varchar', 'string') AS data_type,
    if(cell.type = 'varchar', 'categorical', 'numeric') AS kind,
    count(*) AS row_count,
    count(cell.text) FILTER (NOT (cell.type = 'double' AND cell.text LIKE '%nan')) AS non_null_count,
    row_count - non_null_count AS null_count
FROM cells
GROUP BY column_name, cell.type
