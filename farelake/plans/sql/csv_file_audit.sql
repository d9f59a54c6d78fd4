-- uses: parsed_lines
SELECT file_name,
    count(*) AS line_count,
    count(*) FILTER (verdict = 'empty') AS empty_lines,
    count(*) FILTER (verdict = 'header') AS header_lines,
    count(*) FILTER (verdict = 'bad_shape') AS bad_shape_lines,
    count(*) FILTER (verdict = 'bad_number') AS bad_number_lines,
    count(*) FILTER (verdict = 'accepted') AS accepted_lines,
    min(line_id) FILTER (verdict LIKE 'bad%') AS first_bad_line_id
FROM parsed_lines
GROUP BY file_name
