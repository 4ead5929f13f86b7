-- Lines converted to 32-bit integers when strictly numeric and in range.
SELECT line_id, line,
       CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS value
FROM text_lines
