-- Lines starting with a capital D, converted to integers where strictly numeric.
SELECT line_id, line,
       CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS INTEGER) END AS value
FROM text_lines WHERE starts_with(line, 'D')
