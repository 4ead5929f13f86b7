-- Lines longer than three code points.
SELECT line_id, line FROM text_lines WHERE length(line) > 3
