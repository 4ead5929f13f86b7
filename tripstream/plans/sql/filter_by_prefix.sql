-- Lines starting with a capital D.
SELECT line_id, line FROM text_lines WHERE starts_with(line, 'D')
