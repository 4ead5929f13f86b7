-- Comma tokens of each line, trailing empty tokens dropped.
WITH t AS (
  SELECT line_id, line, regexp_replace(line, ',+$', '') AS trimmed FROM text_lines WHERE line IS NOT NULL),
a AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN trimmed = '' THEN [] ELSE string_split(trimmed, ',') END AS toks FROM t)
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM a
