-- One basket per file line, first load kept.
WITH first AS (
  SELECT * FROM basket_lines
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY line_id) = 1
),
t AS (SELECT *, regexp_extract_all(coalesce(line, ''), '[^ \t\n\r\f]+') AS tokens FROM first)
SELECT line_id AS basket_id, source_file, line_no,
       list_filter(tokens, lambda x, i: list_position(tokens, x) = i) AS items,
       CAST(len(tokens) AS INTEGER) AS n_tokens, loaded_at
FROM t
