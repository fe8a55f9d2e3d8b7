-- Tokens of every loaded line and its distinct tokens in first-appearance order.
WITH t AS (SELECT line_id, regexp_extract_all(coalesce(line, ''), '[^ \t\n\r\f]+') AS tokens FROM basket_lines)
SELECT line_id, tokens, list_filter(tokens, lambda x, i: list_position(tokens, x) = i) AS items FROM t
