-- Token occurrences and rows holding each token, over every loaded row.
WITH t AS (SELECT line_id, unnest(regexp_extract_all(coalesce(line, ''), '[^ \t\n\r\f]+')) AS item FROM basket_lines)
SELECT item, count(*) AS occurrences, count(DISTINCT line_id) AS baskets FROM t GROUP BY item
