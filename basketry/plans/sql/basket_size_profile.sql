-- Baskets of each size per source.
WITH first AS (
  SELECT line_id, source_file, line_no, line, loaded_at FROM basket_lines
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY line_id) = 1
),
fb AS (
  SELECT line_id AS tid, source_file,
         CAST(strptime(nullif(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), ''), '%Y-%m-%d') AS DATE) AS day,
         regexp_extract_all(coalesce(line, ''), '[^ \t\n\r\f]+') AS tokens
  FROM first
),
o AS (SELECT tid, count(DISTINCT trim(item)) FILTER (WHERE item IS NOT NULL AND trim(item) <> '') AS n FROM order_lines GROUP BY tid),
w AS (SELECT weight, len(list_distinct(list_filter(coalesce(items, []), lambda x: x IS NOT NULL))) AS n FROM weighted_baskets WHERE weight >= 1)
SELECT source, CAST(size AS INTEGER) AS size, CAST(sum(c) AS BIGINT) AS baskets FROM (
  SELECT 'orders' AS source, n AS size, 1 AS c FROM o
  UNION ALL SELECT 'lines', len(list_distinct(tokens)), 1 FROM fb
  UNION ALL SELECT 'weighted', n, weight FROM w
) GROUP BY 1, 2
