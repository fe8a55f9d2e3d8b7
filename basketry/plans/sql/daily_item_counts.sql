-- Baskets per business day and item with their share of the day.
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
dn AS (SELECT day, count(*) AS n FROM fb GROUP BY day),
occ AS (SELECT DISTINCT tid, day, unnest(tokens) AS item FROM fb),
c AS (SELECT day, item, count(*) AS baskets FROM occ GROUP BY 1, 2)
SELECT c.day, item, baskets, baskets / n::DOUBLE AS share FROM c JOIN dn ON c.day IS NOT DISTINCT FROM dn.day
