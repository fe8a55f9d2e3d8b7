-- Baskets per item over all days with the first and last business day.
WITH first AS (
  SELECT * FROM basket_lines
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY line_id) = 1
),
t AS (
  SELECT line_id,
         CAST(strptime(nullif(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), ''), '%Y-%m-%d') AS DATE) AS day,
         unnest(list_distinct(regexp_extract_all(coalesce(line, ''), '[^ \t\n\r\f]+'))) AS item
  FROM first
)
SELECT item, count(*) AS baskets, min(day) AS first_day, max(day) AS last_day FROM t GROUP BY item
