-- Itemsets of one or two items in 0.3% of orders and feed baskets together.
WITH RECURSIVE first AS (
  SELECT line_id, source_file, line_no, line, loaded_at FROM basket_lines
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY line_id) = 1
),
fb AS (
  SELECT line_id AS tid, source_file,
         CAST(strptime(nullif(regexp_extract(source_file, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2), ''), '%Y-%m-%d') AS DATE) AS day,
         regexp_extract_all(coalesce(line, ''), '[^ \t\n\r\f]+') AS tokens
  FROM first
),
pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
u AS (
  SELECT 'o' || tid AS tid, item, TRUE AS is_order FROM pairs
  UNION ALL
  SELECT DISTINCT 'f' || tid, unnest(tokens), FALSE FROM fb
),
n AS (SELECT (SELECT count(DISTINCT tid) FROM order_lines) + (SELECT count(*) FROM fb) AS n),
thr AS (SELECT CAST(ceil(0.003::DOUBLE * (SELECT n FROM n)) AS BIGINT) AS m),
freq AS (SELECT * FROM u WHERE item IN (SELECT item FROM u GROUP BY item HAVING count(*) >= (SELECT m FROM thr))),
s(tid, is_order, tail, items) AS (
  SELECT tid, is_order, item, [item] FROM freq
  UNION ALL
  SELECT s.tid, s.is_order, f.item, list_append(s.items, f.item)
  FROM s JOIN freq f ON s.tid = f.tid AND f.item > s.tail WHERE len(s.items) < 2
)
SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS support,
       count(*) FILTER (WHERE is_order) AS orders_support,
       count(*) FILTER (WHERE NOT is_order) AS lines_support
FROM s GROUP BY items HAVING count(*) >= (SELECT m FROM thr)
