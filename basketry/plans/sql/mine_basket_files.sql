-- Itemsets of up to three items in 0.5% of feed baskets.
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
pairs AS (SELECT DISTINCT tid, unnest(tokens) AS item FROM fb),
thr AS (SELECT CAST(ceil(0.005::DOUBLE * (SELECT count(*) FROM fb)) AS BIGINT) AS m),
freq AS (
  SELECT * FROM pairs WHERE item IN (
    SELECT item FROM pairs GROUP BY item HAVING count(*) >= (SELECT m FROM thr))
),
s(tid, tail, items) AS (
  SELECT tid, item, [item] FROM freq
  UNION ALL
  SELECT s.tid, f.item, list_append(s.items, f.item)
  FROM s JOIN freq f ON s.tid = f.tid AND f.item > s.tail
  WHERE len(s.items) < 3
)
SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS support
FROM s GROUP BY items HAVING count(*) >= (SELECT m FROM thr)
