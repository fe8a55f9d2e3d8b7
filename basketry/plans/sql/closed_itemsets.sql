-- Frequent (1%) itemsets whose proper supersets all have smaller support.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
thr AS (SELECT CAST(ceil(0.01::DOUBLE * (SELECT count(DISTINCT tid) FROM order_lines)) AS BIGINT) AS m),
freq AS (
  SELECT * FROM pairs WHERE item IN (
    SELECT item FROM pairs GROUP BY item HAVING count(*) >= (SELECT m FROM thr))
),
bf AS (SELECT tid, list_sort(list(item)) AS items FROM freq GROUP BY tid),
bx AS (SELECT tid, unnest(items) AS item FROM bf),
lvl(items, support) AS (
  SELECT [item], count(*) FROM freq GROUP BY item
  UNION ALL
  SELECT items, support FROM (
    SELECT list_append(l.items, x.item) AS items, count(*) AS support
    FROM lvl l
    JOIN bf ON list_has_all(bf.items, l.items)
    JOIN bx x ON x.tid = bf.tid AND x.item > l.items[-1]
    GROUP BY 1
  ) WHERE support >= (SELECT m FROM thr)
)
SELECT a.items, CAST(len(a.items) AS INTEGER) AS size, a.support FROM lvl a
WHERE NOT EXISTS (SELECT 1 FROM lvl b WHERE len(b.items) > len(a.items) AND list_has_all(b.items, a.items) AND b.support = a.support)
