-- Department sets in at least 5% of orders, any size.
WITH RECURSIVE bp AS (
  SELECT DISTINCT o.tid, c.department AS item
  FROM order_lines o JOIN item_catalog c ON c.item = trim(o.item)
  WHERE c.department IS NOT NULL
),
thr AS (SELECT CAST(ceil(0.05::DOUBLE * (SELECT count(DISTINCT tid) FROM order_lines)) AS BIGINT) AS m),
freq AS (
  SELECT * FROM bp WHERE item IN (
    SELECT item FROM bp GROUP BY item HAVING count(*) >= (SELECT m FROM thr))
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
SELECT items AS departments, CAST(len(items) AS INTEGER) AS size, support FROM lvl
