-- Frequent pairs with their lift.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
thr AS (SELECT CAST(ceil(0.002::DOUBLE * (SELECT count(DISTINCT tid) FROM order_lines)) AS BIGINT) AS m),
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
),
fi AS (
  SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS support
  FROM s GROUP BY items HAVING count(*) >= (SELECT m FROM thr)
)
SELECT p.items[1] AS item_a, p.items[2] AS item_b, p.support,
       p.support::DOUBLE * (SELECT count(DISTINCT tid) FROM order_lines) / (a.support::DOUBLE * b.support::DOUBLE) AS lift
FROM fi p JOIN fi a ON a.items = [p.items[1]] JOIN fi b ON b.items = [p.items[2]]
WHERE p.size = 2
