-- Sets of up to three normalised brands in at least 0.2% of orders.
WITH RECURSIVE bp AS (
  SELECT DISTINCT o.tid, upper(regexp_replace(c.brand, '^\s+|\s+$', '', 'g')) AS item
  FROM order_lines o JOIN item_catalog c ON c.item = trim(o.item)
  WHERE upper(regexp_replace(c.brand, '^\s+|\s+$', '', 'g')) IS NOT NULL
),
thr AS (SELECT CAST(ceil(0.002::DOUBLE * (SELECT count(DISTINCT tid) FROM order_lines)) AS BIGINT) AS m),
freq AS (
  SELECT * FROM bp WHERE item IN (
    SELECT item FROM bp GROUP BY item HAVING count(*) >= (SELECT m FROM thr))
),
s(tid, tail, items) AS (
  SELECT tid, item, [item] FROM freq
  UNION ALL
  SELECT s.tid, f.item, list_append(s.items, f.item)
  FROM s JOIN freq f ON s.tid = f.tid AND f.item > s.tail
  WHERE len(s.items) < 3
)
SELECT items AS brands, CAST(len(items) AS INTEGER) AS size, count(*) AS support
FROM s GROUP BY items HAVING count(*) >= (SELECT m FROM thr)
