-- Rules X -> y with confidence at least 0.3 from the flagship itemsets.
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
),
r AS (SELECT items AS z, support, unnest(items) AS y FROM fi WHERE size >= 2)
SELECT list_filter(z, lambda x: x <> y) AS antecedent, y AS consequent, r.support,
       r.support / a.support::DOUBLE AS confidence,
       (r.support / a.support::DOUBLE) / (c.support / (SELECT count(DISTINCT tid) FROM order_lines)::DOUBLE) AS lift
FROM r JOIN fi a ON a.items = list_filter(z, lambda x: x <> y)
JOIN fi c ON c.items = [y]
WHERE r.support / a.support::DOUBLE >= 0.3
