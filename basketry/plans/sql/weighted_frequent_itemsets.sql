-- Itemsets of up to three items whose summed weight reaches 1% of the total.
WITH RECURSIVE
u AS (SELECT tid, weight, list_distinct(list_filter(coalesce(items, []), lambda x: x IS NOT NULL)) AS items FROM weighted_baskets WHERE weight >= 1),
thr AS (SELECT CAST(ceil(0.01::DOUBLE * (SELECT sum(weight) FROM u)) AS BIGINT) AS m),
p AS (SELECT tid, weight, unnest(items) AS item FROM u),
freq AS (SELECT * FROM p WHERE item IN (SELECT item FROM p GROUP BY item HAVING sum(weight) >= (SELECT m FROM thr))),
s(tid, weight, tail, items) AS (
  SELECT tid, weight, item, [item] FROM freq
  UNION ALL
  SELECT s.tid, s.weight, f.item, list_append(s.items, f.item)
  FROM s JOIN freq f ON s.tid = f.tid AND f.item > s.tail WHERE len(s.items) < 3
)
SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(sum(weight) AS BIGINT) AS support
FROM s GROUP BY items HAVING sum(weight) >= (SELECT m FROM thr)
