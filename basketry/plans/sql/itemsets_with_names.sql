-- Flagship itemsets with catalog names and departments.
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
e AS (SELECT items, support, unnest(generate_series(1, len(items))) AS i FROM fi),
l AS (
  SELECT e.items, e.support, e.i,
         regexp_replace(regexp_replace(c.name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name,
         c.department
  FROM e LEFT JOIN item_catalog c ON c.item = e.items[e.i]
)
SELECT items, support, list(name ORDER BY i) AS names,
       coalesce(list_sort(list(DISTINCT department) FILTER (WHERE department IS NOT NULL)), []) AS departments
FROM l GROUP BY items, support
