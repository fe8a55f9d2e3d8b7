-- Frequent item counts as ranked and item-ordered lines.
WITH pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
thr AS (SELECT CAST(ceil(0.002::DOUBLE * (SELECT count(DISTINCT tid) FROM order_lines)) AS BIGINT) AS m),
c AS (SELECT item, count(*) AS n FROM pairs GROUP BY item HAVING count(*) >= (SELECT m FROM thr))
SELECT 'rank' AS layout, CAST(row_number() OVER (ORDER BY n DESC, item) AS INTEGER) AS line_no, item || ' ' || n AS line FROM c
UNION ALL
SELECT 'item', CAST(row_number() OVER (ORDER BY item) AS INTEGER), item || chr(9) || n FROM c
