-- Identical rank-ordered baskets collapsed with their count.
WITH pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
thr AS (SELECT CAST(ceil(0.002::DOUBLE * (SELECT count(DISTINCT tid) FROM order_lines)) AS BIGINT) AS m),
cnt AS (SELECT item, count(*) AS c FROM pairs GROUP BY item HAVING count(*) >= (SELECT m FROM thr)),
rk AS (SELECT item, c, row_number() OVER (ORDER BY c DESC, item) AS r FROM cnt),
ob AS (SELECT tid, list(item ORDER BY r) AS items FROM pairs JOIN rk USING (item) GROUP BY tid)
SELECT items, count(*) AS weight FROM ob GROUP BY items
