-- Ten items in the most orders of each store.
WITH pairs AS (
  SELECT DISTINCT tid, trim(item) AS item FROM order_lines
  WHERE item IS NOT NULL AND trim(item) <> ''
),
st AS (SELECT tid, arg_min(store, line_no) AS store FROM order_lines GROUP BY tid),
c AS (SELECT store, item, count(*) AS baskets FROM pairs JOIN st USING (tid) GROUP BY 1, 2)
SELECT store, CAST(rank AS INTEGER) AS rank, item, baskets FROM (
  SELECT *, row_number() OVER (PARTITION BY store ORDER BY baskets DESC, item) AS rank FROM c
) WHERE rank <= 10
