-- Late baskets per store and UTC day of purchase.
WITH b AS (
  SELECT tid, arg_min(store, line_no) AS store, min(ts) AS basket_ts, min(ingested_at) AS arrival
  FROM order_lines GROUP BY tid
)
SELECT store, CAST(basket_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS baskets,
       count(*) FILTER (WHERE epoch_us(arrival) - epoch_us(basket_ts) > 3600000000) AS late_baskets,
       CAST(floor(max(epoch_us(arrival) - epoch_us(basket_ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM b GROUP BY 1, 2
