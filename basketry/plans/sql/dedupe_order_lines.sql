-- Distinct order rows with their number of copies.
SELECT tid, line_no, item, qty, store, ts, ingested_at, count(*) AS copies
FROM order_lines GROUP BY ALL
