-- One basket row per tid.
SELECT tid,
       coalesce(list_sort(list(DISTINCT trim(item)) FILTER (WHERE item IS NOT NULL AND trim(item) <> '')), []) AS items,
       CAST(count(DISTINCT line_no) AS INTEGER) AS n_lines,
       min(ts) AS basket_ts,
       arg_min(store, line_no) AS store
FROM order_lines GROUP BY tid
