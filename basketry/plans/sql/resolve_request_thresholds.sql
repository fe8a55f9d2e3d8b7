-- Baskets selected and the threshold implied, per valid request.
WITH v AS (
  SELECT run_id,
         trim(min_support, ' \t\n\r') AS s_txt, trim(input_path, ' \t\n\r') AS ip,
         trim(output_path, ' \t\n\r') AS op, trim(datasize, ' \t\n\r') AS ds,
         trim(prefix_length, ' \t\n\r') AS pl, trim(num_mappers, ' \t\n\r') AS nm
  FROM mining_runs
),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(s_txt, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(s_txt AS DOUBLE) END AS s,
    CASE WHEN regexp_matches(ds, '^[+-]?[0-9]+$') THEN TRY_CAST(ds AS BIGINT) END AS dc,
    CASE WHEN regexp_matches(pl, '^[+-]?[0-9]+$') THEN TRY_CAST(pl AS INTEGER) END AS ml,
    CASE WHEN regexp_matches(nm, '^[+-]?[0-9]+$') THEN TRY_CAST(nm AS BIGINT) END AS nmap,
    count(*) OVER (PARTITION BY op) AS same_out
  FROM v
),
checked AS (
  SELECT run_id, s, dc, ml, ip,
    CASE WHEN s IS NULL OR NOT (s > 0 AND s <= 1) THEN 'min_support'
         WHEN ip IS NULL OR ip = '' THEN 'input_path'
         WHEN op IS NULL OR op = '' THEN 'output_path'
         WHEN same_out > 1 THEN 'output_conflict'
         WHEN NOT (ds IS NULL OR ds = '') AND (dc IS NULL OR dc < 1) THEN 'datasize'
         WHEN ml IS NULL OR ml < 1 THEN 'prefix_length'
         WHEN nmap IS NULL OR nmap < 1 THEN 'num_mappers' END AS reason
  FROM p
),
good AS (SELECT * FROM checked WHERE reason IS NULL),
pat AS (
  SELECT run_id, s, dc, ml,
         '^' || replace(regexp_replace(ip, '([\\.^$|?+()\[\]{}])', '\\\1', 'g'), '*', '[^/]*')
             || CASE WHEN suffix(ip, '/') THEN '' ELSE '(/|$)' END AS re
  FROM good
),
files AS (SELECT source_file, count(*) AS nb FROM (SELECT DISTINCT source_file, line_no FROM basket_lines) GROUP BY 1),
sel AS (SELECT run_id, source_file, nb FROM pat JOIN files ON regexp_matches(source_file, re)),
sizes AS (
  SELECT g.run_id, count(sel.source_file) AS selected_files, coalesce(sum(sel.nb), 0) AS selected_baskets
  FROM good g LEFT JOIN sel USING (run_id) GROUP BY g.run_id
),
req AS (
  SELECT g.run_id, g.s, g.ml, selected_files, CAST(selected_baskets AS BIGINT) AS selected_baskets,
         CAST(coalesce(g.dc, selected_baskets) AS BIGINT) AS num_baskets
  FROM good g JOIN sizes USING (run_id)
)
SELECT run_id, selected_files, selected_baskets, num_baskets,
       CASE WHEN num_baskets <= 0 THEN 0 ELSE CAST(ceil(s * num_baskets) AS BIGINT) END AS min_count
FROM req
