WITH wh AS (SELECT *, count(*) AS n FROM wells_history GROUP BY ALL),
ph AS (SELECT *, count(*) AS n FROM well_production_records_history GROUP BY ALL),
row_issues AS (
  SELECT 'wells_history' AS table_name, 'duplicate' AS issue, sum(n - 1) AS rows FROM wh
  UNION ALL SELECT 'wells_history', 'open_end', sum(n) FILTER (WHERE sys_to IS NULL) FROM wh
  UNION ALL SELECT 'wells_history', 'zero_length', sum(n) FILTER (WHERE sys_to = sys_from) FROM wh
  UNION ALL SELECT 'wells_history', 'inverted', sum(n) FILTER (WHERE sys_to < sys_from) FROM wh
  UNION ALL SELECT 'well_production_records_history', 'duplicate', sum(n - 1) FROM ph
  UNION ALL SELECT 'well_production_records_history', 'open_end', sum(n) FILTER (WHERE sys_to IS NULL) FROM ph
  UNION ALL SELECT 'well_production_records_history', 'zero_length', sum(n) FILTER (WHERE sys_to = sys_from) FROM ph
  UNION ALL SELECT 'well_production_records_history', 'inverted', sum(n) FILTER (WHERE sys_to < sys_from) FROM ph
), wp AS (
  SELECT uwi AS k, sys_from, sys_to, 0 AS cur FROM wh WHERE sys_to IS NOT NULL AND sys_to >= sys_from
  UNION ALL SELECT uwi, sys_from, NULL, 1 FROM wells
), pp AS (
  SELECT CAST(record_id AS VARCHAR) AS k, sys_from, sys_to, 0 AS cur FROM ph
  WHERE sys_to IS NOT NULL AND sys_to >= sys_from
  UNION ALL SELECT CAST(record_id AS VARCHAR), sys_from, NULL, 1 FROM well_production_records
), steps AS (
  SELECT 'wells_history' AS table_name, sys_from AS b_from,
         lag(sys_to) OVER (PARTITION BY k ORDER BY sys_from, cur, sys_to ASC NULLS LAST) AS a_to FROM wp
  UNION ALL
  SELECT 'well_production_records_history', sys_from,
         lag(sys_to) OVER (PARTITION BY k ORDER BY sys_from, cur, sys_to ASC NULLS LAST) FROM pp
), pair_issues AS (
  SELECT table_name, 'gap' AS issue, count(*) FILTER (WHERE b_from > a_to) AS rows FROM steps GROUP BY table_name
  UNION ALL
  SELECT table_name, 'overlap', count(*) FILTER (WHERE b_from < a_to) FROM steps GROUP BY table_name
)
SELECT table_name, issue, CAST(rows AS BIGINT) AS rows FROM row_issues WHERE rows > 0
UNION ALL
SELECT table_name, issue, CAST(rows AS BIGINT) FROM pair_issues WHERE rows > 0
