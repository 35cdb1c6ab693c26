WITH e AS (SELECT DISTINCT * FROM check_results),
x AS (
  SELECT *, CASE WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('passed', 'failed', 'broken', 'skipped')
                 THEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) ELSE 'unknown' END AS st,
         stop_ms - start_ms AS dur
  FROM e
),
res AS (
  SELECT *, count(*) OVER (PARTITION BY run_id, check_id) AS n_exec FROM x
  QUALIFY row_number() OVER (PARTITION BY run_id, check_id ORDER BY start_ms DESC, stop_ms DESC NULLS LAST,
      CASE st WHEN 'failed' THEN 5 WHEN 'broken' THEN 4 WHEN 'unknown' THEN 3 WHEN 'skipped' THEN 2 ELSE 1 END DESC,
      epic DESC NULLS LAST, feature DESC NULLS LAST, story DESC NULLS LAST, message DESC NULLS LAST) = 1
)
SELECT CAST(CASE grouping(epic, feature, story) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       epic, feature, story,
       count(*) FILTER (WHERE st = 'passed') AS passed, count(*) FILTER (WHERE st = 'failed') AS failed,
       count(*) FILTER (WHERE st = 'broken') AS broken, count(*) FILTER (WHERE st = 'skipped') AS skipped,
       count(*) FILTER (WHERE st = 'unknown') AS unknown, count(*) AS total
FROM res GROUP BY ROLLUP (epic, feature, story)
