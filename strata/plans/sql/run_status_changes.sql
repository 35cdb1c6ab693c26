WITH e AS (
  SELECT run_id, check_id, start_ms, stop_ms, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st
  FROM check_results
),
res AS (
  SELECT * FROM e
  QUALIFY row_number() OVER (PARTITION BY run_id, check_id ORDER BY start_ms DESC, stop_ms DESC NULLS LAST,
      CASE st WHEN 'failed' THEN 1 WHEN 'broken' THEN 2 WHEN 'skipped' THEN 4 WHEN 'passed' THEN 5 ELSE 3 END) = 1
),
told AS (
  SELECT * FROM res JOIN (SELECT run_id, min(start_ms) AS run_start FROM e GROUP BY run_id) USING (run_id)
  WHERE st IN ('passed', 'failed', 'broken')
)
SELECT t.run_id, t.check_id, t.st AS status, p.st AS previous_status, p.run_id AS previous_run_id
FROM told t, LATERAL (
  SELECT st, run_id FROM told o
  WHERE o.check_id = t.check_id AND (o.run_start, o.run_id) < (t.run_start, t.run_id)
  ORDER BY o.run_start DESC, o.run_id DESC LIMIT 1) p
WHERE t.st <> p.st
