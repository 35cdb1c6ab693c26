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
, rs AS (SELECT run_id, min(start_ms) AS run_start FROM x GROUP BY run_id),
o AS (
  SELECT check_id, run_id, run_start, CASE WHEN st IN ('failed', 'broken') THEN 1 ELSE 0 END AS bad
  FROM res JOIN rs USING (run_id)
), isl AS (
  SELECT *, sum(1 - bad) OVER (PARTITION BY check_id ORDER BY run_start, run_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island,
         row_number() OVER (PARTITION BY check_id ORDER BY run_start DESC, run_id DESC) AS from_end
  FROM o
), len AS (SELECT check_id, island, count(*) AS n FROM isl WHERE bad = 1 GROUP BY check_id, island)
SELECT i.check_id, CAST((SELECT max(n) FROM len WHERE len.check_id = i.check_id) AS INTEGER) AS longest_streak,
       CAST(CASE WHEN i.bad = 1 THEN (SELECT n FROM len WHERE len.check_id = i.check_id AND len.island = i.island)
            ELSE 0 END AS INTEGER) AS current_streak
FROM isl i WHERE i.from_end = 1 AND EXISTS (SELECT 1 FROM len WHERE len.check_id = i.check_id)
