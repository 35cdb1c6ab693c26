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
SELECT feature, story, count(*) AS executions, min(dur) AS min_ms, max(dur) AS max_ms,
       CAST(sum(dur) AS BIGINT) AS sum_ms, sum(dur) / count(*) AS mean_ms
FROM x WHERE stop_ms IS NOT NULL GROUP BY feature, story
