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
, rs AS (SELECT run_id, CAST(make_timestamp(min(start_ms) * 1000) AS DATE) AS day FROM x GROUP BY run_id),
pr AS (
  SELECT run_id, count(*) AS results, count(*) FILTER (WHERE st IN ('failed', 'broken')) AS failed,
         count(*) FILTER (WHERE st = 'passed') AS passed, sum(n_exec - 1) AS retries
  FROM res GROUP BY run_id
)
SELECT day, count(*) AS runs, CAST(sum(results) AS BIGINT) AS results, CAST(sum(failed) AS BIGINT) AS failed,
       CAST(sum(passed) AS BIGINT) AS passed, CAST(sum(retries) AS BIGINT) AS retries
FROM pr JOIN rs USING (run_id) GROUP BY day
