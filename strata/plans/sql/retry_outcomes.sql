WITH d AS (SELECT DISTINCT * FROM api_responses),
per AS (
  SELECT request_id, count(DISTINCT attempt) AS attempts,
         count(DISTINCT response_id) FILTER (WHERE status_code IS NULL) AS timeouts,
         arg_max(status_code, (attempt, response_id)) AS final_status
  FROM d GROUP BY request_id
)
SELECT r.endpoint, count(*) AS requests, count(*) FILTER (WHERE p.attempts > 0) AS answered,
       count(*) FILTER (WHERE p.attempts > 1) AS retried, CAST(coalesce(sum(p.timeouts), 0) AS BIGINT) AS timeouts,
       count(*) FILTER (WHERE p.final_status = r.expected_status) AS final_ok
FROM api_requests r LEFT JOIN per p ON p.request_id = r.request_id
GROUP BY r.endpoint
