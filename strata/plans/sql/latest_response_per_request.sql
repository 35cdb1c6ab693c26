WITH d AS (SELECT DISTINCT * FROM api_responses),
f AS (
  SELECT *, count(DISTINCT attempt) OVER (PARTITION BY request_id) AS attempts FROM d
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) = 1
)
SELECT request_id, response_id, attempt, attempts, status_code, received_at FROM f
