WITH f AS (
  SELECT * FROM (SELECT DISTINCT * FROM api_responses)
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, response_id DESC) = 1
)
SELECT r.request_id,
       CASE WHEN f.response_id IS NULL THEN 'broken' WHEN f.status_code = r.expected_status THEN 'passed'
            ELSE 'failed' END AS status,
       r.expected_status AS expected, f.status_code AS actual
FROM api_requests r LEFT JOIN f ON f.request_id = r.request_id
