-- Correlation ids shared by two or more requests across the intake and query logs.
WITH ids AS (
  SELECT DISTINCT request_id, correlation_id, received_at FROM intake_requests
  UNION SELECT DISTINCT request_id, correlation_id, received_at FROM account_queries
)
SELECT correlation_id, count(DISTINCT request_id) AS requests, min(received_at) AS first_at, max(received_at) AS last_at
FROM ids WHERE correlation_id IS NOT NULL
GROUP BY correlation_id HAVING count(DISTINCT request_id) >= 2
