-- Replies whose request id is in none of the request logs.
SELECT DISTINCT r.request_id, r.status, r.elapsed_ns
FROM replies r
WHERE r.request_id NOT IN (SELECT request_id FROM intake_requests)
  AND r.request_id NOT IN (SELECT request_id FROM account_queries)
  AND r.request_id NOT IN (SELECT request_id FROM claimant_checks)
