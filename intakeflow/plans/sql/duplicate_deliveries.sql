-- Request ids logged more than once in each log, with the number of copies.
SELECT 'intake_requests' AS table_name, request_id, count(*) AS copies FROM intake_requests GROUP BY request_id HAVING count(*) >= 2
UNION ALL
SELECT 'account_queries', request_id, count(*) FROM account_queries GROUP BY request_id HAVING count(*) >= 2
UNION ALL
SELECT 'claimant_checks', request_id, count(*) FROM claimant_checks GROUP BY request_id HAVING count(*) >= 2
UNION ALL
SELECT 'replies', request_id, count(*) FROM replies GROUP BY request_id HAVING count(*) >= 2
