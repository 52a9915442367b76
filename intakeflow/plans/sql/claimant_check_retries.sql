-- Transaction ids used by two or more claimant checks.
WITH c AS (SELECT DISTINCT ON (request_id) request_id, transaction_id, nino, received_at FROM claimant_checks)
SELECT transaction_id, count(*) AS requests,
       count(DISTINCT upper(regexp_replace(nino, '[ \t\n\x0B\f\r]', '', 'g'))) AS distinct_ninos,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM c GROUP BY transaction_id HAVING count(*) >= 2
