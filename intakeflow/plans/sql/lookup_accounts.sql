-- Each account query matched to the account extract by the first value of its nino parameter.
WITH q AS (SELECT DISTINCT ON (request_id) request_id, resource, params FROM account_queries),
k AS (
  SELECT request_id, resource,
         upper(regexp_replace(list_filter(params, lambda p: p.name = 'nino')[1]."values"[1], '[ \t\n\x0B\f\r]', '', 'g')) AS nino
  FROM q
)
SELECT k.request_id, k.resource, k.nino, a.nino IS NOT NULL AS found, a.account_number, a.balance, a.closed_on
FROM k LEFT JOIN accounts a ON a.nino = k.nino
