-- Account lookup hit rate per queried resource.
WITH q AS (SELECT DISTINCT ON (request_id) request_id, resource, params FROM account_queries),
k AS (
  SELECT request_id, resource,
         upper(regexp_replace(list_filter(params, lambda p: p.name = 'nino')[1]."values"[1], '[ \t\n\x0B\f\r]', '', 'g')) AS nino
  FROM q
)
SELECT k.resource, count(*) AS queries, count(k.nino) AS with_nino, count(a.nino) AS found
FROM k LEFT JOIN accounts a ON a.nino = k.nino
GROUP BY k.resource
