-- One row per account query, parameter name and value position.
WITH q AS (SELECT DISTINCT ON (request_id) request_id, resource, params FROM account_queries),
p AS (SELECT request_id, resource, unnest(params) AS p FROM q),
v AS (SELECT request_id, resource, p.name AS name, unnest(p."values") AS value,
             generate_subscripts(p."values", 1) - 1 AS position FROM p)
SELECT request_id, resource, name, CAST(position AS INTEGER) AS position, value FROM v
