-- Per parameter name: queries carrying it, values, empty lists and multi-valued lists.
WITH q AS (SELECT DISTINCT ON (request_id) request_id, params FROM account_queries),
p AS (SELECT request_id, unnest(params) AS p FROM q)
SELECT p.name AS name, count(DISTINCT request_id) AS requests, sum(len(p."values")) AS "values",
       count(*) FILTER (WHERE len(p."values") = 0) AS empty_lists,
       count(*) FILTER (WHERE len(p."values") >= 2) AS multi_valued
FROM p GROUP BY p.name
