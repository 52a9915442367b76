-- Readable round-trip time of every reply: the two highest recorded units, truncated.
WITH r AS (SELECT DISTINCT ON (request_id) request_id, elapsed_ns AS n FROM replies),
u AS (
  SELECT request_id, n, unit, base, scale,
         CASE WHEN scale = 1 THEN n ELSE n // scale END AS t,
         (scale = 1 OR n >= scale) AS reached, k
  FROM r, (VALUES (0, 'ns', 1000, 1), (1, 'μs', 1000, 1000), (2, 'ms', 1000, 1000000), (3, 's', 60, 1000000000),
                  (4, 'm', 60, 60000000000), (5, 'h', 24, 3600000000000), (6, 'd', 7, 86400000000000)) AS units(k, unit, base, scale)
),
rec AS (
  SELECT request_id, n, k, CASE WHEN t < base THEN t ELSE t % base END AS v, unit,
         reached AND (t < base OR t % base <> 0) AS recorded
  FROM u
)
SELECT r.request_id, r.n AS elapsed_ns,
       coalesce((SELECT string_agg(CAST(v AS VARCHAR) || unit, ' ' ORDER BY k DESC)
                 FROM (SELECT * FROM rec WHERE rec.request_id = r.request_id AND recorded ORDER BY k DESC LIMIT 2)), '') AS label
FROM r
