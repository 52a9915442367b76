-- Each claimant check answered from the claimant extract by its NINO without white space, upper case.
WITH c AS (SELECT DISTINCT ON (request_id) request_id, nino, threshold FROM claimant_checks)
SELECT c.request_id, c.nino, c.threshold,
       CASE WHEN k.nino IS NOT NULL THEN 'Y' ELSE 'N' END AS uc_claimant,
       CASE WHEN k.nino IS NULL OR k.earnings IS NULL THEN NULL
            WHEN k.earnings <= c.threshold THEN 'Y' ELSE 'N' END AS within_threshold
FROM c LEFT JOIN claimants k ON k.nino = upper(regexp_replace(c.nino, '[ \t\n\x0B\f\r]', '', 'g'))
